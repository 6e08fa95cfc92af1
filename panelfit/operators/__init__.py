"""DataFrame operators: versions, cleaning, preparation, splits, features, metrics and models."""
