"""Scalar column expressions: key hashes, text parsing and label transforms."""

from panelfit.functions.keyhash import BUCKETS, fraction_threshold, key_bucket, key_fold, key_hash
from panelfit.functions.labels import calendar_features, finite, log1p_label, missing, price_from_log

__all__ = [
    "BUCKETS",
    "calendar_features",
    "finite",
    "fraction_threshold",
    "key_bucket",
    "key_fold",
    "key_hash",
    "log1p_label",
    "missing",
    "price_from_log",
]
