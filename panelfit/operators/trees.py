"""Tree ensembles (MLlib random forests and gradient-boosted trees) and their diagnostics.

Fitting is MLlib's distributed tree learner. The diagnostics score a fitted
ensemble tree by tree in one scan: every tree adds a prediction column and
one aggregation yields all staged errors, so the iteration curve and the
gain totals cost one pass over the rows, not one per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = 42, **params) -> RandomForestRegressor:
    """Bootstrapped variance trees; each node considers a third of the features."""
    return RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed, **params)


def gbt(max_iter: int = 20, max_depth: int = 5, step_size: float = 0.1, seed: int = 42, **params) -> GBTRegressor:
    """Squared-loss boosting on all rows and features, without early stopping."""
    return GBTRegressor(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed, lossType="squared", **params)


def preprocessing(
    features: Sequence[str],
    model,
    categorical: Sequence[str] = (),
    scale: bool = True,
    handle_invalid: str = "skip",
    label: str = "label",
) -> Pipeline:
    """index -> encode (per categorical) -> assemble -> optional min-max scale; points ``model`` at the output."""
    stages = []
    inputs = list(features)
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_index", outputCol=f"{c}_vec", dropLast=True))
        inputs.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid=handle_invalid))
    if scale:
        stages.append(MinMaxScaler(inputCol="features", outputCol="scaled_features"))
        model.setFeaturesCol("scaled_features")
    else:
        model.setFeaturesCol("features")
    model.setLabelCol(label)
    return Pipeline(stages=stages)


def regression_pipeline(
    features: Sequence[str],
    model,
    categorical: Sequence[str] = (),
    scale: bool = True,
    handle_invalid: str = "skip",
    label: str = "label",
) -> Pipeline:
    """index -> encode (per categorical) -> assemble -> optional min-max scale -> regress.

    Every fitted stage learns from the rows the pipeline is fitted on, so in
    tuning each fold's indexer and scaler see only that fold's training rows.
    """
    prep = preprocessing(features, model, categorical, scale, handle_invalid, label)
    return Pipeline(stages=[*prep.getStages(), model])


def importance_rows(shares: Sequence[float], names: Sequence[str]) -> list[tuple[str, int, float]]:
    """(feature, 1-based position, importance); features beyond the last used one have no share."""
    return [(name, i + 1, float(shares[i]) if i < len(shares) else 0.0) for i, name in enumerate(names)]


def forest_gain_shares(model: RandomForestRegressionModel, folder: str) -> list[float]:
    """Each feature's share of the variance reduction of all trees together, weighted by rows.

    ``featureImportances`` of a forest weighs every tree alike, however little it explains. The gains of the single
    splits stand only in a saved model, so the model is saved in the new folder ``folder`` and read from there.
    """
    model.save(folder)
    nodes = SparkSession.active().read.parquet(f"{folder}/data").select("nodeData.*").where("leftChild >= 0")
    gain = F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("gain")
    gains = dict(nodes.groupBy("split.featureIndex").agg(gain).collect())
    total = sum(gains.values())
    return [gains.get(i, 0.0) / total if total > 0 else 0.0 for i in range(model.numFeatures)]


def staged_rmse(
    model: GBTRegressionModel | RandomForestRegressionModel, df: DataFrame, features_col: str, label: str = "label",
    sizes: Sequence[int] | None = None,
) -> list[float]:
    """RMSE of the ensemble's first m trees for every m of ``sizes`` (all by default), in one scan.

    Boosted trees add up with their weights; the prediction of a forest is the mean of its trees, so its first m trees
    are a forest of m trees.
    """
    sizes = range(1, len(model.trees) + 1) if sizes is None else sizes
    mean = isinstance(model, RandomForestRegressionModel)
    total, staged = F.lit(0.0), {}
    for m, (tree, weight) in enumerate(zip(model.trees, model.treeWeights), start=1):
        df = tree.copy().setFeaturesCol(features_col).setPredictionCol(f"_tree{m}").transform(df)
        total = total + F.lit(float(weight)) * F.col(f"_tree{m}")
        staged[m] = total / m if mean else total
    errors = [staged[m] - F.col(label) for m in sizes]
    row = df.agg(*[F.avg(e * e).alias(f"m{i}") for i, e in enumerate(errors)]).first()
    return [float(value) ** 0.5 for value in row]
