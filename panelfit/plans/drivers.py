"""What drives sale prices, and whether a model knows more than the regions it was trained on.

Both jobs use a price model that takes rows with missing or infinite features,
so no region drops out because it reports less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.columns import CORE_FEATURES, NATURAL_KEY, ROW_KEY, SALE_PRICE, VERSION_COLUMN
from panelfit.functions.keyhash import fraction_threshold, key_bucket, key_hash
from panelfit.functions.labels import finite
from panelfit.operators.importance import shuffle_importance, with_shuffled_features
from panelfit.operators.linear import merge_all
from panelfit.operators.logprice import fit_log_price, log_price_moments, predict_by
from panelfit.operators.metrics import regression_metrics
from panelfit.operators.split import with_group_fold
from panelfit.plans.frames import TRAIN_FRACTION
from panelfit.plans.ingest import current_panel
from panelfit.plans.panel import panel_rows
from panelfit.session import materialize, run_folder
from panelfit.sources.sinks import publish_edition, write_parquet, write_report

REGION_FOLDS = 5
CONTROL = "control"


def _priced(rows: DataFrame) -> DataFrame:
    return rows.where(finite(SALE_PRICE) & (F.col(SALE_PRICE) > 0))


def predict_unseen_groups(rows: DataFrame, fold: str, folds: int = REGION_FOLDS, price: str = SALE_PRICE) -> DataFrame:
    """Add ``prediction``: the price according to a model of the rows in all other folds."""
    stats = log_price_moments(rows, CORE_FEATURES, price, by=fold)
    models = {f: fit_log_price(merge_all(s for g, s in stats.items() if g != f), CORE_FEATURES) for f in range(folds) if f in stats}
    return rows.withColumn("prediction", predict_by(models, fold)) if models else rows.withColumn("prediction", F.lit(None).cast("double"))


def unseen_region_predictions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Neighborhood sale prices as predicted by models that have never seen the row's region.

    The predictions and a report of their RMSE and R-squared are written as the new edition of ``folder`` (a run
    folder by default).
    """
    current = _priced(current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, *CORE_FEATURES]))
    rows = materialize(with_group_fold(current, REGION_FOLDS, "table_id"))
    scored = predict_unseen_groups(rows, "fold").select(*NATURAL_KEY, "fold", F.col(SALE_PRICE).alias("label"), "prediction")

    def write(edition: str) -> None:
        write_parquet(scored, f"{edition}/predictions")
        write_report(regression_metrics(spark.read.parquet(f"{edition}/predictions")), f"{edition}/report")

    edition = publish_edition(spark, folder or run_folder(spark, "unseen_region_predictions"), write)
    return spark.read.schema(scored.schema).parquet(f"{edition}/predictions")


def price_drivers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geographic level, how much the test error of a price model grows when one feature is shuffled.

    ``control`` is a random number that the model could use like any feature. What matters no more than it does not
    drive prices. The error is the mean absolute logarithm of predicted over actual price.
    """
    current, _ = panel_rows(spark, data_dir, (*NATURAL_KEY, SALE_PRICE, *CORE_FEATURES, VERSION_COLUMN))
    control = key_hash("control", ROW_KEY) / F.lit(float(1 << 32))
    rows = materialize(_priced(current).withColumns({"bucket": key_bucket("split", ROW_KEY), CONTROL: control}))
    features = [*CORE_FEATURES, CONTROL]
    is_train = F.col("bucket") < fraction_threshold(TRAIN_FRACTION)
    stats = log_price_moments(rows.where(is_train), features, SALE_PRICE, by="level")
    models = {level: fit_log_price(s, features) for level, s in stats.items()}
    test = rows.where(~is_train & F.col("level").isin(*models)).select("level", *NATURAL_KEY, SALE_PRICE, *features)
    copies = with_shuffled_features(test, features, NATURAL_KEY, "level")
    scored = copies.withColumn("off", F.abs(F.log(predict_by(models, "level") / F.col(SALE_PRICE))))
    order = Window.partitionBy("level").orderBy(F.desc("importance"), F.asc("feature"))
    return shuffle_importance(scored, "level", "off").withColumn("position", F.row_number().over(order))
