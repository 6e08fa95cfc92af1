"""Estimates of neighborhood sale prices for months in which no price was published.

A month without sales has no sale-based values at all, so the model uses only
what is known without a sale: list prices, the supply of homes, the state, the
property type and the date. It is fitted once and saved; later runs load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.columns import LIST_PRICE, NATURAL_KEY, ROW_KEY, SALE_PRICE
from panelfit.functions.keyhash import fraction_threshold, key_bucket
from panelfit.functions.labels import finite
from panelfit.operators.trees import gbt
from panelfit.plans.frames import TRAIN_FRACTION
from panelfit.plans.ingest import current_panel
from panelfit.session import materialize, run_folder
from panelfit.sources.sinks import current_edition, publish_edition

LIST_COLUMNS = (LIST_PRICE, "median_list_ppsf")
SUPPLY_COLUMNS = ("inventory", "new_listings", "price_drops")
MODEL_COLUMNS = (*LIST_COLUMNS, *SUPPLY_COLUMNS)
# Stands for a missing value; trees split it off from all real ones.
ABSENT = -1.0


def _features_sql() -> str:
    """The features as SQL, which is saved with the model: logarithms of list prices, supply, type and date."""
    present = "{0} IS NOT NULL AND NOT isnan({0}) AND abs({0}) < double('Infinity')"
    logs = [f"CASE WHEN {present.format(c)} AND {c} > 0 THEN ln({c}) ELSE {ABSENT} END AS f_{c}" for c in LIST_COLUMNS]
    plain = [f"CASE WHEN {present.format(c)} THEN double({c}) ELSE {ABSENT} END AS f_{c}" for c in SUPPLY_COLUMNS]
    rest = ["double(property_type_id) AS f_type", "double(year(period_begin)) AS f_year", "double(month(period_begin)) AS f_month"]
    return f"SELECT *, {', '.join(logs + plain + rest)} FROM __THIS__"


def _usable_price() -> Column:
    return finite(SALE_PRICE) & (F.col(SALE_PRICE) > 0)


def _is_training_row() -> Column:
    return _usable_price() & (key_bucket("split", ROW_KEY) < fraction_threshold(TRAIN_FRACTION))


def save_price_model(current: DataFrame, folder: str) -> str:
    """Fit the model to the training rows with a usable price and save it as the new edition of ``folder``."""
    names = [f"f_{c}" for c in (*MODEL_COLUMNS, "type", "year", "month")]
    stages = [
        SQLTransformer(statement=_features_sql()),
        VectorAssembler(inputCols=names, outputCol="features"),
        gbt().setLabelCol("log_price").setPredictionCol("log_prediction"),
    ]
    train = current.where(_is_training_row()).withColumn("log_price", F.log(SALE_PRICE))
    model = Pipeline(stages=stages).fit(train)
    return publish_edition(current.sparkSession, folder, model.save)


def estimate_prices(current: DataFrame, folder: str) -> DataFrame:
    """Score with the model saved in ``folder``: rows without a usable price, and test rows beside their price."""
    model = PipelineModel.load(current_edition(current.sparkSession, folder))
    scored = model.transform(current.where(~_is_training_row()))
    return scored.select(
        *NATURAL_KEY,
        F.when(_usable_price(), F.lit("test")).otherwise(F.lit("missing")).alias("part"),
        F.when(_usable_price(), F.col(SALE_PRICE)).alias("label"),
        F.exp("log_prediction").alias("prediction"),
    )


def missing_price_estimates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit and save the price model, load it again, and estimate the sale price wherever the panel has none."""
    folder = folder or run_folder(spark, "neighborhood_price_model")
    current = materialize(current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, *MODEL_COLUMNS]))
    save_price_model(current, folder)
    return estimate_prices(current, folder)
