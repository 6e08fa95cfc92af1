"""Scoring of arriving publications with a model fitted once on the batch history.

The least-squares model is fitted from sufficient statistics of the current
history (one aggregation) and becomes a column expression, so scoring a
micro-batch is a projection inside whole-stage code generation. Scores are
appended by the Parquet file sink, whose commit log together with the
query checkpoint makes the output exactly-once across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelfit.columns import CORE_FEATURES, ROW_KEY, SALE_PRICE
from panelfit.operators.linear import LinearModel, fit_linear, moments
from panelfit.operators.prepare import finite_cases
from panelfit.streaming.ingest import publication_stream


def fit_history_model(current: DataFrame, before: dt.date, features: Sequence[str] = CORE_FEATURES) -> LinearModel:
    """Least squares of sale price on ``features`` over current rows with period_begin before ``before``."""
    history = finite_cases(current.where(F.col("period_begin") < F.lit(before)), [SALE_PRICE, *features])
    return fit_linear(moments(history, features, SALE_PRICE)[None], features)


def scored_publications(
    stream: DataFrame, model: LinearModel, since: dt.date, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Every arriving row from ``since`` on with finite features, with its prediction (repeats included)."""
    eligible = finite_cases(stream.where(F.col("period_begin") >= F.lit(since)), features)
    return eligible.select(*ROW_KEY, "last_updated", model.predict().alias("prediction"))


def start_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: T.StructType,
    model: LinearModel,
    since: dt.date,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start scoring what has arrived (then stop), appending to the Parquet folder ``output``."""
    scored = scored_publications(publication_stream(spark, source, schema, max_files_per_trigger), model, since)
    return (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def score_available(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType, model: LinearModel, since: dt.date) -> None:
    query = start_scoring(spark, source, output, checkpoint, schema, model, since)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("period_begin", T.DateType()),
        T.StructField("property_type_id", T.IntegerType()),
        T.StructField("is_seasonally_adjusted", T.BooleanType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Scores committed by the file sink (files of unfinished batches are ignored)."""
    return spark.read.schema(SCORE_SCHEMA).parquet(output)
