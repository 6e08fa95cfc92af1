"""Restartable ingest of panel publications into a current-version table.

Publication files arrive in a folder. A Structured Streaming query reads
them in arrival order, a bounded number of files per micro-batch, and merges
each micro-batch into a :class:`~panelfit.operators.versions.VersionedTable`
by natural key, keeping the row with the greatest ``last_updated``.

Progress (which files were read, which batch committed) is recorded in the
query's checkpoint folder, so a stopped query resumes where it left off. A
micro-batch that is replayed after a failure merges the same rows again,
which changes nothing: the merge keeps the newest version and prefers the
stored row on equal versions. Replays are therefore harmless and no row is
applied twice in effect; late rows with an older ``last_updated`` never
replace a newer stored row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelfit.columns import NATURAL_KEY
from panelfit.operators.versions import VersionedTable


def publication_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Parquet publications under ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(source)
    )


def start_current_version_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    on_batch: Callable[[int], object] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    stored: T.StructType | None = None,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has arrived and stops.

    ``on_batch`` is called with the number of every micro-batch once it is merged. ``prepare`` turns arriving rows into
    those of the table, whose schema is ``stored`` (that of the publications by default).
    """
    table = VersionedTable(spark, table_path, stored or schema, NATURAL_KEY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch))
        if on_batch is not None:
            on_batch(batch_id)

    writer = (
        publication_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, schema: T.StructType,
    max_files_per_trigger: int = 1, **options,
) -> int:
    """Run the ingest over everything that has arrived, then stop; returns the number of micro-batches run."""
    merged: set[int] = set()
    query = start_current_version_ingest(
        spark, source, table_path, checkpoint, schema, max_files_per_trigger, on_batch=merged.add, **options
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(merged)


def current_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    return VersionedTable(spark, table_path, schema, NATURAL_KEY).read()
