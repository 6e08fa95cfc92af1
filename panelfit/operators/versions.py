"""Publication versions: current version per key, version audit and merges.

A market feed republishes rows: exact repeats, restatements with a later
``last_updated``, and late first publications. The current version of a key
is the row with the greatest ``last_updated``.

All three operators are single aggregations keyed on the natural key, with
map-side partial aggregation, so a key (or a run of exact copies) that holds a
large share of the rows is collapsed inside each input task before the
shuffle instead of landing whole on one reducer, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.columns import NATURAL_KEY, VERSION_COLUMN
from panelfit.sources.sinks import write_parquet


def latest_version(
    df: DataFrame,
    key: Sequence[str] = NATURAL_KEY,
    version: str = VERSION_COLUMN,
    tiebreak: Column | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Output columns are the key, then the other columns in input order.
    ``tiebreak`` orders rows that share a key and version (larger wins); rows
    equal in key and version are equal copies in a clean feed, so it only
    matters for text exports where copies differ in formatting.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order = F.col(version) if tiebreak is None else F.struct(F.col(version), tiebreak)
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), order).alias("_row"))
        .select(*key, *[F.col("_row")[c].alias(c) for c in rest])
    )


def version_audit(df: DataFrame, key: Sequence[str] = NATURAL_KEY, version: str = VERSION_COLUMN) -> DataFrame:
    """Keys published more than once: copies, distinct versions, first and last publication, lateness.

    ``late_days`` counts whole days from ``period_end`` at 00:00 UTC to the
    first publication. Exact copies are collapsed by the first aggregation,
    so the distinct-version count needs no separate distinct pass.
    """
    key = list(key)
    per_version = df.groupBy(*key, version).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("period_end").alias("_period_end")
    )
    audit = per_version.groupBy(*key).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min(version).alias("first_updated"),
        F.max(version).alias("last_updated"),
        F.min("_period_end").alias("_period_end"),
    )
    micros_per_day = 86_400_000_000
    late = F.floor(
        (F.unix_micros("first_updated") - F.unix_date("_period_end").cast("bigint") * micros_per_day)
        / F.lit(micros_per_day)
    ).cast("int")
    return audit.where(F.col("copies") > 1).select(
        *key, "copies", "versions", "first_updated", "last_updated", late.alias("late_days")
    )


def merge_versions(
    target: DataFrame, incoming: DataFrame, key: Sequence[str] = NATURAL_KEY, version: str = VERSION_COLUMN
) -> DataFrame:
    """Upsert ``incoming`` into ``target``: new keys are inserted, a key is replaced only by a strictly newer version.

    On equal versions the target row is kept, so merging the same rows twice
    changes nothing.
    """
    cols = target.columns
    tagged = target.select(*cols, F.lit(1).alias("_keep")).unionByName(
        incoming.select(*cols, F.lit(0).alias("_keep"))
    )
    return latest_version(tagged, key, version, tiebreak=F.col("_keep")).select(*cols)


class VersionedTable:
    """A table of all published versions, stored as Parquet by year, that reads as the current ones.

    Merges only append, so their cost follows the size of the batch; readers pick the newest version of each key.
    ``compact`` writes the current versions to a new folder once old ones have piled up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: Sequence[str] = NATURAL_KEY,
        version: str = VERSION_COLUMN,
        period: str = "period_begin",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.version = version
        self.period = period

    MERGED_AT, YEAR = "_merged_at", "_merged_year"

    def read(self) -> DataFrame:
        """The current version of every key over all batches written so far; of equal versions, the first to arrive."""
        stored = T.StructType([*self.schema.fields, T.StructField(self.MERGED_AT, T.LongType())])
        rows = self.spark.read.schema(stored).parquet(self.path)
        latest = latest_version(rows, self.key, self.version, tiebreak=-F.col(self.MERGED_AT))
        return latest.select(*self.schema.fieldNames())

    def merge(self, incoming: DataFrame) -> None:
        """Append the current version per key of ``incoming``; which one counts is decided on reading.

        Nothing stored is ever rewritten. A stop during a merge leaves the earlier batches as they were, and a batch
        that is written again after a restart only repeats versions that are there already.
        """
        batch = latest_version(incoming.select(*self.schema.fieldNames()), self.key, self.version)
        batch = batch.withColumns({self.MERGED_AT: F.unix_micros(F.current_timestamp()), self.YEAR: F.year(self.period)})
        write_parquet(batch, self.path, "append", [self.YEAR])

    create = merge

    def compact(self, path: str) -> VersionedTable:
        """Write the current versions alone to a new folder, and return the table there."""
        compacted = VersionedTable(self.spark, path, self.schema, self.key, self.version, self.period)
        compacted.merge(self.read())
        return compacted
