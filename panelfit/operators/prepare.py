"""Row preparation for modelling: projection, label binding and missing values.

Missing means NULL or NaN. Infinite values are kept as values, as the
feature assembler keeps them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.functions.labels import finite, missing


def select_features(df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str] = ()) -> DataFrame:
    """Keep keys, features and target, so later scans read only these columns."""
    return df.select(*keys, *features, target)


def bind_label(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Expose ``target`` as the model label (as a double), keeping the original column."""
    return df.withColumn(label, F.col(target).cast("double"))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(c)
    return df.where(cond)


complete_cases = drop_missing


def finite_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every one of ``cols`` is a finite number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return df.where(cond)


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in numeric ``cols`` by ``value``; types are kept, infinities stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = set(cols)
    out = []
    for name in df.columns:
        c = F.col(name)
        dtype = types[name]
        if name in targets and isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = F.when(missing(c), F.lit(value).cast(dtype)).otherwise(c).alias(name)
        elif name in targets and isinstance(dtype, T.NumericType):
            c = F.coalesce(c, F.lit(value).cast(dtype)).alias(name)
        out.append(c)
    return df.select(*out)


def feature_array(features: Sequence[str]) -> F.Column:
    """The features as one array<double>, in order."""
    return F.array(*[F.col(c).cast("double") for c in features])
