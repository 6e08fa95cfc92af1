"""Label transforms, calendar features and missing-value predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing(col: Column | str) -> Column:
    """NULL or NaN (NaN only exists for floating columns; isnan is false otherwise)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def finite(col: Column | str) -> Column:
    """Present, not NaN and not infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def log1p_label(col: Column | str) -> Column:
    """ln(1 + x); NULL where x <= -1, where the logarithm is undefined."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > -1, F.log1p(c))


def price_from_log(col: Column | str) -> Column:
    """Inverse of :func:`log1p_label`: exp(p) - 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.expm1(c)


def calendar_features(date_col: str = "period_begin") -> list[Column]:
    """Month (1-12) and calendar year of a date, used as numbers."""
    return [F.month(date_col).alias("month"), F.year(date_col).alias("year")]
