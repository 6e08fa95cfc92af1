"""Key-hash buckets for repeatable splits, folds and samples.

A row's bucket depends only on its own key, so membership never changes with
partitioning, row order or the other rows, and any engine with MD5 can
reproduce it. The hashed text is

    <salt>|<seed>|<table_id>|<period_begin as YYYY-MM-DD>|<property_type_id>|<is_seasonally_adjusted as true/false>

and the hash is the first 8 hex digits of its MD5, read as an unsigned
integer. Different salts ("split", "holdout", "fold", "sample") give
independent assignments from the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfit.columns import ROW_KEY

BUCKETS = 10000


def _as_text(col: Column) -> Column:
    return col.cast("string")


def key_hash(salt: str, key: Sequence[str] = ROW_KEY, seed: int = 42) -> Column:
    """First 8 hex digits of MD5(salt|seed|key...) as a non-negative bigint."""
    parts = [F.lit(salt), F.lit(str(seed))] + [_as_text(F.col(c)) for c in key]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_bucket(salt: str, key: Sequence[str] = ROW_KEY, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """Bucket 0..buckets-1 of the key hash."""
    return F.pmod(key_hash(salt, key, seed), F.lit(buckets))


def key_fold(k: int, salt: str = "fold", key: Sequence[str] = ROW_KEY, seed: int = 42) -> Column:
    """Fold 0..k-1 of the key hash, as an int (the type CrossValidator's foldCol needs)."""
    return F.pmod(key_hash(salt, key, seed), F.lit(k)).cast("int")


def fraction_threshold(fraction: float, buckets: int = BUCKETS) -> int:
    """Bucket bound so that ``bucket < bound`` selects ``fraction`` of the keys."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    return int(round(fraction * buckets))
