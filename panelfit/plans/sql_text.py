"""Helpers that spell recurring clauses of the equivalent SQL kept beside each job.

The SQL states, in plain SQL over the source tables, what a job returns; the
tests run it in DuckDB and compare. These helpers only produce text.
"""

from __future__ import annotations

from collections.abc import Sequence

from panelfit.columns import NATURAL_KEY, ROW_KEY


def column_list(cols: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


def current_rows(table: str, key: Sequence[str] = NATURAL_KEY) -> str:
    """SELECT of the current version per key of ``table`` (copies are equal, so any one will do)."""
    return (
        f"SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {column_list(key)} ORDER BY last_updated DESC) = 1"
    )


def key_hash_sql(salt: str, alias: str = "", key: Sequence[str] = ROW_KEY, seed: int = 42) -> str:
    """First 8 hex digits of MD5(salt|seed|key...) as an integer."""
    prefix = f"{alias}." if alias else ""
    parts = " || '|' || ".join(f"CAST({prefix}{c} AS VARCHAR)" for c in key)
    return f"CAST('0x' || substr(md5('{salt}|{seed}|' || {parts}), 1, 8) AS BIGINT)"


def bucket_sql(salt: str, alias: str = "", key: Sequence[str] = ROW_KEY) -> str:
    return f"({key_hash_sql(salt, alias, key)} % 10000)"


def not_missing_sql(cols: Sequence[str]) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in cols)


def finite_sql(cols: Sequence[str]) -> str:
    return " AND ".join(f"isfinite({c})" for c in cols)
