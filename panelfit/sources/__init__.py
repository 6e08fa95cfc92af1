"""Readers and writers: declared-schema panel readers, CSV and Parquet sinks."""

from panelfit.sources.market import read_csv, read_market, read_table, read_zip_text, table_path

__all__ = [
    "read_csv",
    "read_market",
    "read_table",
    "read_zip_text",
    "table_path",
]
