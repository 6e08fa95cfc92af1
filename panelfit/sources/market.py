"""Readers for the market panels.

Panels are read with a declared schema rather than inference: inference costs
an extra pass over the data, turns a numeric column into text on one stray
'NA' and drops the leading zeros of postal codes. Parquet is the preferred
format (column pruning and predicate pushdown reach the scan). Where a folder
holds no Parquet table of a name, the headered CSV export of that name is read
instead, with its columns matched by name.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.columns import LEVEL_TABLES, market_schema, text_schema


# How CSV exports are written and read: quotes are doubled, spaces kept, times in UTC.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


#: Headers that are fetched at the same time.
HEADER_READERS = 16


def table_path(data_dir: str, table: str, suffix: str = "parquet") -> str:
    """Location of ``table`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{table}.{suffix}"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    unreadable: str | None = None,
) -> DataFrame:
    """Read a headered CSV export; with no schema, types are inferred (one extra pass).

    Columns of ``schema`` are found by their name in the header, in any order; other columns are left out. A column
    that the header lacks raises ``ValueError``. A field that is empty or does not parse is NULL; with ``unreadable``, a column of
    that name holds the whole line then.
    """
    reader = spark.read.options(**CSV_FORMAT).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    header = reader.csv(path).columns
    absent = [name for name in schema.fieldNames() if name not in header]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    declared = {field.name: field for field in schema.fields}
    fields = [declared.get(name, T.StructField(name, T.StringType())) for name in header]
    names = schema.fieldNames()
    if unreadable:
        fields.append(T.StructField(unreadable, T.StringType()))
        names.append(unreadable)
        reader = reader.option("columnNameOfCorruptRecord", unreadable)
    return reader.option("enforceSchema", False).schema(T.StructType(fields)).csv(path).select(*names)


#: Stands for no text at all, so that empty text in quotes stays apart from an empty field.
NO_TEXT = "\u0000"


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file; none if the file is empty."""
    line = spark.read.text(path).first()
    return tuple(next(csv.reader([line.value.removeprefix("\ufeff")]), ())) if line else ()


def read_exports(spark: SparkSession, folder: str, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """All headered CSV files of a folder as one table, though their columns differ in order and number.

    Columns are found by their name in each file's own header. Those that a file lacks are NULL in its rows, unless
    they are ``required``: then the job stops with a ``ValueError`` that names the file. Columns outside ``schema``
    are left out. Quoted text may hold line breaks, so a file is read by one task. An empty field is NULL, and ``""``
    is empty text.

    One short read per file fetches the headers; all files that share a header are then read together.
    """
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True)
    found = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    # File names may hold characters that stand for others in a path pattern.
    paths = sorted(re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri)) for uri in found)
    with ThreadPool(HEADER_READERS) as pool:
        headers = pool.map(lambda path: _header(spark, path), paths)
    files: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(paths, headers):
        if absent := [name for name in required if name not in header]:
            raise ValueError(f"{path} has no column {', '.join(absent)}")
        if header:
            files.setdefault(header, []).append(path)
    declared = {field.name: field for field in schema.fields}
    parts = [spark.createDataFrame([], schema)]
    for header, alike in files.items():
        fields = [declared.get(name, T.StructField(name, T.StringType())) for name in header]
        rows = reader.option("nullValue", NO_TEXT).schema(T.StructType(fields)).csv(alike)
        known = [F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        parts.append(rows.select(*known))
    return reduce(DataFrame.unionByName, parts)


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: T.StructType, unreadable: str | None = None
) -> DataFrame:
    """``table`` of a folder with a declared schema: its Parquet files or, where there are none, its CSV export.

    ``unreadable`` names a column for CSV lines that do not parse, as in :func:`read_csv`; it is NULL for Parquet.
    """
    try:
        rows = spark.read.schema(schema).parquet(table_path(data_dir, table))
        return rows.withColumn(unreadable, F.lit(None).cast("string")) if unreadable else rows
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv(spark, table_path(data_dir, table, "csv"), schema, unreadable=unreadable)


def read_market(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Read the typed panel of a level (state, county or neighborhood) with its declared schema."""
    if level == "zip":
        raise ValueError("the zip level arrives as text; use read_zip_text and clean_text_panel")
    return read_table(spark, data_dir, LEVEL_TABLES[level], market_schema(level))


def read_zip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zip-level export as text: every column a string, exactly as exported."""
    return read_table(spark, data_dir, LEVEL_TABLES["zip"], text_schema("zip"))
