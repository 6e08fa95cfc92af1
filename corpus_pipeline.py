"""From raw documents to a training mix, one written stage after the other.

Every stage reads what the one before it kept, and its result is written as
Parquet before the next begins, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm import decontamination, language, line_templates, mixing, simhash
from panelfit.llm.text import read, remainder
from panelfit.session import run_folder


def _names(docs: DataFrame) -> list[str]:
    """The columns of a frame as references, whatever characters their names have."""
    return [f"`{name}`" for name in docs.columns]


def _measured(docs: DataFrame) -> DataFrame:
    """The length column follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters and those between two languages go."""
    model = language.fit_languages(docs.where(remainder("doc_id", 5) != 0))
    said = model.predict(F.col("text"))
    return docs.where((said["lang_pred"] != language.UNDETERMINED) & ~said["ambiguous"])


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return _measured(line_templates.drop_recurring_lines(docs).select(_names(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without an id stay, and rows that share an id stay or go together.
    """
    found = simhash.near_duplicates(docs, width=3, max_bits=3)
    others = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component")).alias("first")).where("NOT first")
    return docs.join(others, "doc_id", "left_anti").select(_names(docs))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Contaminated documents go; from the others, what little they share with the benchmark is cut out."""
    own = {name: name if name == "text" else f"c{i}" for i, name in enumerate(docs.columns)}  # so that none is called "found"
    found = decontamination.find_passages(docs.toDF(*own.values()), read(spark, sf_dir, "benchmark"))
    clean = found.where(~decontamination.contaminated()).withColumn("text", decontamination.without_spans("text", "found.spans"))
    return _measured(clean.select(*[F.col(c).alias(name) for name, c in own.items()]))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of a fair mix of their sources."""
    return mixing.mix_sources(docs).repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each is written below the checkpoint folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
