"""Drop lines that recur across documents, even where names, dates or numbers in them vary.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words. Lines that end in the same leaf and agree in most positions
share a template in which the other positions are variable. A template found
in many unlike documents is page furniture, and its lines go.

Copies of one document must not turn its own text into furniture. So documents
count by what else they hold: the smallest of their other leaves under each of
several hash functions. Exact copies share all of these, an edited copy still
shares most, and unlike documents few. Of the documents that share most, one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import WordHashes, mix, read, slices
from panelfit.session import materialize

VARIABLE = "<*>"
#: Words with a digit vary from the start: dates, counts, prices, addresses.
DIGIT = re.compile(r"\d")
#: One for each hash function that tells what else a document holds.
SEEDS = np.arange(1, 9, dtype=np.uint64)[:, None]


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def general(words: list[str]) -> list[str]:
    """Words with those that hold a digit made variable."""
    return [VARIABLE if DIGIT.search(x) else x for x in words]


def leaf_of(words: list[str], depth: int) -> int:
    """Number of the leaf that a line reaches by its number of words and its leading ones."""
    return _number(" ".join([str(len(words)), *general(words[:depth])]))


def beside(leaves: list[int]) -> dict[int, list[int]]:
    """For each leaf of a document, the smallest of its other leaves under each hash function; zeros if it has no other."""
    own = np.unique(np.array(leaves, np.int64))
    if len(own) < 2:
        return {leaf: [0] * len(SEEDS) for leaf in own.tolist()}
    values = mix(own.view(np.uint64) + SEEDS)
    low = np.partition(values, 1, axis=1)
    others = np.where(values == low[:, :1], low[:, 1:2], low[:, :1])
    return dict(zip(own.tolist(), others.T.view(np.int64).tolist()))


def _leaves(depth: int):
    """Which leaves each document reaches; it is known by all of them together."""

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = set()
            for text in batch["text"]:
                leaves = sorted({leaf_of(words, depth) for words in map(str.split, text.split("\n")) if words})
                host = hash(tuple(leaves))
                found.update((leaf, host) for leaf in leaves)
            yield pd.DataFrame(list(found), columns=["leaf", "host"], dtype="int64")

    return reach


def _lines(depth: int):
    """For each line with a word: its place, what stands beside its leaf, that leaf, and its general words."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for id_, text in zip(batch["id"], batch["text"]):
                lines = [(at, line, words, leaf_of(words, depth)) for at, line in enumerate(text.split("\n")) if (words := line.split())]
                others = beside([leaf for *_, leaf in lines])
                for at, line, words, leaf in lines:
                    form = " ".join(general(words) if DIGIT.search(line) else words)
                    rows.append((id_, at, others[leaf], leaf, _number(form), form))
            yield pd.DataFrame(rows, columns=["id", "at", "hosts", "leaf", "line", "words"])

    return parse


class Leaf:
    """Templates of lines of one length, as rows of word hashes in which variable positions are marked."""

    def __init__(self, width: int):
        self.lines: list[tuple[int, int]] = []  # each line and the place of its template
        self.firsts: list[tuple[int, list[str]]] = []  # each template's name and the words of its first line
        self.forms = np.zeros((8, width), np.int64)

    def add(self, line: int, words: list[str], hashes: np.ndarray, agreement: float, variable: int) -> None:
        """A line joins the template that it agrees with best, the earliest of equals, or starts one."""
        n = len(self.firsts)
        shares = (self.forms[:n] == hashes).mean(1)
        best = int(shares.argmax()) if n else 0
        if n and shares[best] >= agreement:
            self.forms[best][self.forms[best] != hashes] = variable
        else:
            if n == len(self.forms):
                self.forms = np.concatenate([self.forms, np.zeros_like(self.forms)])
            best, self.forms[n] = n, hashes
            self.firsts.append((line, words))
        self.lines.append((line, best))

    def rows(self, leaf: int, variable: int) -> pd.DataFrame:
        """Each line with the name and the words of its template."""
        texts = [" ".join(VARIABLE if h == variable else w for w, h in zip(words, form.tolist()))
                 for (_, words), form in zip(self.firsts, self.forms)]
        rows = [(leaf, line, self.firsts[k][0], texts[k]) for line, k in self.lines]
        return pd.DataFrame(rows, columns=["leaf", "line", "template", "words"])


def _templates(agreement: float):
    """Group the lines of each leaf, or of each share of one; they must arrive together."""

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, leaf, hashes = None, None, WordHashes()
        variable = int(hashes.of([VARIABLE.encode()]).view(np.int64)[0])
        for batch in batches:
            for number, share, line, text in zip(batch["leaf"], batch["share"], batch["line"], batch["words"]):
                words = text.split(" ")
                if (number, share) != at:
                    if leaf:
                        yield leaf.rows(at[0], variable)
                    at, leaf = (number, share), Leaf(len(words))
                leaf.add(line, words, hashes.of([w.encode("utf-8", "replace") for w in words]).view(np.int64), agreement, variable)
        if leaf:
            yield leaf.rows(at[0], variable)

    return group


def _grouped(lines: DataFrame, share: Column, agreement: float) -> DataFrame:
    """Lines of each leaf and share with their template."""
    dealt = lines.select("leaf", share.alias("share"), "line", "words").repartition("leaf", "share")
    return dealt.sortWithinPartitions("leaf", "share", "words", "line").mapInPandas(
        _templates(agreement), "leaf long, line long, template long, words string")


def line_templates(lines: DataFrame, agreement: float = 0.8, shares: int = 64) -> DataFrame:
    """Template of each distinct line, as ``line`` and ``template``, from rows of ``leaf``, ``line`` and ``words``.

    The lines of a leaf are first grouped in ``shares`` parts, side by side; only the templates found there are
    grouped once more as a whole. So a leaf with very many variants of a line is not the work of one task.
    """
    parts = materialize(_grouped(lines, F.pmod("line", F.lit(shares)), agreement))
    found = parts.select("leaf", F.col("template").alias("line"), "words").distinct()
    whole = _grouped(found, F.lit(0), agreement).select(F.col("line").alias("part"), F.col("template").alias("whole"))
    return parts.join(whole, F.col("template") == F.col("part")).select("line", F.col("whole").alias("template"))


def recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_hosts: int = 10,
                    spread: float = 0.5, depth: int = 3, agreement: float = 0.8) -> DataFrame:
    """Positions of the recurring lines of each document, as ``id`` and ``recurring`` (an array).

    A template recurs if it stands in at least ``min_hosts`` unlike documents. A document counts if it is the first one
    with what stands beside the template, under more than ``spread`` of the hash functions. So copies, edited or
    not, count once, and so does a line that a document repeats.
    """
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # Most leaves hold the lines of a single document; what follows needs only the others.
    reached = rows.select("text").mapInPandas(_leaves(depth), "leaf long, host long").distinct()
    shared = materialize(reached.groupBy("leaf").count().where(F.col("count") >= min_hosts).select("leaf"))
    lines = rows.mapInPandas(_lines(depth), f"id {kind}, at int, hosts array<long>, leaf long, line long, words string")
    lines = materialize(lines.join(shared, "leaf", "left_semi"))
    distinct = lines.groupBy("leaf", "line").agg(F.min("words").alias("words"))
    names = materialize(line_templates(distinct, agreement))
    named = lines.select("id", "at", "hosts", "line").join(names, "line")
    beside_it = named.select("template", F.xxhash64("hosts").alias("document"), F.posexplode("hosts").alias("by", "host"))
    firsts = beside_it.groupBy("template", "by", "host").agg(F.min("document").alias("document"))
    unlike = firsts.groupBy("template", "document").count().where(F.col("count") > spread * len(SEEDS))
    furniture = unlike.groupBy("template").count().where(F.col("count") >= min_hosts)
    found = named.join(furniture.select("template"), "template", "left_semi")
    return found.groupBy("id").agg(F.collect_set("at").alias("recurring"))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Documents without their recurring lines, and how many went as ``dropped_lines``.

    A document that has nothing but such lines stays as it is: whether whole documents are copies is another
    question. So do documents with a NULL key or text. Documents that share a key share its recurring lines. An input
    column named ``dropped_lines`` is replaced, all others are kept.
    """
    found = recurring_lines(docs, key, text, **options)
    # Numbered names can't clash with those used here.
    own = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    joined = docs.toDF(*own.values()).join(found, F.col(own[key]) == F.col("id"), "left")
    kept = F.filter(F.split(own[text], "\n", -1), lambda line, at: ~F.array_contains("recurring", at.cast("int")))
    cut = F.coalesce(F.exists(kept, lambda line: F.length(F.trim(line)) > 0), F.lit(False))
    joined = joined.withColumns({"dropped": F.when(cut, F.size("recurring")).otherwise(0),
                                 own[text]: F.when(cut, F.array_join(kept, "\n")).otherwise(F.col(own[text]))})
    own = {name: c for name, c in own.items() if name != "dropped_lines"} | {"dropped_lines": "dropped"}
    return joined.select(*own.values()).toDF(*own)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "dropped_lines", "text")
