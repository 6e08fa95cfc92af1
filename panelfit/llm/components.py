"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.session import materialize


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every node but the smallest of its component, as ``id`` and ``component``.

    ``links`` has two columns of ids, ``a`` and ``b``. Each round first points the larger neighbours of a node at
    its smallest neighbour, then the node and its smaller neighbours; the rounds end when nothing moves. Links stay
    distributed; each round is written to the checkpoint folder, and minima combine before they are shuffled, so a
    node with very many links does no harm.
    """
    now = materialize(_ordered(links))
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x"))
        now = materialize(_ordered(small.select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))))
