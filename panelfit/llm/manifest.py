"""A Merkle tree over a table: one root digest for all rows, and for each row the proof that it belongs to it.

The tree is evaluated by time-forward processing. Nodes are labelled from the
leaves up; each sends its digest to its parent, and a queue ordered by label
delivers them. Spark's sorted shuffle is the external part of this queue, which
holds what crosses a block of labels; within a block, a heap in the task holds
the rest. A second sweep, in reverse order, sends every node the digests beside and above it.
Blocks are of bounded size, so no task holds a whole tree, and a few sweeps are enough for any number of rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.session import materialize

#: Nodes that become one parent, and levels of the tree in a block.
ARITY, LEVELS = 8, 4
BLOCK = ARITY**LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values written one after the other, each as its length in bytes, a colon and its text; ``-`` if NULL."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: equal to the manifest's root if nothing was changed."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.array_join(F.transform(run, lambda x: F.coalesce(x, node)), ""), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's neighbours up to those of the root's children."""
    return F.sha2(F.array_join(F.flatten(proof), ""), 256)


def _parent(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def forward(places: list[int], digests: list[str]) -> dict[tuple[int, int], list[str]]:
    """Runs of children by the label (level, place) of their parent, in the order in which they are evaluated.

    The nodes are one block of a level. A block that is a whole tree ends at its root, any other after ``LEVELS`` levels.
    """
    top = LEVELS if places[0] >= BLOCK else next(n for n in range(LEVELS + 1) if len(places) <= ARITY**n)
    queue = [(0, place, digest) for place, digest in zip(places, digests)]
    runs: dict[tuple[int, int], list[str]] = {}
    while queue and queue[0][0] < top:
        level, place = queue[0][0] + 1, queue[0][1] // ARITY
        run = runs[level, place] = []
        while queue and queue[0][:2] < (level - 1, (place + 1) * ARITY):
            run.append(heapq.heappop(queue)[2])
        heapq.heappush(queue, (level, place, _parent(run)))
    return runs


def _send_up(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    runs = forward(nodes["place"].tolist(), nodes["digest"].tolist())
    top = _parent(runs[max(runs)]) if runs else nodes["digest"].iloc[0]
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["place"].iloc[:1] // BLOCK, "digest": top})


def _send_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes of a block with their proofs: what their parent was sent, after the run that they are in."""
    nodes, block = nodes.sort_by("place"), above.select(["subroot", "root", "proof"]).to_pylist()[0]
    places = nodes["place"].to_pylist()
    runs = forward(places, nodes["digest"].to_pylist())
    proofs = {max(runs, default=(0, places[0])): block["proof"]}
    for (level, place), run in reversed(runs.items()):
        rest = proofs.pop((level, place))
        for k in range(len(run)):
            proofs[level - 1, place * ARITY + k] = [[*run[:k], None, *run[k + 1 :]], *rest]
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([block[name]] * len(nodes), pa.string()))
    return nodes.append_column("proof", pa.array([proofs[0, place] for place in places], pa.list_(pa.list_(pa.string()))))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position of each row in its ``tree`` in the given order, counted from 0.

    Rows are sorted across tasks. Only the end of each task's share, one row a task, reaches the driver.
    """
    rows = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        n = 0
        for trees in (batch["tree"].to_numpy() for batch in batches if len(batch)):
            first = trees[0] if first is None else first
            n = int((trees == trees[-1]).sum()) + (n if last == trees[-1] else 0)
            last = trees[-1]
        if first is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last], "n": [n]})

    before, last, n = {}, None, 0
    for end in sorted(rows.select("tree").mapInPandas(ends, "part int, first string, last string, n long").collect()):
        before[end.part] = n if end.first == last else 0
        n = end.n + (before[end.part] if end.first == end.last else 0)
        last = end.last

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            if not len(batch):
                continue
            trees = batch["tree"].to_numpy(zero_copy_only=False)
            start = np.flatnonzero(np.append(True, trees[1:] != trees[:-1]))
            place = np.arange(len(trees)) - np.repeat(start, np.diff(np.append(start, len(trees))))
            place[trees == trees[0]] += n if last in (None, trees[0]) else 0
            last, n = trees[-1], int(place[-1]) + 1
            yield batch.append_column("place", pa.array(place))

    return rows.mapInArrow(number, f"{_schema(rows)}, place long")


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def _proved(nodes: DataFrame, at_root: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to nodes; ``at_root`` adds them where every tree has come down to one node."""
    nodes = materialize(nodes)
    if nodes.where("place > 0").isEmpty():
        return at_root(nodes)
    block = F.floor(F.col("place") / BLOCK).alias("block")
    parents = nodes.groupBy("tree", block).applyInPandas(_send_up, "tree string, place long, digest string")
    told = materialize(_proved(parents, at_root))
    return nodes.groupBy("tree", block).cogroup(told.groupBy("tree", F.col("place").alias("block"))).applyInArrow(
        _send_down, f"{_schema(nodes)}, subroot string, root string, proof array<array<string>>")


def with_proofs(leaves: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of leaf digests.

    Each value of ``group``, NULL among them, has a tree of its own over its leaves in the order of ``key``; of equal keys,
    in the order of the digests. Every eight neighbours become their parent until one node, the subroot, remains. The
    subroots, in the order of their groups, become the root in the same way.

    A proof has an entry for each level from the leaf to the root: the digests that make up the parent, with NULL where
    the node itself stands. Other columns are kept; those named above are replaced. An empty table gives an empty result.
    """
    added = {"subroot", "root", "proof"}
    kept = F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c not in added)).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = _numbered(leaves.select(tree, F.col(key).alias("key"), F.col(leaf).alias("digest"), kept), "key", "digest")

    def join_trees(subroots: DataFrame) -> DataFrame:
        one = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        proved = _proved(_numbered(one, "group"), lambda top: top.select(
            "*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.lit([]).cast("array<array<string>>").alias("proof")))
        told = proved.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
        return subroots.join(told, "tree")

    return _proved(rows, join_trees).select("row.*", "subroot", "root", "proof")
