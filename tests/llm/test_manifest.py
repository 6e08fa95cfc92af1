"""Manifests against a tree that is built in one piece."""

from hashlib import sha256

from pyspark.sql import functions as F

from panelfit.llm.manifest import folded, proof_digest, row_digest, with_proofs


def sha(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root of a list of digests, and for each the digests beside it, from the bottom up."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf].append([None if j == k else nodes[j] for j in run])
        nodes, under = [sha(*(nodes[j] for j in run)) for run in runs], [sum((under[j] for j in run), []) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """(key, leaf) -> (subroot, root, proof) for rows of key, group and leaf."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((k, leaf) for k, g, leaf in rows if g == group) for group in groups]
    trees = [tree([leaf for _, leaf in m]) for m in members]
    root, upper = tree([t[0] for t in trees])
    return {member: (sub, root, low + high) for m, (sub, proofs), high in zip(members, trees, upper) for member, low in zip(m, proofs)}


def test_proofs_equal_those_of_a_whole_tree(spark):
    group = F.element_at(F.array(F.lit("b"), F.lit(None), F.lit("é"), F.lit("Z"), F.lit("")), (F.col("id") % 5 + 1).cast("int"))
    ids = spark.range(6000).select((F.col("id") + 2**60).alias("id"), F.when(F.col("id") < 5000, F.lit("large")).otherwise(group).alias("g"))
    rows = ids.select("id", "g", F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit("x").alias("tree"), F.lit(None).cast("long").alias("root"))
    found = with_proofs(rows.repartition(7), "id", "g")
    assert found.columns == ["id", "g", "leaf", "tree", "subroot", "root", "proof"]
    known = expected([(r.id, r.g, r.leaf) for r in rows.collect()])
    got = found.select("*", folded(F.col("leaf"), F.col("proof")).alias("f"), proof_digest(F.col("proof")).alias("p"),
                       folded(F.lit("changed"), F.col("proof")).alias("bad")).collect()
    assert len(got) == 6000
    for r in got:
        assert (r.subroot, r.root, r.proof) == known[r.id, r.leaf]
        assert r.f == r.root != r.bad and r.tree == "x"
        assert r.p == sha(*(x for run in r.proof for x in run if x is not None))


def test_groups_of_other_types_many_groups_and_missing_keys(spark):
    rows = spark.createDataFrame([(None if i == 3 else 2**60 + i // 2, i % 40, sha(str(i)), [i]) for i in range(400)], "id long, g int, leaf string, more array<int>")
    found = with_proofs(rows, "id", "g").withColumn("f", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.id or 0, r.g, r.leaf, r.more) for r in found) == sorted((r.id or 0, r.g, r.leaf, r.more) for r in rows.collect())
    assert {r.f for r in found} == {found[0].root} and len({r.subroot for r in found}) == 40


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, None, "ab")], "id long, g string, leaf string")
    assert [tuple(r) for r in with_proofs(rows, "id", "g").collect()] == [(1, None, "ab", "ab", "ab", [])]
    assert with_proofs(rows.where("false"), "id", "g").count() == 0


def test_digests_of_rows_tell_values_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, None), ("-", "")], "a string, b string")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [sha("2:é-"), sha("0:1:-"), sha("--"), sha("1:-0:")]
