"""All five stages on a small table with copies, shared lines, a benchmark passage and columns of awkward names."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"en": ["the", "wind", "house", "with", "and", "thing", "which", "shall"], "fr": ["le", "eau", "dans", "une", "oui", "chez", "lieu", "avec"]}


def prose(seed: int, lang: str, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=2)) for _ in range(n))


def test_all_stages_keep_clean_documents_and_every_column(spark, tmp_path):
    footer, item = "Follow us for more stories like this one", prose(999, "en", 40)
    rows = []
    for i in range(60):
        lang = ("en", "fr")[i % 2]
        text = "\n".join([prose(i, lang), footer, prose(i + 500, lang)])
        rows.append([i, text, lang, f"s{i % 3}", len(text)])
    rows += [[100, rows[4][1], "en", "s0", 1], [101, rows[6][1] + "!", "en", "s1", 1],  # an exact and a near copy
             [102, item + " " + prose(77, "en", 60), "en", "s1", 1],  # made up of the benchmark for the most part
             [103, "12 - 34", None, "s2", 7], [104, None, None, None, None], [None, prose(55, "en"), "en", None, 1]]
    odd = [[*r, "kept", 1, 2, 3.0, "x"] for r in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, found string, recurring int, _id int, `a.b` double, name string"
    spark.createDataFrame(odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "found", "recurring", "_id", "a.b", "name",
                             "block", "release", "deadline", "slot"]
    kept = {r.doc_id: r for r in mixed.collect()}
    assert set(kept) == {*range(60), None}
    for i in range(60):
        assert kept[i].text == "\n".join([prose(i, kept[i].lang), prose(i + 500, kept[i].lang)]) and kept[i].n_chars == len(kept[i].text)
        assert (kept[i].found, kept[i].recurring, kept[i]._id, kept[i]["a.b"], kept[i].name) == ("kept", 1, 2, 3.0, "x")
