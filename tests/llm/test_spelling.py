"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pandas as pd

from panelfit.llm import spelling


def one_error(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced makes ``b`` of ``a``."""
    short, long = sorted((a, b), key=len)
    k = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return a != b and len(long) - len(short) <= 1 and short[k + (len(short) == len(long)) :] == long[k + 1 :]


def expected(words: dict[str, int]) -> set[tuple]:
    near = {w: sorted((x for x in words if one_error(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: x[0] if x and words[x[0]] >= 2 * words[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def invented(seed: int, n: int, letters: str, lengths: range) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.choice(lengths))): rng.choice([1, 3, 9, 40, 170]) for _ in range(n)}


def grouped(spark, words: dict[str, int]) -> list[tuple]:
    return [tuple(r) for r in spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)).collect()]


def test_groups_equal_a_comparison_of_all_words(spark):
    words = invented(1, 900, "abé", range(1, 9)) | invented(2, 40, "a漢", range(60, 64)) | {"a" * k: k for k in range(1, 30)}
    found = grouped(spark, words)
    assert len(found) == len(words) and set(found) == expected(words)


def test_a_crowded_shelf_is_cut_into_parts(spark):
    """So many words of one beginning that they are compared in parts; the others make sure that no pair counts twice."""
    stem = "x" * 3000
    words = {f"{stem}{a}{b}": 1 + (7 * ord(a) + ord(b)) % 50 for a in "abcdefghij" for b in "abcdefghij"} | {stem + "ab" + "c": 400}
    found = grouped(spark, words)
    assert len(found) == len(words) and set(found) == expected(words)


def test_words_of_texts(spark):
    texts = ["Straße straße STRAßE naïve", "über_über2über ÜBER", "", None, "1234 abcd", "letter " * 4000 + "lettre letter's", "lettre lettre"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c < "\x80" else c for c in t or "")))
    found = {r.word: r.n for r in spelling.count_words(docs, min_letters=4, min_count=2).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_one_cell_alone():
    rows = pd.DataFrame({"word": ["abcde", "abcd", "abce", "xbcd"], "n": [1, 5, 5, 9], "second": False, "cell": [1, 1, 1, 2], "indexed": True, "asked": True})
    found = {r.word: (r.n_near, r.near) for r in spelling.nearest_words(rows, 4).itertuples()}
    assert found == {"abcde": (2, "abcd"), "abcd": (2, "abce"), "abce": (2, "abcd")}
