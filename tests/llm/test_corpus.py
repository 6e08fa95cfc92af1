"""Corpus jobs against brute force on small invented texts, and on rows with NULLs, repeats and empty texts."""

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from panelfit.llm import (components, decontamination, katz, language, line_rules, line_templates, mixing,
                          quality, simhash, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, score string, found string"
WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi") for b in ("lo", "mur", "nes", "pit", "rav", "sto")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: prose, copies, near copies, empty and missing ones, a long one, and one without letters."""
    long = prose(1, 20_000)
    near = prose(2, 300).split()
    texts = [prose(2, 300), prose(2, 300), " ".join([*near[:150], "odd", *near[150:]]), long, "", None, "12 34 !", "One.",
             prose(3, 80) + " " + prose(9, 70), prose(4, 90) + " " + prose(9, 70)]
    rows = [(i, t, "xx" if i % 2 else None, None if i == 3 else f"s{i % 3}", "7", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages(spark):
    french, english = "le chat est dans la maison avec une souris ", "the cat is in the house with a mouse "
    rows = [(i, (french if i % 2 else english) * (1 + i % 5), "fr" if i % 2 else "en") for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "une souris dans la maison"), (2, "with the mouse"), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["fr", "en", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_languages(asked.where("false").selectExpr("*", "'a' AS lang"))
    assert {r.lang_pred for r in language.identify_languages(asked, nothing).collect()} == {"und"}
    for n in (2, 5, 12):
        code = language.codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (1 if n == 2 else 4)


def test_quality_separates_prose_from_menus(spark):
    rows = [(i, prose(i, 60) + "." if i % 4 else " | ".join(prose(i, 60).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    good = docs.where("doc_id % 4 > 0 AND doc_id < 200")
    model = quality.fit_quality(docs, good, 0.75)
    found = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs.text)).collect()}
    right = [(found[i] > 0.5) == (i % 4 > 0) for i in range(200, 400)]
    assert np.mean(right) > 0.95 and all(0 <= x <= 1 for x in found.values())


def test_katz_counts_and_sums_to_one(spark, docs):
    model, words = katz.fit_katz(docs)
    counts = Counter()
    for (text,) in docs.select("text").collect():
        counts.update([*(text or "").lower().split(), " "])
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    assert abs(model.chance(np.array(list(counts.values()))).sum() + model.unseen - 1) < 1e-9
    size = len(model.words)
    for context in range(size):
        held = model.pairs // size == context
        others = 1 - model.chance(model.word_counts[model.pairs[held] % size]).sum()
        assert abs(model.pair_chances[held].sum() + model.backoff[context] * others - 1) < 1e-9
    found = {r.doc_id: r for r in katz.score_texts(docs, model, words).collect()}
    base = lambda w: np.log10((counts[w] + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
    for id_, text in docs.select("doc_id", "text").collect():
        expected = [*(text or "").lower().split(), " "]
        assert (found[id_].tokens, found[id_].known) == (len(expected), len(expected))
        assert found[id_].base == pytest.approx(sum(map(base, expected)))
        assert np.isfinite(found[id_].score)


def test_katz_scores_do_not_depend_on_what_is_sent_to_every_task(spark, docs):
    held_out = docs.union(spark.createDataFrame([(50, f"{prose(50, 40)} new {prose(51, 40)}", None, None, None, None)], SCHEMA))
    scores = []
    for shares in ({}, {"word_share": 0.04, "pair_share": 0.003}, {"word_share": 1.0, "pair_share": 1.0}):
        model, table = katz.fit_katz(docs, **shares)
        scores.append({r.doc_id: tuple(r) for r in katz.score_texts(held_out, model, table).collect()})
    assert all(found[id_] == pytest.approx(row) for found in scores[1:] for id_, row in scores[0].items())


@pytest.mark.parametrize("weights, blocks", [
    ([1, 1, 1], [17_000] * 3), ([5, 3, 0.01], [50_000, 30_000, 100]), ([2 + k % 7 for k in range(20_000)], [3] * 20_000)])
def test_schedule_stays_within_one_block_at_any_length(weights, blocks):
    slots = mixing.fair_schedule(weights, blocks)
    assert len(set(np.concatenate(slots).tolist())) == sum(blocks)
    all_there = min(at[-1] for at in slots) + 1
    for weight, at in zip(weights, slots):
        at, due = at[at < all_there], weight / sum(weights)
        served = np.arange(len(at))
        assert abs(served - due * at).max(initial=0) < 1 and abs(served + 1 - due * (at + 1)).max(initial=0) < 1


def test_mix_places_every_document_once(docs):
    odd = docs.selectExpr("*", "'a' AS name", "'b' AS number", "'c' AS Slot", "1 AS cell", "2 AS `at.size`")
    found = mixing.mix_sources(odd.union(odd.where("doc_id = 2")), block_bytes=1000)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted([*range(10), 2])
    assert found.columns == [*docs.columns, "name", "number", "cell", "at.size", *mixing.PLACE]
    assert found.where("slot < release OR slot >= deadline").count() == 0
    assert mixing.mix_sources(docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(docs, {"s0": 1.0, "s1": 1.0, "s2": 1.0})


def test_mix_is_close_to_the_target_throughout(spark):
    """Bytes of each source in every prefix of the mix, against its weight, until the first source runs out."""
    rows = [(i, "x" * 99, "abc"[min(i % 7, 2)]) for i in range(21_000)]
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_bytes=5_000).toPandas()
    sizes = found.groupby(["slot", "source"]).size().unstack(fill_value=0).sort_index() * 100
    until = found.groupby("source").slot.max().min()
    served = sizes.cumsum().loc[:until]
    for source, weight in weights.items():
        # Less than a block from the schedule, and one from the cells at the ends of blocks.
        assert (served[source] - weight * served.sum(axis=1)).abs().max() < 2 * 5_000


def test_passages_of_test_items(spark):
    items = [("a", prose(50, 20)), ("b", "short item"), ("c", None), ("d", "")]
    texts = [prose(50, 20), "x " + prose(50, 20) + " y short, ITEM z short", None, "", prose(51, 4000), "item short item"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (32_000_000, 60):
        found = decontamination.find_passages(docs, tests, block_bytes=block_bytes, shard_words=30)
        rows = {r.doc_id: r.found for r in found.collect()}
        assert [[tuple(s) for s in rows[i].spans] for i in range(6)] == [[(0, 20)], [(1, 21), (22, 24)], [], [], [], [(1, 3)]]
        assert sorted(rows[1]["items"]) == ["a", "b"] and rows[2].n_words == 0
    cut = found.select("doc_id", decontamination.without_spans("text", "found.spans").alias("t")).collect()
    assert {r.doc_id: r.t for r in cut}[1] == "x  y  z short"


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a\x1cb c", "<|endoftext|> x <|EndOfText|>", "It's 12345 ab12", "İstanbul ΣΑΣ", "x" * 3000, "", " \n", "a ́b", "\x85a\x85b", prose(1, 500)]
    docs = spark.createDataFrame([*enumerate(odd), (99, None)], "doc_id long, text string")
    found = dict(docs.select("doc_id", token_counts.token_counter(docs, path)).collect())
    library = Tokenizer.from_file(path)
    assert found == {i: len(library.encode(x, add_special_tokens=False).ids) for i, x in enumerate(odd)} | {99: 0}


def test_line_measures():
    text = "a b c a b c\n\nx\na b c a b c\n#|é"
    assert line_rules.measures(text) == (14, 16, 2, 1, 12)
    assert line_rules.measures("") == (0, 0, 0, 0, 0)
    assert line_rules.failed_rule("Home | News | Sport | Contact") == "navigation"
    assert line_rules.failed_rule("A plain sentence, as people write it.") is None


def test_recurring_lines_go_and_copies_stay(spark):
    rows = [(i, f"{prose(i, 30)}.\nPosted on {i} May by staff") for i in range(30)]
    rows += [(100 + i, f"{prose(77, 30)}.\n{prose(78, 20)}.") for i in range(30)]
    rows += [(200, "Posted on 5 May by staff"), (201, None), (202, "")]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].text == rows[i][1].split("\n")[0] and out[i].dropped_lines == 1 for i in range(30))
    assert all(out[i].text == text and out[i].dropped_lines == 0 for i, text in rows[30:])


def dropped_lines(spark, texts: list[str]) -> list[set[str]]:
    out = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [set(texts[r.doc_id].split("\n")) - set(r.text.split("\n")) for r in sorted(out)]


def test_a_recurring_line_may_be_the_longest(spark):
    notice, footer = prose(500, 90), prose(501, 12)
    pages = ["\n".join([notice, *(prose(1000 + 3 * i + k, 9) for k in range(3)), footer]) for i in range(40)]
    assert dropped_lines(spark, pages) == [{notice, footer}] * 40


def test_copies_and_repeats_do_not_keep_a_recurring_line(spark):
    footer, menu = prose(501, 12), prose(502, 7)
    page = lambda i: [menu, *(prose(2000 + 9 * i + k, 20) for k in range(8)), menu, menu, footer]
    copies = [page(99) for _ in range(100)]
    for i, lines in enumerate(copies[:60]):  # edited copies: one word of one line is another
        at = 1 + i % 8
        lines[at] = " ".join([f"edit{WORDS[i % 30]}", *lines[at].split()[1:]])
    assert dropped_lines(spark, ["\n".join(x) for x in [*map(page, range(30)), *copies]]) == [{menu, footer}] * 130


def test_lines_with_varying_words_share_a_template(spark):
    lines = [f"Written for the evening paper by {a} {b} in town" for a in WORDS for b in WORDS[:9]]
    rows = [(i, f"{prose(i, 30)}.\n{line}") for i, line in enumerate(lines)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: text.split("\n")[0] for i, text in rows}


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64)
    for _ in range(260):  # invented families, each member up to three bits from another
        flip = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(0, 4)).astype(np.uint64))
        prints = np.append(prints, rng.choice(prints) ^ np.uint64(flip))
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if np.bitwise_count(prints[i] ^ prints[j]) <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, print long")
    assert {r.id: r.component for r in simhash.group_fingerprints(rows).collect()} == dict(enumerate(group))


def test_near_duplicate_documents(docs):
    found = {r.doc_id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert found[1] == 0 and found[5] == 4 and found[3] == 3 and len(found) == 10
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(1, 200)}
