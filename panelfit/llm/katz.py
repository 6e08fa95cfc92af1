"""Katz backoff language model over words, counted and evaluated by Spark.

Every word of the training texts is counted, and every pair of neighbours.
Good-Turing discounts take from small counts what unseen words and pairs get.
A pair seen in training has its own discounted estimate; any other falls back
on the word alone, weighted so that the chances of all words after a context
sum to one.

All words and pairs, however many the corpus has, are in a table that texts
are joined to by key. The frequent ones are also sent to every task: no more
than 1 / share words or pairs can have a given share of all tokens. So few
rows need the join, and none of its keys is frequent enough to burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import WordHashes, mix, read, remainder, slices
from panelfit.session import materialize, run_folder

#: Counts above this are taken as they are.
RELIABLE = 5
#: Stands for the end of a text, and for what precedes its first word.
END = b" "


def discounts(types: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``RELIABLE``, from the number of types with each count.

    Where the formula gives no share between 0 and 1, as on small corpora, half an occurrence is taken off.
    """
    out = np.ones(RELIABLE + 1)
    top = (RELIABLE + 1) * types.get(RELIABLE + 1, 0) / max(types.get(1, 0), 1)
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * types.get(r + 1, 0) / (r * max(types.get(r, 0), 1))
        factor = (turing - top) / (1 - top) if top < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


@dataclass(frozen=True)
class Katz:
    """Chances of words by their count, and the frequent words and pairs with their estimates."""

    tokens: int
    types: int
    word_discounts: np.ndarray
    unseen: float
    scale: float
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_chances: np.ndarray
    backoff: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Chance of single words by their training count; all unseen words together are one."""
        counts = np.asarray(counts)
        factor = np.where(counts <= RELIABLE, self.word_discounts[np.minimum(counts, RELIABLE)], 1.0)
        return np.where(counts > 0, factor * counts / max(self.tokens, 1) * self.scale, self.unseen)


def _sequence(texts: pd.Series, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and how many tokens each text has."""
    parts = [hashes.of([*(x or "").encode("utf-8", "replace").lower().split(), END]) for x in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), sizes


def _places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, -1 where it is absent."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ after


def _pair_key(before: str, after: str) -> Column:
    """``_pair_keys`` for columns of hashes."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(after))


def _preceding(tokens: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; a text starts after an end."""
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = end
    return before


def _joined(rows: DataFrame, table: DataFrame, key: str, frequent: Column) -> DataFrame:
    """Rows with what the table has for their key; frequent keys are looked up in place instead of meeting in one task."""
    few = F.broadcast(table.where(frequent))
    others = rows.join(F.broadcast(table.where(frequent).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(table.where(~frequent), key))


def fit_katz(training: DataFrame, text: str = "text", word_share: float = 1e-5,
             pair_share: float = 1e-6) -> tuple[Katz, DataFrame]:
    """The model with its frequent words and pairs, and the table of all of them for ``score_texts``.

    The table has a row per training word and per pair: ``key`` (a hash), the word's count as ``n`` (0 for a pair), and
    ``gain``, which is what the log10 score of a text gains over an unseen word, or over backing off, for a pair.
    The shares set what is sent to every task; scores do not depend on them.
    """

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found, n = np.unique(_sequence(batch["text"], hashes)[0], return_counts=True)
            yield pd.DataFrame({"word": found.astype(np.uint64).view(np.int64), "n": n})

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            after, sizes = _sequence(batch["text"], hashes)
            before = _preceding(after, sizes, hashes[END])
            _, at, n = np.unique(_pair_keys(before, after), return_index=True, return_counts=True)
            yield pd.DataFrame({"before": before[at].view(np.int64), "after": after[at].view(np.int64), "n": n})

    texts = training.select(F.col(text).alias("text"))
    words = materialize(texts.mapInPandas(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    word_discounts, taken = _discounts_of(words, tokens)
    unseen = max(taken, 1 / (tokens + 1))
    none = np.zeros(0, np.int64)
    single = Katz(tokens, types, word_discounts, unseen, (1 - unseen) / (1 - taken), none.view(np.uint64), none, none, none, none)

    least = max(1, word_share * tokens)
    counted = texts.mapInPandas(count_pairs, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    path = run_folder(training.sparkSession, "pairs")
    _joined(counted, words.select(F.col("word").alias("after"), F.col("n").alias("n_after")), "after", F.col("n_after") >= least).write.parquet(path)
    pairs = training.sparkSession.read.parquet(path)
    pair_discounts, _ = _discounts_of(pairs, tokens)
    small = F.lit([float(x) for x in pair_discounts])
    discounted = F.col("n") * F.when(F.col("n") <= RELIABLE, F.get(small, F.col("n").cast("int"))).otherwise(1.0)
    # Every token precedes one other, so a context's pairs add up to its count.
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("count"), F.sum(discounted).alias("held"),
                                           F.sum(F.pow(F.lit(10.0), _log_chance(F.col("n_after"), single))).alias("followers"))
    # Something always remains for what did not follow in training.
    left = F.greatest(1 - F.col("held") / F.col("count"), 1 / (F.col("count") + 1))
    contexts = materialize(contexts.select("before", "count", ((1 - left) / F.col("held")).alias("unit"), (left / (1 - F.col("followers"))).alias("backoff")))

    frequent = contexts.where(F.col("count") >= least).toPandas()
    vocabulary = frequent["before"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, (counts, unit, backoff) = vocabulary[order], (frequent[c].to_numpy()[order] for c in ("count", "unit", "backoff"))
    kept = pairs.where(F.col("n") >= max(1, pair_share * tokens)).select("before", "after", discounted.alias("n")).toPandas()
    before, after = (_places(vocabulary, kept[c].to_numpy(np.int64).view(np.uint64)) for c in ("before", "after"))
    both = (before >= 0) & (after >= 0)
    pair, chance = (before * len(vocabulary) + after)[both], kept["n"].to_numpy(np.float64)[both] * unit[before[both]]
    order = np.argsort(pair)
    model = replace(single, words=vocabulary, word_counts=counts, pairs=pair[order], pair_chances=chance[order], backoff=backoff)

    of_words = contexts.select(F.col("before").alias("key"), F.col("count").alias("n"),
                               (_log_chance(F.col("count"), single) + F.log10("backoff") - float(np.log10(unseen))).alias("gain"))
    of_pairs = _joined(pairs, contexts, "before", F.col("count") >= least).select(
        _pair_key("before", "after").alias("key"), F.lit(0).cast("long").alias("n"),
        (F.log10(discounted * F.col("unit") / F.col("backoff")) - _log_chance(F.col("n_after"), single)).alias("gain"))
    return model, of_words.union(of_pairs)


def _discounts_of(counted: DataFrame, tokens: int) -> tuple[np.ndarray, float]:
    """Discounts for a table of counts, and the share of all tokens that they take."""
    types = {r.n: r["count"] for r in counted.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()}
    factors = discounts(types)
    return factors, sum(types.get(r, 0) * r * (1 - factors[r]) for r in range(1, RELIABLE + 1)) / max(tokens, 1)


def score_texts(docs: DataFrame, model: Katz, table: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, known tokens and log10 probabilities of whole texts under the model and under additive smoothing.

    NULL counts as an empty text, which has its end alone. Documents that share a key are scored as one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    room = model.tokens + 0.1 * (model.types + 1)
    kind = docs.schema[key].dataType.simpleString()

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m, hashes = sent.value, WordHashes()
        size = len(m.words)
        # The last entry stands for all other words (place -1) and pairs.
        single = np.log10(np.append(m.chance(m.word_counts), m.unseen))
        plain = np.log10((np.append(m.word_counts, 0) + 0.1) / room)
        weight, pair_scores = np.log10(np.append(m.backoff, 1.0)), np.log10(np.append(m.pair_chances, 1.0))
        for batch in slices(batches):
            sequence, sizes = _sequence(batch["text"], hashes)
            preceding = _preceding(sequence, sizes, hashes[END])
            after, before = _places(m.words, sequence), _places(m.words, preceding)
            pair = _places(m.pairs, np.where((after >= 0) & (before >= 0), before * size + after, -1))
            score = np.where(pair >= 0, pair_scores[pair], weight[before] + single[after])
            doc = np.repeat(np.arange(len(sizes)), sizes)
            total = lambda x: np.bincount(doc, x, len(sizes))
            # One row holds what is settled here, under a key that finds nothing; each other word and pair is looked up.
            rare, open_ = np.flatnonzero(after < 0), np.flatnonzero(pair < 0)
            ids, n = batch["id"].to_numpy(), len(rare) + len(open_)
            own = mix(np.add.reduceat(sequence, np.cumsum(sizes) - sizes) + np.arange(len(sizes), dtype=np.uint64))
            keys = np.concatenate([own, sequence[rare], _pair_keys(preceding[open_], sequence[open_])])
            filled = lambda x: np.append(x, np.zeros(n, x.dtype))
            yield pd.DataFrame({"id": np.concatenate([ids, ids[doc[rare]], ids[doc[open_]]]), "key": keys.view(np.int64), "tokens": filled(sizes),
                                "known": filled(total(after >= 0).astype(np.int64)), "score": filled(total(score)), "base": filled(total(plain[after]))})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        evaluate, f"id {kind}, key long, tokens long, known long, score double, base double")
    n = F.coalesce("n", F.lit(0))
    sums = rows.join(table, "key", "left").groupBy("id").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.col("known") + (n > 0).cast("long")).alias("known"),
        F.sum(F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"), F.sum(F.col("base") + F.log10((n + 0.1) / 0.1)).alias("base"))
    return sums.withColumnRenamed("id", key)


def _log_chance(n: Column, model: Katz) -> Column:
    """log10 of ``Katz.chance`` for a column of counts."""
    small = F.lit([float(x) for x in np.log10(model.chance(np.arange(RELIABLE + 1)))])
    large = np.log10(model.chance(np.array([RELIABLE + 1]))[0] / (RELIABLE + 1))
    return F.when(n <= RELIABLE, F.get(small, n.cast("int"))).otherwise(F.log10(n) + float(large))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a Katz model of nine tenths of them, beside additive smoothing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 10) == 0
    model, table = fit_katz(docs.where(~held_out))
    found = score_texts(docs, model, table)
    return found.select("doc_id", held_out.alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
