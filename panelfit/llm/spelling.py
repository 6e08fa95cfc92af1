"""Group the spelling variants of a corpus's words: which word is probably meant by a rarer one that is nearly the same.

Words are compared with a bit-sliced index: for each position and letter, a
bit for each word that has the letter there. Reading a word letter by letter, a few
operations on these bits keep track of all words that agree so far, and of all that
agree but for one letter inserted, deleted or replaced: 64 words at a time, and many readings side by side.

One error leaves the first or the second half of a word as it is. So the
vocabulary is dealt into shelves of words with a common half, and each
shelf has an index of its own. A shelf with very many words is cut into parts, and every part meets every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.session import materialize, run_folder

#: Letters of words that are indexed together, and of a shelf that is not cut.
TOGETHER, WHOLE = 1 << 13, 1 << 17
FOUND = "word string, n long, n_near long, near string, near_n long"


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Runs of Latin letters, with A-Z in lower case, and how often they stand in all texts: ``word`` and ``n``."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))).alias("word"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spelled = runs.groupBy("word").count().select(F.translate("word", capitals, capitals.lower()).alias("word"), "count")
    return spelled.groupBy("word").agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def _bits(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bitsets with bit ``columns[i]`` set in row ``rows[i]``."""
    out = np.zeros((height, -(-width // 64)), np.uint64)
    np.bitwise_or.at(out, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64))
    return out


def nearest_words(rows: pd.DataFrame, short: int) -> pd.DataFrame:
    """For each row that is ``asked``, how many ``indexed`` rows of its ``cell`` are one error away, and the commonest.

    Words have ``short`` letters or one more. Of two longer ones nothing is said, nor, where the shelf holds a common
    second half, of words that have the first half in common too: they meet on another shelf.
    """
    index = rows[rows["indexed"]].sort_values(["n", "word"], ascending=[False, True])
    width, half = short + 1, short // 2
    spelled = lambda words: np.array(words.tolist(), f"<U{width}").view(np.uint32).reshape(-1, width)
    letters, place = np.unique(spelled(index["word"]), return_inverse=True)
    number = np.arange(len(index))
    # One bitset for each position and letter; the last letter stands for those that no word has.
    size = len(letters) + 1
    has = _bits((np.arange(width) * size + place.reshape(-1, width)).ravel(), np.repeat(number, width), (width + 1) * size, len(index))
    has = has.reshape(width + 1, size, -1)
    cells, cell = np.unique(index["cell"], return_inverse=True)
    members = _bits(cell, number, len(cells), len(index))
    long = index["word"].str.len().to_numpy() > short
    longer = _bits(np.zeros(long.sum(), int), number[long], 1, len(index))
    best = index["word"].to_numpy(), index["n"].to_numpy()
    out = []
    asked = rows[rows["asked"]]
    is_long = asked["word"].str.len() > short
    for extra, group in ((0, asked[~is_long]), (1, asked[is_long])):
        for at in range(0, len(group), 1024):
            part = group[at : at + 1024]
            read = spelled(part["word"])
            found = np.minimum(np.searchsorted(letters, read), len(letters) - 1)
            read = np.where(letters[found] == read, found, len(letters))
            same = members[np.searchsorted(cells, part["cell"])]
            common, replaced, shifted = same, np.zeros_like(same), np.zeros_like(same)
            for i in range(short + extra):
                here = has[i, read[:, i]]
                if extra:  # this letter is one too many, or an earlier one was
                    shifted = (shifted & has[i - 1, read[:, i]] if i else shifted) | same
                else:  # the other word has one more before this letter
                    shifted = (shifted | same) & has[i + 1, read[:, i]]
                    replaced = (replaced & here) | (same & ~here)
                same = same & here
                common = same if i + 1 == half else common
            near = shifted & ~longer if extra else (replaced & ~longer) | ((shifted | same) & longer)
            near[part["second"].to_numpy()] &= ~common[part["second"].to_numpy()]
            count = np.bitwise_count(near).sum(1, dtype=np.int64)
            part, near, count = part[count > 0], near[count > 0], count[count > 0]
            word = (near != 0).argmax(1)
            low = near[np.arange(len(near)), word]
            first = word * 64 + np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1))
            out.append(pd.DataFrame({"word": part["word"], "n": part["n"], "n_near": count, "near": best[0][first], "near_n": best[1][first]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "n": [], "n_near": [], "near": [], "near_n": []})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of each cell; the rows arrive in order, and small cells are indexed together."""

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        number = rows["cell"].to_numpy()
        begin = np.searchsorted(number, number)  # of each row's cell
        for (short, _), part in rows.groupby(["short", begin * np.maximum(rows["short"], 1) // TOGETHER]):
            yield nearest_words(part, short)

    held, last = None, 0
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        new = (rows[["shelf", "part"]] != rows[["shelf", "part"]].shift()).any(axis=1)
        rows = rows.assign(cell=new.cumsum())
        whole = rows["cell"] < rows["cell"].max()  # the last cell may go on in the next batch
        held = rows[~whole]
        yield from compared(rows[whole])
    if held is not None:
        yield from compared(held)


def _shelved(words: DataFrame) -> DataFrame:
    """Each word on the shelves of its halves, both as a word of ``short`` letters and as one with a letter more."""
    length = F.char_length("word")

    def shelves(short):
        half = F.floor(short / 2).cast("int")
        return [F.struct(short.alias("short"), F.lit(second).alias("second"), F.concat(short.cast("string"), F.lit(mark), part).alias("shelf"))
                for second, mark, part in ((False, "<", F.substring("word", F.lit(1), half)), (True, ">", F.right("word", short - half)))]

    return words.select("word", "n", F.explode(F.array(*shelves(length), *shelves(length - 1))).alias("s")).select("word", "n", "s.*")


def near_words(words: DataFrame) -> DataFrame:
    """Add ``n_near``, how many other words differ by one letter inserted, deleted or replaced, and the commonest of them
    as ``near`` with its ``near_n``; ties go to the first in code-point order. Words must be distinct."""
    shelved = _shelved(words)
    path = run_folder(words.sparkSession, "shelves")
    letters = F.count("*") * F.first("short")
    shelved.groupBy("shelf").agg(F.ceil(letters / WHOLE).alias("parts")).where("parts > 1").write.parquet(path)
    parts = F.coalesce("parts", F.lit(1))
    cut = shelved.join(words.sparkSession.read.parquet(path), "shelf", "left").withColumn("parts", parts)
    cut = cut.withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # Part i is indexed in the cells (j, i) and asked for in the cells (i, j), for every part j.
    indexed = F.transform(every, lambda j: F.struct((j * F.col("parts") + F.col("own")).alias("part"), F.lit(True).alias("indexed"), (j == F.col("own")).alias("asked")))
    asked = F.transform(F.filter(every, lambda j: j != F.col("own")),
                        lambda j: F.struct((F.col("own") * F.col("parts") + j).alias("part"), F.lit(False).alias("indexed"), F.lit(True).alias("asked")))
    dealt = cut.select("word", "n", "short", "second", "shelf", F.explode(F.concat(indexed, asked)).alias("c")).select("word", "n", "short", "second", "shelf", "c.*")
    found = dealt.repartition("shelf", "part").sortWithinPartitions("shelf", "part").mapInPandas(_compared, FOUND)
    alone = words.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("long"))
    commonest = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near")))
    out = alone.toDF("word", "n", "n_near", "near", "near_n").union(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), commonest.alias("c"))
    return out.select("word", "n", "n_near", "c.near", (-F.col("c.col1")).alias("near_n"))


def group_spellings(words: DataFrame, times: float = 2) -> DataFrame:
    """Forms and roots of distinct words: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's form is the commonest word near it, if that is at least ``times`` as common (which must be more than 1); else
    it is NULL. The root is the last word reached from form to form, the word itself if it has none.
    """
    common = F.col("near_n") >= times * F.col("n")
    named = materialize(near_words(words).select("word", "n", "n_near", F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")))
    roots = materialize(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:  # every round doubles the distance
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``group_spellings`` of all words of the texts that are long and common enough. NULL and empty texts have none."""
    return group_spellings(materialize(count_words(docs, text, min_letters, min_count)))
