"""Group the spelling variants of a corpus: words one insertion, deletion or replacement apart.

An error leaves one half of a word as it is.  So all words are searched for each half, taken
exactly, and from there on across the other half with one error allowed.  Words are dealt by
their first and by their last letters into blocks, and each block gets an FM-index: the suffixes
of its words in sorted order, where all that begin with a string form an interval that one step
narrows to those with another letter before it.  The index on last letters extends matches to the
left; the one on first letters holds the words backwards and extends them to the right.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .words import ascii_lower

#: A word is a run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words of a block, about.  Letters that more words share are dealt into several blocks.
BLOCK_WORDS = 25_000
#: Words that a task searches for at once.
QUERIES = 10_000


def corpus_words(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` once per word of their text, as ``word``; capitals A-Z become small."""
    runs = docs.withColumn("word", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))).drop("text")
    return runs.withColumn("word", ascii_lower(F.col("word")))


class SuffixIndex:
    """FM-index of distinct, sorted words, each closed by a delimiter.

    Rows are the sorted suffixes; ``before`` holds the sign in front of each.  The delimiters
    rank like their words, so a match closed by one is the number of its word.
    """

    def __init__(self, words: list[str]):
        text = _signs("".join(w + "\0" for w in words))
        n, end = len(text), text == 0
        rank = np.where(end, np.cumsum(end) - 1, text + len(words))
        step = 1
        while True:  # ranks by 1, 2, 4, ... signs, until no two are equal
            key = rank * (rank.max() + 1) + np.roll(rank, -step)
            order = np.argsort(key)
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank.max() == n - 1:
                break
            step *= 2
        self.words, self.rows = len(words), n + 1
        self.before = text[order - 1]
        self.signs = np.unique(text[~end])
        # one sorted array of (sign, row) answers how many signs stand before any row
        self.keys = np.sort(self.before * self.rows + np.arange(n))

    def step(self, sign: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where a row bound moves when ``sign`` is put in front."""
        return np.searchsorted(self.keys, sign * self.rows + row)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All different signs in front of each interval: number of the interval, sign."""
        width = high - low
        wide, narrow = np.flatnonzero(width > len(self.signs)), np.flatnonzero(width <= len(self.signs))
        size = width[narrow]
        row = np.arange(size.sum()) + np.repeat(low[narrow] - np.cumsum(size) + size, size)
        at = np.concatenate([np.repeat(wide, len(self.signs)), np.repeat(narrow, size)])
        sign = np.concatenate([np.tile(self.signs, len(wide)), self.before[row]])
        key = np.unique((at << 22) | sign)
        at, sign = key >> 22, key & ((1 << 22) - 1)
        return at[sign > 0], sign[sign > 0]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) with one error, none in the last ``exact`` signs."""
        size = np.array([len(w) for w in words])
        text, end = _signs("".join(words)), np.cumsum(size)
        start = end - size
        found = []
        # a search is a word, how many of its signs are left, an interval of rows, and whether the error is made
        state = np.array([np.arange(len(words)), size, 0 * size, 0 * size + self.words, 0 * size])
        while state.shape[1]:
            word, left, low, high, _ = free = state[:, (state[4] == 0) & (size[state[0]] - state[1] >= exact[state[0]])]
            at, sign = self.choices(low, high)
            more = free[:, at]
            more[2:] = self.step(sign, more[2]), self.step(sign, more[3]), np.ones(len(at), dtype=int)
            skipped = free[:, left > 0] + np.array([[0], [-1], [0], [0], [1]])
            other = more[:, (more[1] > 0) & (text[np.maximum(start[more[0]] + more[1] - 1, 0)] != sign)]
            state = np.concatenate([state, skipped, more, other - np.array([[0], [1], [0], [0], [0]])], axis=1)
            state = state[:, state[2] < state[3]]

            word, left, low, high, wrong = state
            whole = (left == 0) & (wrong == 1)
            zero = np.zeros(whole.sum(), dtype=int)
            first, last = self.step(zero, low[whole]), self.step(zero, high[whole])
            found.append(np.array([word[whole], first])[:, first < last])
            state = state[:, left > 0]
            sign = text[start[state[0]] + state[1] - 1]
            state[1:4] = state[1] - 1, self.step(sign, state[2]), self.step(sign, state[3])
            state = state[:, state[2] < state[3]]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), dtype=int)
        return pairs[0], pairs[1]


def _signs(text: str) -> np.ndarray:
    """Code points; \\0 is 0."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _dealt(words: DataFrame, least_length: int) -> DataFrame:
    """Words by block: word, n, side, and whether the block indexes the word, searches for it, or both.

    Half of a word has at least half of ``least_length`` letters, so two near words have that many
    first or last letters in common, and meet where words are dealt by them.  Letters that very
    many words share get blocks of their own, where parts of the words meet in turn.
    """
    key = least_length // 2
    sides = F.array(F.struct(F.lit("first").alias("side"), F.left("word", F.lit(key)).alias("letters")),
                    F.struct(F.lit("last").alias("side"), F.right("word", F.lit(key)).alias("letters")))
    placed = words.select("word", "n", F.explode(sides).alias("place")).select("word", "n", "place.*")
    common = stored(placed.groupBy("side", "letters").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
                    .where("parts > 1"), "common-letters")
    blocks = max(1, words.count() // BLOCK_WORDS)
    own = F.pmod(F.xxhash64("word"), "parts")

    def cell(searched: Column, indexed: Column) -> Column:
        return F.struct(searched.alias("searched"), indexed.alias("indexed"),
                        (searched == own).alias("search"), (indexed == own).alias("index"))

    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    cells = F.array_union(F.transform(every, lambda i: cell(own, i)), F.transform(every, lambda i: cell(i, own)))
    return placed.join(common, ["side", "letters"], "left").withColumn("hot", F.when(F.col("parts") > 1, F.col("letters"))) \
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))) \
        .select("word", "n", "side", "hot", F.when(F.col("hot").isNull(), F.pmod(F.xxhash64("letters"), F.lit(blocks))).alias("block"),
                F.explode(cells).alias("cell")).select("word", "n", "side", "hot", "block", "cell.*")


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words in the block, and the most frequent one, of every word that has some."""
    rows = rows.sort_values("word")
    backwards = rows["side"].iloc[0] == "first"
    indexed, asked = rows[rows["index"]], rows[rows["search"]]
    known, counts = indexed["word"].tolist(), indexed["n"].to_numpy()
    out = []
    if known:
        order = np.arange(len(known))
        texts = known
        if backwards:
            texts = [w[::-1] for w in known]
            order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
            texts = [texts[i] for i in order]
        index = SuffixIndex(texts)
        for start in range(0, len(asked), QUERIES):
            words = asked["word"].iloc[start:start + QUERIES].tolist()
            half = np.array([len(w) // 2 for w in words])
            if backwards:
                word, near = index.near([w[::-1] for w in words], half)
            else:
                word, near = index.near(words, np.array([len(w) for w in words]) - half)
                # a word that has the first half too is found from there
                new = [not known[j].startswith(words[i][:half[i]]) for i, j in zip(word, near)]
                word, near = word[new], near[new]
            near = order[near]
            best = np.lexsort((near, -counts[near], word))  # of equal counts the first in code-point order
            first = np.flatnonzero(np.diff(word[best], prepend=-1))
            found = near[best][first]
            out.append(pd.DataFrame({"word": [words[i] for i in word[best][first]], "near": np.diff(first, append=len(best)),
                                     "best": [known[j] for j in found], "best_n": counts[found]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "best": [], "best_n": []})


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (word, form) with ``root``: where the forms lead from each word, itself if it has none."""
    roots = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        further = stored(roots.join(after, "root", "left").select(
            "word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "spelling-roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the far more frequent word that it is a variant of.

    Input: ``word``, one row per occurrence; null and shorter words are left out, as are those with
    fewer than ``least_count`` occurrences, and other columns.  Output, one row per different word:
    word; form, the most frequent word that differs in one inserted, deleted or replaced letter (of
    equally frequent ones the first in code-point order), if it occurs at least ``ratio`` times as
    often, else null; root, the end of the chain of forms; n, the word's occurrences; n_near, how
    many words differ in one letter; form_n, the occurrences of form.  No words give no rows.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "frequent-words")
    near = _dealt(counted, least_length).groupBy("side", "hot", "block", "searched", "indexed") \
        .applyInPandas(_near_words, "word string, near long, best string, best_n long")
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(
        (-F.col("best_n")).alias("n"), F.col("best").alias("form"))).alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(counted.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
