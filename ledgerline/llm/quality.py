"""Quality rules: repetition, length, and perplexity under a model of the corpus itself.

The words of plain documents are counted by language, and from the distinct words their
character n-grams.  Documents that break the other rules or are full of symbols teach the model
nothing, and neither does an n-gram that a single text has: a text would vouch for itself.
Modified Kneser-Ney smoothing turns the counts into probabilities, for unseen n-grams too.
The frequent n-grams go to every task as sorted arrays of hashes beside log probabilities;
the documents' other n-grams are joined to the stored model.  So every n-gram of every
document counts, and no task holds more than a fixed part of the model.  A document whose
perplexity lies far above its language's usual range reads like noise, one far below like a
template; both are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored
from .hashing import mixed

ORDER = 5
#: Marks before and after each word.
START, END = "\x02", "\x03"
#: Tasks receive at most so many n-grams, the most frequent ones, at 16 bytes each.  The result
#: does not depend on it: the values of all others are joined.
SHARED_GRAMS = 4_000_000
#: A language's range of log perplexity: its quartiles, widened by so many times their distance,
#: and at least by so much.  Most good texts that quote another language stay within it; those that are
#: largely in another language than their own do not.
WIDER = 3.0
LEAST_MARGIN = 0.8

#: Documents that a task measures at once, and words per language whose probability it remembers.
DOCS_AT_ONCE = 1000
KNOWN_WORDS = 400_000

LEAST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = b"#*$%&|<>"
#: The model learns from documents with at most so many symbols per word.
MOST_SYMBOLS = 0.1


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; for each word its text and its place among the distinct words; and these."""
    split = [t.split() for t in texts]  # of bytes: at ASCII white space alone
    n = np.array([len(w) for w in split])
    word, distinct = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
    return n, np.repeat(np.arange(len(n)), n), word, distinct


def symbols(texts: list[bytes]) -> np.ndarray:
    return np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts])


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word, n, c, low, high: occurrences in all documents and in plain ones.

    low and high are the least and the greatest hash of a plain text with the word; they are equal
    if there is only one, and low is above high if there is none.
    """
    none = np.iinfo(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
                n, doc, word, distinct = split_words(texts)
                if not len(word):
                    continue
                plain = (n >= LEAST_WORDS) & (repeated_words(doc, word, len(n)) <= MOST_REPEATED * n) \
                    & (symbols(texts) <= MOST_SYMBOLS * n)
                language, names = pd.factorize(np.array(batch.column(0).to_pylist(), dtype=object))
                key = language[doc] * len(distinct) + word
                order = np.argsort(key, kind="stable")
                first = np.flatnonzero(np.diff(key[order], prepend=-1))
                text, counts = batch.column(2).to_numpy()[doc][order], plain[doc][order]
                key = key[order][first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[key // len(distinct)], pa.string()),
                    pa.array(distinct[key % len(distinct)], pa.binary()).cast(pa.string()),
                    pa.array(np.diff(first, append=len(order))), pa.array(np.add.reduceat(counts.astype(np.int64), first)),
                    pa.array(np.minimum.reduceat(np.where(counts, text, none.max), first)),
                    pa.array(np.maximum.reduceat(np.where(counts, text, none.min), first))],
                    names=["lang", "word", "n", "c", "low", "high"])

    return docs.select("lang", "text", F.xxhash64("text").alias("hash")) \
        .mapInArrow(run, "lang string, word string, n long, c long, low long, high long") \
        .groupBy("lang", "word").agg(*_totals())


def _totals() -> list[Column]:
    """How the columns of ``word_counts`` add up."""
    return [F.sum("n").alias("n"), F.sum("c").alias("c"), F.min("low").alias("low"), F.max("high").alias("high")]


def gram_counts(docs: DataFrame) -> DataFrame:
    """lang, gram, n, c: the n-grams of length ORDER in the words of the documents.

    n counts all occurrences, c those in plain documents that a reader of one of them finds
    elsewhere: one less than there are, and none if only one text has the n-gram.
    """
    words = word_counts(docs)
    signs = F.split(F.concat(F.lit(START * (ORDER - 1)), F.col("word"), F.lit(END)), "")
    grams = F.transform(F.sequence(F.lit(1), F.size("signs") - (ORDER - 1)),
                        lambda i: F.array_join(F.slice("signs", i, ORDER), ""))
    return words.withColumn("signs", signs).select("lang", "n", "c", "low", "high", F.explode(grams).alias("gram")) \
        .groupBy("lang", "gram").agg(*_totals()) \
        .select("lang", "gram", "n", F.when(F.col("low") < F.col("high"), F.col("c") - 1).otherwise(0).alias("c"))


def _discounts(grams: DataFrame) -> DataFrame:
    """Per language, what a count of 1, 2 and 3 or more gives up."""
    n = grams.groupBy(F.col("lang").alias("l")).agg(*[F.count_if(F.col("c") == i).alias(f"n{i}") for i in range(1, 5)])
    y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))

    def discount(i: int) -> Column:
        value = i - (i + 1) * y * F.try_divide(f"n{i + 1}", f"n{i}")
        return F.greatest(F.lit(0.1), F.least(F.coalesce(value, F.lit(i / 2)), F.lit(i * 0.95))).alias(f"d{i}")

    return n.select("l", *[discount(i) for i in (1, 2, 3)])


def kneser_ney(highest: DataFrame) -> DataFrame:
    """lang, gram, n, value: the log probability of each n-gram's last sign after the others.

    Shorter n-grams smooth the longer ones.  They count by the number of different signs before
    them, save at the start of a word, where nothing else can stand before.  N-grams with a count
    of 0 get their whole probability from the shorter ones.
    """
    counts = [highest]
    for n in range(ORDER - 1, 0, -1):
        gram = F.substring("gram", 2, n)
        counts.append(counts[-1].groupBy("lang", gram.alias("gram")).agg(
            F.when(F.first(gram).startswith(START), F.sum("c")).otherwise(F.count_if(F.col("c") > 0)).alias("c")))
    signs = counts[-1].groupBy(F.col("lang").alias("l")).agg((1 / (F.count(F.lit(1)) + 1)).alias("p"))
    shorter = signs.withColumn("shorter", F.lit(""))
    for n, grams in enumerate(reversed(counts), start=1):
        context = Window.partitionBy("lang", "context")
        c = F.col("c")
        # the windows come before the join by language, whose partitions would hold a language each
        table = grams.withColumn("context", F.substring("gram", 1, n - 1)).withColumn("shorter", F.substring("gram", 2, n - 1)) \
            .select("*", F.sum("c").over(context).alias("total"), F.count_if(c == 1).over(context).alias("once"),
                    F.count_if(c == 2).over(context).alias("twice"), F.count_if(c > 2).over(context).alias("often"))
        kept = c - F.when(c == 0, 0).when(c == 1, F.col("d1")).when(c == 2, F.col("d2")).otherwise(F.col("d3"))
        given_up = F.col("d1") * F.col("once") + F.col("d2") * F.col("twice") + F.col("d3") * F.col("often")
        table = table.join(_discounts(grams), F.col("lang") == F.col("l")).drop("l") \
            .withColumn("kept", kept).withColumn("weight", F.coalesce(F.try_divide(given_up, F.col("total")), F.lit(1.0)))
        table = table.join(shorter.withColumnRenamed("shorter", "s"), (F.col("lang") == F.col("l")) & (F.col("shorter") == F.col("s"))) \
            .select(*grams.columns, (F.coalesce(F.try_divide("kept", "total"), F.lit(0.0)) + F.col("weight") * F.col("p")).alias("p"))
        table = stored(table, f"grams-{n}")
        shorter = table.select(F.col("lang").alias("l"), F.col("gram").alias("shorter"), "p")
    return table.select("lang", "gram", "n", F.log("p").alias("value"))


class Model:
    """Log probabilities of n-grams (lang, gram, value), in an array sorted by the n-grams' hashes."""

    def __init__(self, grams: pa.Table):
        self.language = {name: i for i, name in enumerate(sorted(grams["lang"].unique().to_pylist()))}
        signs = np.frombuffer("".join(grams["gram"].to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, ORDER)
        own = np.array([self.language[x] for x in grams["lang"].to_pylist()], dtype=np.uint64)
        keys = self.key(own, signs)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], grams["value"].to_numpy()[order]

    @staticmethod
    def key(language: np.ndarray, signs: np.ndarray) -> np.ndarray:
        value = mixed(language)
        for i in range(signs.shape[1]):
            value = mixed(value * np.uint64(31) + signs[:, i])
        return value

    def score(self, language: str, words: list[str]) -> tuple[np.ndarray, dict[str, list[str]]]:
        """Log probability of each word, without the n-grams that the model lacks; these, by word."""
        marked = [START * (ORDER - 1) + w + END for w in words]
        n = np.array([len(w) + 1 for w in words])
        text = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), n)
        first = np.arange(len(word)) + word * (ORDER - 1)
        own = np.full(len(word), self.language.get(language, len(self.language)), dtype=np.uint64)
        keys = self.key(own, text[first[:, None] + np.arange(ORDER)])
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(word), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        missing: dict[str, list[str]] = defaultdict(list)
        begins = np.cumsum(n) - n
        for i in np.flatnonzero(~known):
            w, start = word[i], i - begins[word[i]]
            missing[words[w]].append(marked[w][start:start + ORDER])
        return np.bincount(word[known], self.values[at[known]], len(words)), missing


def language_model(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Model of the documents: its frequent n-grams in arrays, and the table of all others.

    lang must not be null.
    """
    grams = kneser_ney(stored(gram_counts(docs), "gram-counts"))
    n, rare = grams.count(), 0
    if n > SHARED_GRAMS:
        rare = grams.agg(F.percentile_approx("n", 1 - SHARED_GRAMS / n, 10000)).first()[0]
        while grams.where(F.col("n") > rare).count() > SHARED_GRAMS:  # the percentile is approximate
            rare += max(1, rare // 100)
    return Model(grams.where(F.col("n") > rare).select("lang", "gram", "value").toArrow()), grams.where(F.col("n") <= rare)


def repeated_words(doc: np.ndarray, word: np.ndarray, docs: int) -> np.ndarray:
    """Per document, words that lie in a run of three words found twice or more in it."""
    if len(word) < 3:
        return np.zeros(docs, dtype=np.int64)
    inside = doc[2:] == doc[:-2]
    value = mixed(doc[2:].astype(np.uint64))
    for part in (word[:-2], word[1:-1], word[2:]):
        value = mixed(value * np.uint64(31) + part.astype(np.uint64))
    _, back, count = np.unique(value[inside], return_inverse=True, return_counts=True)
    again = np.zeros(len(word) + 2, dtype=bool)
    again[2:-2][inside] = count[back] > 1
    covered = again[2:] | again[1:-1] | again[:-2]  # a run covers its first word and the two after it
    return np.bincount(doc, covered, docs).astype(np.int64)


def measures(docs: DataFrame, model: Model) -> DataFrame:
    """Counts of every document (doc_id, lang, text), and its log probability under the model.

    row numbers the results; missing lists the document's n-grams that the model lacks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, lang string, row long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, log_probability double, missing array<string>")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores: dict[str, dict[str, float]] = defaultdict(dict)
        unknown: dict[str, dict[str, list[str]]] = defaultdict(dict)
        row = TaskContext.get().partitionId() << 40

        def score(language: str, words: list[str]) -> np.ndarray:
            """Log probability of each word; words met before in this task are looked up."""
            known = scores[language]
            if len(known) > KNOWN_WORDS:
                known.clear()
                unknown[language].clear()
            new = [w for w in words if w not in known]
            if new:
                values, missing = shared.value.score(language, new)
                known.update(zip(new, values.tolist()))
                unknown[language].update(missing)
            return np.array([known[w] for w in words])

        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
                n, doc, word, distinct = split_words(texts)
                plain = [w.decode() for w in distinct]
                chars = np.bincount(doc, np.array([len(w) for w in plain], dtype=float)[word], len(n)) if len(word) else n * 0.0
                total = np.zeros(len(n))
                missing: list[list[str]] = [[] for _ in texts]
                language = np.array(batch.column(1).to_pylist(), dtype=object)
                for name in set(language):
                    mine = np.flatnonzero((language == name)[doc])
                    if len(mine):
                        own, back = np.unique(word[mine], return_inverse=True)
                        total += np.bincount(doc[mine], score(name, [plain[i] for i in own])[back], len(n))
                        left = unknown[name]
                        for i in mine[np.array([plain[i] in left for i in own])[back]]:
                            missing[doc[i]] += left[plain[word[i]]]
                lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(row + np.arange(len(n))), pa.array(n, pa.int64()),
                    pa.array(chars.astype(np.int64)),
                    pa.array(symbols(texts), pa.int64()),
                    pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                    pa.array(repeated_words(doc, word, len(n))), pa.array(total), pa.array(missing, pa.list_(pa.string()))],
                    names=names)
                row += len(n)

    return docs.select("doc_id", "lang", "text").mapInArrow(run, schema)


def with_perplexity(measured: DataFrame, others: DataFrame) -> DataFrame:
    """``measured`` with log_perplexity per sign, the ends of words included; null without words.

    ``others`` holds the n-grams that the model left out.  None of them is frequent, so no key
    of the join is hot.
    """
    more = measured.select("row", "lang", F.explode("missing").alias("gram")).join(others, ["lang", "gram"]) \
        .groupBy("row").agg(F.sum("value").alias("more"))
    signs = F.col("word_chars") + F.col("n_words")
    total = F.col("log_probability") + F.coalesce("more", F.lit(0.0))
    return measured.drop("missing").join(more, "row", "left") \
        .withColumn("log_perplexity", F.round(F.try_divide(-total, signs), 6))  # sums differ in their last digits


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Which documents are worth keeping, and why.

    Input: doc_id, lang, text; other columns are ignored.  Output: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or
    more than half of them in repeated runs), log_perplexity, and kept.  Null and empty
    texts have no words and fail.  A null language is a language of its own.  Repeated rows
    stay, an empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    model, others = language_model(rows)
    measured = stored(with_perplexity(stored(measures(rows, model), "quality-measures"), others), "perplexities")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10000)
    ranges = measured.where(~failed).groupBy("lang").agg(quartiles.alias("q"))
    margin = F.greatest((F.col("q")[1] - F.col("q")[0]) * WIDER, F.lit(LEAST_MARGIN))
    ranges = ranges.select("lang", (F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high"))
    ranges = stored(ranges, "perplexity-ranges")  # its known size lets the documents stay where they are
    usual = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return measured.join(ranges, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "log_perplexity", (~failed & usual).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns.

    Rows are told apart by id and text, so a bad text takes no other with its id along.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    verdicts = quality_verdicts(docs.select(key.alias("doc_id"), "lang", "text"))
    rejected = stored(verdicts.where("not kept").select(F.col("doc_id").alias("_key")).distinct(), "rejected")
    return docs.withColumn("_key", key).join(rejected, "_key", "left_anti").select(*docs.columns)
