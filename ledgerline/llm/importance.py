"""Draw the documents that most resemble a target collection, by importance resampling.

Words and pairs of words are hashed into buckets.  A bucket that is fuller in the target than in
the documents has a positive gain, the log ratio of its two shares, and a document weighs the mean
gain of its features.  Random noise from the Gumbel distribution turns the highest scores into a
draw without replacement in which better documents are likelier.

Words come from the `tokenizers` library: a regex splitter that needs no training returns them with
their offsets, and a pair of offsets cuts each window of words from the text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ..operators.ranking import global_row_number
from ..operators.storage import stored
from .words import ascii_lower

#: ASCII signs other than digits and small letters stand between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that the splitter gets at once, about; longer texts are cut between words.
PART = 1_000_000


def word_offsets(text: str) -> np.ndarray:
    """Start and end of every word, one row each."""
    split = pre_tokenizers.Split(Regex(BETWEEN), "removed")
    parts, start = [np.zeros((0, 2), dtype=np.int64)], 0
    while start < len(text):
        stop = text.find(" ", start + PART)
        stop = len(text) if stop < 0 else stop
        found = [offsets for _, offsets in split.pre_tokenize_str(text[start:stop])]
        parts.append(np.array(found, dtype=np.int64).reshape(-1, 2) + start)
        start = stop
    return np.concatenate(parts)


def feature_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words, joined by one space."""
    text = re.sub(BETWEEN, " ", text)  # so a run of words is a slice
    words = word_offsets(text)
    found = [np.fromiter((zlib.crc32(text[a:b].encode()) for a, b in zip(words[:, 0].tolist(), words[n:, 1].tolist())),
                         np.int64, max(0, len(words) - n)) for n in range(longest)]
    return len(words), (np.concatenate(found) % buckets).astype(np.int32)


def hashed_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """The columns of ``texts`` but the last, text, with n_words and the buckets of its features."""
    rows = texts.withColumn("text", ascii_lower(F.col("text")))
    kept = texts.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = zip(*[feature_buckets(t or "", longest, buckets) for t in batch["text"].to_pylist()]) \
                if batch.num_rows else ((), ())
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            arrays = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(n_words, pa.int64()), arrays],
                                             names=[*kept, "n_words", "buckets"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema.fields[:-1])
    return rows.mapInArrow(run, schema + "n_words long, buckets array<int>")


def histogram(hashed: DataFrame, buckets: int) -> list[int]:
    """Features per bucket.  Every task adds up its own before they are summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = dict(hashed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(i, 0) for i in range(buckets)]


def bucket_gains(target: list[int], source: list[int]) -> list[int]:
    """Log ratio of each bucket's smoothed share in the target and in the source, in thousandths."""
    t_all, s_all = float(sum(target) + len(target)), float(sum(source) + len(source))
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target, source)]


def weighed(hashed: DataFrame, gains: list[int]) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain rounded down; 0 without features."""
    kind = hashed.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains)
        for batch in batches:
            n = batch["buckets"].value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(n)), n)
            total = np.zeros(len(n), dtype=np.int64)
            np.add.at(total, doc, gain[batch["buckets"].flatten().to_numpy()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(n, pa.int64()),
                                              pa.array(total // np.maximum(n, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.select("doc_id", "n_words", "buckets").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
                    buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Score of every document, and its place in the draw.

    Input: doc_id and text of the documents, text of the target; other columns are ignored.
    Output, one row per input row: doc_id; n_features; weight; score, the weight with the noise that
    ``seed`` and doc_id give; rank, from 1 for the highest score, of the ``percent`` of documents with
    ``least_words`` words or more that are drawn, else null.  Of equal scores the smaller doc_id comes
    first.  Null and empty texts have no features and weigh 0; an empty target leaves the gains to
    the documents' own shares.  Repeated rows count and are drawn one by one.
    """
    hashed = stored(hashed_features(docs.select("doc_id", "text"), longest, buckets), "feature-buckets")
    gains = bucket_gains(histogram(hashed_features(target.select("text"), longest, buckets), buckets), histogram(hashed, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    point = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2 ** 32
    noise = F.floor(-1000 * F.log(-F.log(point)))
    scored = weighed(hashed, gains).withColumn("score", F.col("weight") + noise) \
        .withColumn("long", (F.col("n_words") >= least_words).cast("long"))
    order = [F.desc("long"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    placed = global_row_number(scored, order, "place", totals={"eligible": "long"})
    drawn = F.col("place") <= F.floor(F.col("eligible") * percent / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place").cast("long")).alias("rank"))
