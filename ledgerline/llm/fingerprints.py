"""Document fingerprints by winnowing.

Every run of K words gets a hash; of each WINDOW neighbouring runs the least hash is
kept, the rightmost of equal ones, with its position.  Two texts that share a passage
of K + WINDOW - 1 words therefore share a fingerprint entry, wherever the passage stands,
while only about two in WINDOW + 1 hashes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 5
#: A power of two, as window minima come from halves.
WINDOW = 8
#: Scripts without blanks between words: each character is a word.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+"
#: A hash and a position share a long: 33 bits order by hash, 30 bits put the rightmost first.
PLACES = 1 << 30


def with_fingerprint(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``, an array of (hash, position) by position, for the column ``text``.

    Case, punctuation and white space do not matter.  A text of fewer than K words is
    one run; a text without words, or null, has an empty fingerprint.  Texts that are
    equal have equal fingerprints.
    """
    a, b = f"_{out}_a", f"_{out}_b"
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))
    rows = rows.withColumn(a, F.transform(words, lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.slice(a, F.lit(1), F.greatest(F.size(a) - (K - 1), F.least(F.size(a), F.lit(1)))),
        lambda h, i: F.xxhash64(h, *[F.get(a, i + j) for j in range(1, K)]))
    rows = rows.withColumn(b, runs).withColumn(a, F.transform(
        b, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 31), 30) + (PLACES - 1 - i)))
    width = 1
    while width < WINDOW:
        rows = rows.withColumn(a, _least_of_two(a, width))
        width *= 2
    # windows that would run past the end repeat the last full one, except in a text with none
    full = F.slice(a, F.lit(1), F.greatest(F.size(a) - (WINDOW - 1), F.least(F.size(a), F.lit(1))))
    places = F.transform(F.array_distinct(full), lambda x: (PLACES - 1 - x.bitwiseAND(PLACES - 1)).cast("int"))
    return rows.withColumn(a, places).withColumn(out, F.transform(
        a, lambda i: F.struct(F.get(b, i).alias("hash"), i.alias("position")))).drop(a, b)


def _least_of_two(column: str, apart: int) -> Column:
    return F.transform(column, lambda x, i: F.least(x, F.get(F.col(column), i + apart)))


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 for two empty ones."""
    a, b = one["hash"], other["hash"]
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def written(fingerprint: Column) -> Column:
    """The fingerprint as text: hash:position in hexadecimal and decimal, joined by blanks."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(
        ":", F.hex(x["hash"]), x["position"].cast("string"))), " ")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as text) of every document; other columns are ignored."""
    return with_fingerprint(docs.select("doc_id", "text"), "text", "_print").select(
        "doc_id", written(F.col("_print")).alias("fingerprint"))
