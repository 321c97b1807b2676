"""Mix sources to target weights without sorting the documents.

Every row has a fixed point in [0, 2^60), the hash of its id.  A source's share is
a number of whole passes over the source plus the rows whose point lies below a
threshold.  The threshold is found from histograms: words are summed by source and
hash bucket, the bucket where the budget runs out is split into finer buckets, and
so on; only rows of that one bucket are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored
from .words import word_count

BITS = 60
LEVEL_BITS = 12
LEVELS = 3


def hash_point(key: Column) -> Column:
    """A row's fixed place between 0 and 2^60, from its id alone."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_passes: int) -> DataFrame:
    """Words wanted from each source; ``sizes`` has one row per source (source, source_size).

    Sources take the weights in turn, ordered by code point with null last.  They
    split ``share`` times all words by weight, and none gets more than ``max_passes``
    times its own words: what it cannot use goes to the others by weight.  Sorted by
    the level at which a source fills up, the full ones come first, so one running
    sum gives the final level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_passes))
    table = sizes.withColumn("weight", weight).withColumn("limit", limit)
    everything = Window.partitionBy(F.lit(0))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) \
        - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    table = table.withColumn("open", F.col("limit") > F.col("weight") * F.col("level"))
    # the first source that does not fill up has the level that holds for all open ones
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return table.select("source", "source_size", F.when(
        F.col("open"), F.col("weight") * level).otherwise(F.col("limit")).alias("target"))


def mix_thresholds(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_passes: int = 2) -> DataFrame:
    """Per source its size, target, whole passes and hash threshold.

    ``rows`` has source, size and point.  After three levels a bucket is 2^-36 of a
    source, which holds one row or rows of one id; it is taken if that comes nearer
    to the target.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_passes)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    state = targets.withColumn("passes", passes).select(
        "source", "source_size", "target", "passes",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("wanted"),
        F.lit(0).cast("long").alias("prefix"))
    state = stored(state, "mix-targets")
    for level in range(1, LEVELS + 1):
        shift = BITS - LEVEL_BITS * level
        here = F.shiftrightunsigned("point", shift)
        known = state.select(F.col("source").alias("s"), "prefix")
        inside = rows if level == 1 else rows.join(
            known, F.col("source").eqNullSafe(F.col("s"))
            & (F.shiftrightunsigned("point", shift + LEVEL_BITS) == F.col("prefix")))
        histogram = inside.groupBy("source", here.alias("bucket")).agg(F.sum("size").alias("n")) \
            .withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))) \
            .select(F.col("source").alias("h"), "bucket", "n", "upto")
        # the bucket in which the budget runs out; past the last one if it never does
        found = state.join(histogram, F.col("source").eqNullSafe(F.col("h")), "left") \
            .groupBy("source", "source_size", "target", "passes", "wanted", "prefix").agg(
                F.min(F.when(F.col("upto") > F.col("wanted"), F.struct("bucket", "upto", "n"))).alias("b"))
        state = stored(found.select(
            "source", "source_size", "target", "passes",
            F.coalesce(F.col("wanted") - (F.col("b.upto") - F.col("b.n")), F.lit(0.0)).alias("wanted"),
            F.coalesce("b.bucket", F.shiftleft(F.col("prefix") + 1, LEVEL_BITS)).alias("prefix"),
            F.coalesce("b.n", F.lit(0)).alias("last")), f"mix-level{level}")
    threshold = F.col("prefix") + F.when(F.col("wanted") * 2 > F.col("last"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "passes", threshold.alias("threshold"))


def copies_taken(point: Column) -> Column:
    """How often the mix takes a row, given the columns of ``mix_thresholds``."""
    below = F.shiftrightunsigned(point, BITS - LEVEL_BITS * LEVELS) < F.col("threshold")
    return F.col("passes") + F.when(below, 1).otherwise(0)


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_passes: int = 2) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Input: doc_id, text, source; other columns are ignored.  Output: doc_id, size,
    source_size, target, taken.  A null or empty text has size 0; a null source is a
    source of its own, last in order.  Rows that share an id share their fate.  An
    empty table gives an empty result, and reruns give the same rows.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              hash_point(F.col("doc_id")).alias("point")), "mix-rows")
    plan = mix_thresholds(rows, weights, share, max_passes).withColumnRenamed("source", "s")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies_taken(F.col("point"))).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_passes: int = 2) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns."""
    rows = stored(docs.select("source", word_count(F.col("text")).alias("size"),
                              hash_point(F.col("doc_id")).alias("point")), "mix-rows")
    plan = mix_thresholds(rows, weights, share, max_passes).select(
        F.struct("passes", "threshold", "source").alias("_mix"))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    times = F.col("_mix.passes") + F.when(
        F.shiftrightunsigned(hash_point(F.col("_row.doc_id")), BITS - LEVEL_BITS * LEVELS)
        < F.col("_mix.threshold"), 1).otherwise(0)
    return row.join(plan, F.col("_row.source").eqNullSafe(F.col("_mix.source"))) \
        .select("_row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("_row.*")
