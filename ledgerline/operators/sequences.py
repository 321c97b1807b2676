"""Per-key sequence operators that stay parallel when one key is very large.

A window partitioned by a key sends all of that key's rows to one task.  When
one customer may hold a large share of all orders, that task becomes the whole
job.  These operators instead range-partition on (key, order): a large key is
spread over many ranges, each range works on its own rows, and the few
boundary values that cross ranges (one row per range and key) are exchanged
through a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RID = "_seq_range"


def _ranged(df: DataFrame, key: str, order_cols: list[str], num_ranges: int | None) -> DataFrame:
    """Range-partitioned rows tagged with their range id, checkpointed once so
    every consumer sees the same assignment."""
    from .ranking import materialized_ranges
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return materialized_ranges(df, [F.col(key), *[F.col(c) for c in order_cols]], n) \
        .withColumnRenamed("_range_id", _RID)


def previous_in_sequence(df: DataFrame, key: str, order_col: str, value_col: str, out: str,
                         tie_cols: tuple[str, ...] = (), num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: ``value_col`` of the previous row of the same key in the order
    (``order_col``, *``tie_cols``), NULL for the key's first row."""
    order = [order_col, *tie_cols]
    r = _ranged(df, key, order, num_ranges)
    local_w = Window.partitionBy(_RID, key).orderBy(*order)
    local = r.withColumns({"_lprev": F.lag(value_col).over(local_w),
                           "_lpos": F.row_number().over(local_w)})
    last_per_range = r.groupBy(_RID, key).agg(
        F.max_by(F.col(value_col), F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = last_per_range.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy(_RID))).drop("_last")
    joined = local.join(carried, [_RID, key], "left")
    return joined.withColumn(out, F.when(F.col("_lpos") == 1, F.col("_carry"))
                             .otherwise(F.col("_lprev"))) \
        .drop(_RID, "_lprev", "_lpos", "_carry")


def session_numbers(df: DataFrame, key: str, ts_col: str, gap_seconds: int, out: str,
                    tie_cols: tuple[str, ...] = (), num_ranges: int | None = None) -> DataFrame:
    """Number each key's rows into sessions (1, 2, ...): a new session starts at
    the key's first row and whenever ``ts_col`` is more than ``gap_seconds``
    after the previous row's."""
    with_prev = previous_in_sequence(df, key, ts_col, ts_col, "_prev_ts", tie_cols, num_ranges)
    starts = with_prev.withColumn("_start", (F.col("_prev_ts").isNull() | (
        F.col(ts_col) > F.col("_prev_ts") + F.make_dt_interval(secs=F.lit(gap_seconds))))
        .cast("int")).drop("_prev_ts")
    order = [ts_col, *tie_cols]
    r = _ranged(starts, key, order, num_ranges)
    local_w = Window.partitionBy(_RID, key).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.withColumn("_lcount", F.sum("_start").over(local_w))
    per_range = r.groupBy(_RID, key).agg(F.sum("_start").alias("_starts"))
    before = Window.partitionBy(key).orderBy(_RID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0))) \
        .drop("_starts")
    return local.join(offsets, [_RID, key], "left").withColumn(
        out, (F.col("_offset") + F.col("_lcount")).cast("int")) \
        .drop(_RID, "_lcount", "_offset", "_start")
