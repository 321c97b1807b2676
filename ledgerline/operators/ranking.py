"""Distributed global ranks, tiles, percent ranks and running sums.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These operators compute the same results with the work spread out:

1. ``repartitionByRange`` sorts rows into ranges on the full ordering (ties are
   broken by a unique key, so ranges never split a tie ambiguously);
2. each range numbers its own rows with a window partitioned by range id;
3. a per-range count (one row per range, a proven small bound) is turned into
   offsets and broadcast back, so a row's global number is offset + local.

Only the per-range counts and sums pass through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_start

_PART = "_range_id"
_LOCAL = "_local_rn"


def materialized_ranges(df: DataFrame, order_by: Sequence[Column], num_ranges: int) -> DataFrame:
    """Range-partition ``df`` on ``order_by``, tag each row with its range id and
    checkpoint the result.

    Range boundaries come from a sample of the input; a recomputed input may
    yield different boundaries.  Checkpointing (to the session's checkpoint
    folder) fixes one assignment that every later consumer reads, and cuts the
    lineage so a lost executor re-reads it instead of re-sampling.
    """
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(num_ranges, *order_by) \
        .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return shuffle_start(df.sparkSession)


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number",
                      running_sums: dict[str, str] | None = None,
                      num_ranges: int | None = None, total_name: str | None = None,
                      totals: dict[str, str] | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (which must be a
    strict order: end it with a unique key).

    ``running_sums`` maps output names to columns whose running sum (this row
    included) is added.  ``total_name`` adds the total row count and ``totals``
    maps output names to columns whose grand total is added to every row.
    """
    running_sums = dict(running_sums or {})
    totals = dict(totals or {})
    for out, src in totals.items():
        running_sums.setdefault(f"_tot_src_{out}", src)
    ranged = materialized_ranges(df, order_by, _num_ranges(df, num_ranges))
    local_w = Window.partitionBy(_PART).orderBy(*order_by)
    local = ranged.withColumn(_LOCAL, F.row_number().over(local_w))
    frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in running_sums.items():
        local = local.withColumn(f"_local_{out}", F.sum(src).over(frame))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(src).alias(f"_sum_{out}") for out, src in running_sums.items()]
    per_range = ranged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_range.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
        *[F.sum(f"_sum_{out}").over(before).alias(f"_offset_{out}") for out in running_sums],
        *[F.sum(f"_sum__tot_src_{out}").over(everything).alias(out) for out in totals],
    )
    out = local.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("_offset") + F.col(_LOCAL))
    for o in running_sums:
        out = out.withColumn(o, F.coalesce(F.col(f"_offset_{o}"), F.lit(0)) + F.col(f"_local_{o}"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    drop = [_PART, _LOCAL, "_offset", "_total"] + [f"_offset_{o}" for o in running_sums] \
        + [f"_local_{o}" for o in running_sums] + [f"_tot_src_{o}" for o in totals]
    return out.drop(*drop)


def ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)``: tiles whose sizes differ by at most one, larger first."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_ntile(df: DataFrame, order_by: Sequence[Column], tiles: int, name: str,
                 num_ranges: int | None = None) -> DataFrame:
    numbered = global_row_number(df, order_by, "_pos", num_ranges=num_ranges, total_name="_cnt")
    return numbered.withColumn(name, ntile_from_position(F.col("_pos"), F.col("_cnt"), tiles)) \
        .drop("_pos", "_cnt")


def global_percent_rank(df: DataFrame, value: str, key: str, name: str,
                        num_ranges: int | None = None) -> DataFrame:
    """``percent_rank`` by ``value`` ascending: (rank - 1) / (n - 1), ties share
    the lowest rank, 0 when n = 1.  Ties are resolved with an aggregate and a
    join instead of a window over the tied value, so a value shared by a large
    share of rows is not funnelled into one task."""
    numbered = global_row_number(df, [F.col(value).asc_nulls_first(), F.col(key).asc()], "_pos",
                                 num_ranges=num_ranges, total_name="_cnt")
    first_pos = numbered.groupBy(value).agg(F.min("_pos").alias("_rank"))
    joined = numbered.join(first_pos, numbered[value].eqNullSafe(first_pos[value]), "left") \
        .drop(first_pos[value])
    return joined.withColumn(
        name, F.when(F.col("_cnt") > 1, (F.col("_rank") - 1).cast("double")
                     / (F.col("_cnt") - 1).cast("double")).otherwise(F.lit(0.0))
    ).drop("_pos", "_cnt", "_rank")


def top_k_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (ties broken by the given order).

    Each group is first cut to its local top k inside every input partition,
    then the survivors are ranked again per group, so a group holding a large
    share of the rows never reaches one task with more than k rows per input
    partition.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    local = df.withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", *group).orderBy(*order_by)
    survivors = local.withColumn("_lrank", F.row_number().over(local_w)) \
        .where(F.col("_lrank") <= k).drop("_part", "_lrank")
    return survivors.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def exact_group_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, key: str,
                          probs: dict[str, float], num_ranges: int | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation between closest ranks:
    for sorted values x1..xn the quantile p sits at position 1 + p(n - 1).

    Rows are numbered globally with range partitioning, so no group's values are
    gathered into one task; only the two rows around each target position are
    joined back.  Returns one row per group with one double column per entry of
    ``probs`` (output name -> probability).
    """
    groups = list(group_cols)
    src = df.where(F.col(value).isNotNull())
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).asc(), F.col(key).asc()]
    numbered = global_row_number(src, order, "_pos", num_ranges=num_ranges)
    bounds = numbered.groupBy(*groups).agg(F.min("_pos").alias("_first"),
                                           F.count(F.lit(1)).alias("_n"))
    targets = bounds.select(*groups, "_first", "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in probs.items()
    ])).alias("t")).select(*groups, "_first", "t.q",
                           (F.lit(1.0) + F.col("t.p") * (F.col("_n") - 1)).alias("_h"))
    targets = targets.withColumns({"_lo": F.floor("_h").cast("long"),
                                   "_hi": F.ceil("_h").cast("long")})
    wanted = targets.select(*groups, "q", "_h", (F.col("_first") + F.col("_lo") - 1).alias("_plo"),
                            (F.col("_first") + F.col("_hi") - 1).alias("_phi"))
    vals = numbered.select(F.col("_pos"), F.col(value).cast("double").alias("_v"))
    lo = vals.select(F.col("_pos").alias("_plo"), F.col("_v").alias("_vlo"))
    hi = vals.select(F.col("_pos").alias("_phi"), F.col("_v").alias("_vhi"))
    picked = wanted.join(lo, "_plo").join(hi, "_phi")
    q = F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo"))
    return picked.groupBy(*groups).pivot("q", list(probs)).agg(F.first(q))


def group_running_sums(df: DataFrame, group: Sequence[str], value: str, columns: Sequence[str],
                       num_ranges: int | None = None) -> DataFrame:
    """Running sums of ``columns`` within each group in ascending order of ``value``.

    ``value`` must be unique within its group.  For each column ``c`` the result has ``c_upto``, this
    row included, and ``c_total`` of the group.  A group may be larger than one task holds: each range
    sums its own rows and adds the totals of the group's earlier ranges.
    """
    order = [F.col(c) for c in (*group, value)]
    ranged = materialized_ranges(df, order, _num_ranges(df, num_ranges))
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and range that holds rows of it
    parts = ranged.groupBy(*group, _PART).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    offsets = parts.select(*group, _PART, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before") for c in columns],
                           *[F.sum(f"_{c}").over(by_group).alias(f"{c}_total") for c in columns])
    local = Window.partitionBy(*group, _PART).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({f"{c}_upto": F.sum(c).over(local) for c in columns}).join(offsets, [*group, _PART])
    return summed.withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}_before") for c in columns}) \
        .drop(_PART, *[f"_{c}_before" for c in columns])
