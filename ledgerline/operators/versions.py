"""Row versions: latest version per key, exact-duplicate removal and upserts.

Source extracts deliver several versions of an order and repeat some rows
exactly.  These operators turn them into current state with hash aggregates,
which combine map-side before the shuffle, so a key with many versions never
lands whole in one task before it has been reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], order_col: str,
                    columns: Sequence[str] | None = None, count_col: str | None = None) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_col``.

    Rows that share key and ``order_col`` must be identical copies, so no tie
    remains and the result does not depend on row order.  ``max_by`` is a
    declarative aggregate, so Spark combines partial winners map-side.  Each
    column has an aggregate of its own, so those that no later step reads are
    never shuffled; all of them see the rows in one order and pick the same row.
    ``count_col`` optionally adds the number of distinct ``order_col`` values
    seen per key (the number of versions).
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    aggs = [F.max_by(c, order_col).alias(f"_{c}") for c in columns]
    if count_col:
        aggs.append(F.count_distinct(F.col(order_col)).cast("int").alias(count_col))
    filtered = df.where(F.col(order_col).isNotNull())
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    out = filtered.groupBy(*keys).agg(*aggs)
    select = [F.col(k) for k in keys] + [F.col(f"_{c}").alias(c) for c in columns]
    if count_col:
        select.append(F.col(count_col))
    return out.select(*select)


def distinct_rows(df: DataFrame, partition_key: str | None = None) -> DataFrame:
    """Drop exact repeated rows.

    With ``partition_key`` the rows are first hash-partitioned on that column;
    the de-duplicating aggregate then needs no further exchange, and a later
    join or aggregate on the same key reuses the partitioning.
    """
    if partition_key:
        df = df.repartition(F.col(partition_key))
    return df.dropDuplicates()


def merge_latest(state: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Upsert a batch of versions into a current-state table.

    A batch row replaces the stored row only when its ``order_col`` is greater;
    older or equal versions change nothing, so replaying a batch is a no-op and
    batches may arrive in any order.
    """
    columns = [c for c in state.columns if c != key]
    stacked = state.select(key, *columns).unionByName(batch.select(key, *columns))
    return latest_versions(stacked, key, order_col, columns)


def version_pairs(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Distinct (key, version) pairs: the narrow ledger from which version counts
    are derived.  Merging ledgers is a union plus ``distinct``, so replays and
    overlapping batches never double count."""
    return (df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
            .select(key, order_col).distinct())


def count_versions(pairs: DataFrame, key: str, count_col: str = "versions") -> DataFrame:
    return pairs.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(count_col))
