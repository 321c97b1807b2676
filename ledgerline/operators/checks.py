"""Data-quality check primitives.

A check finds violations in a table.  Each primitive returns the violations
(grouped by offending value where the check groups) and ``summarize`` reduces
violations to one report row ``(failures, failed_rows)``:

* ``failures`` counts what the check reports: NULL rows for not-null, offending
  distinct values (or key tuples) for the grouped checks;
* ``failed_rows`` counts the records behind those failures.

Not-null checks over many columns of one table run as a single aggregation
pass.  Key checks use aggregates and anti-joins, so they scale with the data
and never pair rows up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import lit_date, lit_ts

REPORT_COLUMNS = ("check_name", "column_name", "failures", "failed_rows", "status")


def not_null_summary(df: DataFrame, columns: Sequence[str], check_name: str = "not_null") -> DataFrame:
    """One report row per column: the number of NULL rows, in a single pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n{i}")
                      for i, c in enumerate(columns)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")
    return stacked.select(F.lit(check_name).alias("check_name"), "column_name",
                          F.col("failures").cast("long").alias("failures"),
                          F.col("failures").cast("long").alias("failed_rows"))


def unique_violations(df: DataFrame, columns: Sequence[str] | str,
                      skip_nulls: bool = True) -> DataFrame:
    """Values (or value tuples) seen more than once, with their row counts.

    With ``skip_nulls`` a NULL value is never a duplicate (single-column unique);
    without it NULLs group together (unique combination of columns)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    src = df
    if skip_nulls:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("n"))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Distinct non-NULL child keys without a parent, with row counts.

    Rows are counted by key before the anti-join, so a key with very many rows is one row there."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")) \
        .join(keys, column, "left_anti")


def positive_violations(df: DataFrame, column: str) -> DataFrame:
    """Values <= 0 or NULL, grouped by value (NULL forms one group)."""
    c = F.col(column)
    return df.where((c <= 0) | c.isNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def percentage_violations(df: DataFrame, column: str, lo: float = 0, hi: float = 100) -> DataFrame:
    """Values outside [lo, hi] or NULL, grouped, with the kind of violation."""
    c = F.col(column)
    bad = df.where((c < lo) | (c > hi) | c.isNull())
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "violation_type", F.when(F.col(column).isNull(), "NULL value")
        .when(F.col(column) < lo, "Below minimum").otherwise("Above maximum"))


def future_date_violations(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Non-NULL values after midnight of ``as_of``'s date (09:00 that day fails)."""
    midnight = lit_ts(dt.datetime(as_of.year, as_of.month, as_of.day))
    c = F.col(column)
    return df.where(c.isNotNull() & (c > midnight)).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))


def date_range_violations(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Values before ``start`` or after midnight of ``end``; NULL passes."""
    c = F.col(column)
    lo, hi = lit_date(start).cast("timestamp_ntz"), lit_date(end).cast("timestamp_ntz")
    return df.where(c.isNotNull() & ((c < lo) | (c > hi))).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))


def summarize(violations: DataFrame, check_name: str, column_name: str) -> DataFrame:
    """Reduce grouped violations (one row per offending value, with ``n`` rows)
    to one report row."""
    return violations.agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failed_rows"),
    ).select(F.lit(check_name).alias("check_name"), F.lit(column_name).alias("column_name"),
             "failures", "failed_rows")


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
