"""Rebuild one period of a stored line table and leave all other days as they are."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import lit_date
from .daily import daily_revenue_series, daily_trends

DAY = "order_day"
#: The same day while lines are on their way to the table.
_DAY = "_order_day"
#: Adds the columns that follow from a line's others, once the lines are in their place.
Derive = Callable[[DataFrame], DataFrame]


def _by_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_DAY, F.to_date("order_date"))


def _write_days(lines: DataFrame, path: str, derive: Derive) -> None:
    # rebalancing gives each day few files, and splits a day that holds very many rows
    placed = lines.hint("rebalance", _DAY).sortWithinPartitions(_DAY)
    derive(placed).withColumn(DAY, F.col(_DAY)).drop(_DAY).write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def store_lines_by_day(lines: DataFrame, path: str, derive: Derive = lambda lines: lines) -> None:
    """Start the line table at ``path``, with one folder per calendar order date."""
    _write_days(_by_day(lines), path, derive)


def read_lines_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("sales_order_id is not null")


def backfill_days(path: str, lines: DataFrame, start_date: dt.date, end_date: dt.date,
                  derive: Derive = lambda lines: lines) -> DataFrame:
    """Replace the stored lines of each order date from ``start_date`` to ``end_date`` by those in ``lines``.

    Files of other days are not touched, and a second run leaves the same table.  Days that have no
    lines any more are replaced as well: an empty row stands for each stored day of the period, which
    readers of the table leave out.
    """
    spark = lines.sparkSession
    def in_period(day: str) -> Column:
        return F.col(day).between(lit_date(start_date), lit_date(end_date))

    # the folder names give the days, and the list is complete before any file is replaced
    days = [r[0] for r in spark.read.parquet(path).where(in_period(DAY)).select(DAY).distinct().collect()]
    emptied = spark.createDataFrame([(d,) for d in days], f"{_DAY} date")
    _write_days(_by_day(lines).where(in_period(_DAY)).unionByName(emptied, allowMissingColumns=True), path, derive)
    return read_lines_by_day(spark, path)


def refreshed_daily_revenue(lines: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Daily and year-to-date revenue of the stored lines; ``refreshed`` marks the days of the backfill."""
    money = "decimal(38,6)"
    return daily_trends(daily_revenue_series(lines)).select(
        "order_date", "total_orders", F.col("total_revenue").cast(money).alias("total_revenue"),
        F.col("ytd_revenue").cast(money).alias("ytd_revenue"),
        F.coalesce(F.col("order_date").between(lit_date(start_date), lit_date(end_date)), F.lit(False)).alias("refreshed"))
