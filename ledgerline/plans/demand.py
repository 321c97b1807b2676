"""Weekly demand forecasts for many products, most of which sell now and then.

Every product's last year is one array of weekly units.  A few simple forecasts, means and medians
over windows of different lengths, are tried on the latest known weeks, and the one that was least
wrong over all products makes the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import lit_date
from ..operators.storage import stored

HISTORY_WEEKS = 52
#: Windows of the means and medians, in weeks.
WINDOWS = (4, 8, 13, 26, 52)
#: The forecasts are tried on so many periods before the first day.
TRIALS = 6


def _mean(weeks: Column) -> Column:
    return F.aggregate(weeks, F.lit(0.0), lambda a, x: a + x) / F.size(weeks)


def _median(weeks: Column) -> Column:
    ordered, n = F.array_sort(weeks), F.size(weeks)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def forecasts(weeks: Column, known: int) -> list[Column]:
    """What each method expects per week after the first ``known`` of the weeks."""
    return [method(F.slice(weeks, max(1, known - n + 1), min(n, known))) for method in (_mean, _median) for n in WINDOWS]


def _difference(units: Column, expected: Column) -> Column:
    """Sum of the distances between weekly units and what was expected of each week."""
    return F.aggregate(F.transform(units, lambda n: F.abs(n - expected)), F.lit(0.0), lambda a, x: a + x)


def weekly_units(lines: DataFrame, first_day: dt.date, weeks: int) -> DataFrame:
    """product_id, history and ahead: units per week of the year before ``first_day`` and of the weeks from it on."""
    number = F.floor(F.datediff(F.to_date("order_date"), lit_date(first_day)) / 7).cast("int")
    sold = lines.select("product_id", "order_qty", number.alias("week")).where(F.col("week").between(-HISTORY_WEEKS, weeks - 1)) \
        .groupBy("product_id", "week").agg(F.sum("order_qty").alias("units"))
    by_week = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"))

    def units(first: int, last: int) -> Column:
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda w: F.coalesce(F.try_element_at("units", w), F.lit(0)))

    return by_week.select("product_id", F.transform(units(-HISTORY_WEEKS, -1), lambda n: n.cast("double")).alias("history"),
                          units(0, weeks - 1).alias("ahead")).where(F.exists("history", lambda n: n > 0))


def product_demand_forecast(lines: DataFrame, first_day: dt.date, weeks: int = 4) -> DataFrame:
    """Expected and actual units of each product sold in the last year, for the weeks from ``first_day`` on.

    ``lines`` are silver order lines; those from ``first_day`` on count as actual units only.
    """
    series = stored(weekly_units(lines, first_day, weeks), "weekly-units")
    errors = []
    for method in range(2 * len(WINDOWS)):
        wrong = F.lit(0.0)
        for trial in range(1, min(TRIALS, HISTORY_WEEKS // (2 * weeks)) + 1):
            known = HISTORY_WEEKS - trial * weeks
            wrong += _difference(F.slice("history", known + 1, weeks), forecasts(F.col("history"), known)[method])
        errors.append(F.coalesce(F.sum(wrong), F.lit(0.0)))
    totals = list(series.agg(*errors).first())
    best = forecasts(F.col("history"), HISTORY_WEEKS)[totals.index(min(totals))]
    return series.select("product_id", best.alias("forecast_units"), F.posexplode("ahead").alias("week", "actual_units")).select(
        "product_id", F.date_add(lit_date(first_day), F.col("week") * 7).alias("week_start"), "forecast_units",
        F.col("actual_units").cast("long").alias("actual_units"))
