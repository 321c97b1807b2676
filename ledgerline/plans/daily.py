"""Daily sales mart over completed silver lines.

One aggregation keyed by calendar order date produces every daily measure;
trend windows (year-to-date, lags, moving averages, growth) then run over the
daily series, which has at most one row per calendar date, so its size is
bounded by the date range rather than by the data volume.

Measures kept as the business defined them:

* order totals, tax and freight are summed once per *line*, which inflates
  ``total_revenue_with_tax`` and ``avg_order_value`` for multi-line orders;
* the channel and tier "order" counts count lines;
* "day" and "week" lags and averages count rows, so a missing date shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import (count_if, fiscal_quarter, fiscal_year, int_mean, is_weekday,
                                is_weekend, lit_ts, month_name, weekday_name)


def _pct_or_null(num, den):
    """num / den x 100 as a double, NULL unless den > 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0)


def daily_measures(completed: DataFrame) -> DataFrame:
    """One row per calendar order date (a NULL date forms one row) with every
    daily measure of the mart.  Unused measures are pruned by Catalyst when a
    caller selects only some columns."""
    c = F.col
    gross = c("unit_price") * c("order_qty")
    discounted = c("unit_price_discount") > 0
    online = c("online_order_flag") == 1
    tier = rules.order_value_tier("order_total_due")
    perf = rules.shipping_performance("ship_date", "due_date")
    band = rules.line_value_band("line_total")
    lines = completed.withColumn("order_date", F.to_date("order_date"))
    # Distinct counts run in their own narrow aggregate: Spark expands each row
    # once per distinct column, and keeping the many ordinary aggregates out of
    # that expansion keeps the expanded rows small.  Both aggregates read the
    # same exchanges of the source tables, which Spark reuses.
    distinct = lines.groupBy("order_date").agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count_distinct("order_detail_id").alias("total_line_items"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products_sold"),
        F.count_distinct("territory_id").alias("territories_with_sales"),
    ).withColumnRenamed("order_date", "_d")
    regular = lines.groupBy("order_date").agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum(gross).alias("total_gross_revenue"),
        F.sum(gross - c("line_total")).alias("total_discounts_given"),
        F.sum("order_tax_amount").alias("total_tax_collected"),
        F.sum("order_freight").alias("total_freight_revenue"),
        F.sum("order_total_due").alias("total_revenue_with_tax"),
        F.avg(c("line_total").cast("double")).alias("avg_line_item_value"),
        F.max("order_total_due").alias("largest_order_value"),
        F.min("order_total_due").alias("smallest_order_value"),
        F.sum("order_qty").cast("long").alias("total_units_sold"),
        int_mean("order_qty").alias("avg_units_per_line_item"),
        F.max("order_qty").cast("int").alias("max_units_in_single_line"),
        count_if(discounted).alias("discounted_line_items"),
        count_if(c("unit_price_discount") == 0).alias("full_price_line_items"),
        F.avg(F.when(discounted, c("discount_percentage"))).alias("avg_discount_percentage"),
        F.sum(F.when(online, c("line_total")).otherwise(0)).alias("online_revenue"),
        F.sum(F.when(~online, c("line_total")).otherwise(0)).alias("offline_revenue"),
        count_if(online).alias("online_orders_count"),
        count_if(~online).alias("offline_orders_count"),
        count_if(tier == "Enterprise").alias("enterprise_orders"),
        count_if(tier == "High Value").alias("high_value_orders"),
        count_if(tier == "Medium Value").alias("medium_value_orders"),
        count_if(tier == "Standard").alias("standard_orders"),
        F.sum(F.when(tier == "Enterprise", c("order_total_due")).otherwise(0))
        .alias("enterprise_revenue"),
        F.sum(F.when(tier == "High Value", c("order_total_due")).otherwise(0))
        .alias("high_value_revenue"),
        count_if(perf == "On Time").alias("on_time_shipments"),
        count_if(perf == "Late").alias("late_shipments"),
        count_if(perf == "Not Shipped").alias("unshipped_orders"),
        int_mean("days_to_ship").alias("avg_days_to_ship"),
        count_if(band == "High Value").alias("high_value_line_items"),
        count_if(band == "Medium Value").alias("medium_value_line_items"),
        count_if(band == "Low Value").alias("low_value_line_items"),
        F.count(F.lit(1)).alias("total_rows_aggregated"),
    )
    agg = regular.join(distinct, regular["order_date"].eqNullSafe(distinct["_d"]), "left") \
        .drop("_d")
    return agg.withColumns({
        "avg_line_items_per_order": F.when(
            c("total_orders") > 0,
            c("total_line_items").cast("double") / c("total_orders").cast("double")),
        "avg_order_value": F.when(
            c("total_orders") > 0,
            c("total_revenue_with_tax").cast("double") / c("total_orders").cast("double")),
        "discount_penetration_rate": _pct_or_null(c("discounted_line_items"),
                                                  c("total_rows_aggregated")),
        "discount_impact_percentage": _pct_or_null(
            c("total_gross_revenue") - c("total_revenue"), c("total_gross_revenue")),
        "online_revenue_percentage": _pct_or_null(c("online_revenue"), c("total_revenue")),
        "on_time_delivery_rate": _pct_or_null(
            c("on_time_shipments"), c("on_time_shipments") + c("late_shipments")),
    })


def daily_trends(daily: DataFrame) -> DataFrame:
    """Year-to-date sums, 1- and 7-row lags, 7- and 30-row moving averages and
    growth rates over a daily series with ``order_date``, ``total_revenue`` and
    ``total_orders``.

    The series holds one row per date, so the unpartitioned windows move at most
    a few thousand rows to one task however large the underlying data is.
    """
    c = F.col
    by_date = Window.orderBy(c("order_date").asc_nulls_first())
    ytd = (Window.partitionBy(F.year("order_date")).orderBy(c("order_date").asc_nulls_first())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rev = c("total_revenue")
    out = daily.withColumns({
        "ytd_revenue": F.sum(rev).over(ytd),
        "ytd_orders": F.sum("total_orders").over(ytd).cast("long"),
        "prev_day_revenue": F.lag(rev, 1).over(by_date),
        "prev_day_orders": F.lag("total_orders", 1).over(by_date),
        "prev_week_revenue": F.lag(rev, 7).over(by_date),
        "prev_week_orders": F.lag("total_orders", 7).over(by_date),
        "moving_avg_7d_revenue": F.avg(rev.cast("double")).over(by_date.rowsBetween(-6, 0)),
        "moving_avg_30d_revenue": F.avg(rev.cast("double")).over(by_date.rowsBetween(-29, 0)),
    })

    def growth(base):
        return F.when(base > 0, (rev.cast("double") - base.cast("double"))
                      / base.cast("double") * 100.0)

    return out.withColumns({
        "revenue_growth_dod_percentage": growth(c("prev_day_revenue")),
        "revenue_growth_wow_percentage": growth(c("prev_week_revenue")),
        "variance_from_7d_avg_percentage": growth(c("moving_avg_7d_revenue")),
    })


GOLD_SALES_SUMMARY_COLUMNS = (
    "order_date", "order_year", "order_quarter", "order_month", "order_month_name",
    "order_day_of_week", "order_day_name", "fiscal_year", "fiscal_quarter", "is_weekday",
    "is_weekend", "total_orders", "total_line_items", "unique_customers", "unique_products_sold",
    "territories_with_sales", "avg_line_items_per_order", "total_revenue", "total_gross_revenue",
    "total_discounts_given", "total_tax_collected", "total_freight_revenue",
    "total_revenue_with_tax", "avg_line_item_value", "avg_order_value", "largest_order_value",
    "smallest_order_value", "total_units_sold", "avg_units_per_line_item",
    "max_units_in_single_line", "discounted_line_items", "full_price_line_items",
    "discount_penetration_rate", "avg_discount_percentage", "discount_impact_percentage",
    "online_revenue", "offline_revenue", "online_orders_count", "offline_orders_count",
    "online_revenue_percentage", "enterprise_orders", "high_value_orders", "medium_value_orders",
    "standard_orders", "enterprise_revenue", "high_value_revenue", "on_time_shipments",
    "late_shipments", "unshipped_orders", "on_time_delivery_rate", "avg_days_to_ship",
    "high_value_line_items", "medium_value_line_items", "low_value_line_items",
    "total_rows_aggregated", "created_at", "ytd_revenue", "ytd_orders", "prev_day_revenue",
    "prev_day_orders", "prev_week_revenue", "prev_week_orders", "moving_avg_7d_revenue",
    "moving_avg_30d_revenue", "revenue_growth_dod_percentage", "revenue_growth_wow_percentage",
    "variance_from_7d_avg_percentage")


def gold_sales_summary(completed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The daily sales mart: 67 columns per calendar date with completed lines."""
    d = F.col("order_date")
    daily = daily_measures(completed).withColumns({
        "order_year": F.year(d),
        "order_quarter": F.quarter(d),
        "order_month": F.month(d),
        "order_month_name": month_name(d),
        "order_day_of_week": F.dayofweek(d),
        "order_day_name": weekday_name(d),
        "fiscal_year": fiscal_year(d),
        "fiscal_quarter": fiscal_quarter(d),
        "is_weekday": is_weekday(d),
        "is_weekend": is_weekend(d),
        "created_at": lit_ts(as_of),
    })
    return daily_trends(daily).select(*GOLD_SALES_SUMMARY_COLUMNS)


DAILY_REVENUE_COLUMNS = (
    "order_date", "total_orders", "total_revenue", "ytd_revenue", "ytd_orders", "prev_day_revenue",
    "prev_day_orders", "prev_week_revenue", "prev_week_orders", "moving_avg_7d_revenue",
    "moving_avg_30d_revenue", "revenue_growth_dod_percentage", "revenue_growth_wow_percentage",
    "variance_from_7d_avg_percentage")


def daily_revenue_series(completed: DataFrame) -> DataFrame:
    """Completed revenue and distinct orders per calendar order date."""
    return (completed.withColumn("order_date", F.to_date("order_date"))
            .groupBy("order_date")
            .agg(F.count_distinct("sales_order_id").alias("total_orders"),
                 F.sum("line_total").alias("total_revenue")))


def daily_completed_revenue(completed: DataFrame) -> DataFrame:
    return daily_trends(daily_revenue_series(completed)).select(*DAILY_REVENUE_COLUMNS)
