"""Silver order lines: bronze lines that pass the amount rules, enriched.

Adds calendar and fiscal parts, channel detail, line amounts and bands,
discount strategy, tax and freight rates, order tier, shipping performance and
speed, quality flags, outcome flags and three per-order window measures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import (day_diff, fiscal_quarter, fiscal_year, is_weekday, is_weekend,
                                lit_ts, month_name, pct_if_positive, weekday_name)
from . import bronze


def passes_amount_rules(lines: DataFrame) -> DataFrame:
    """Keep quantity > 0, price >= 0 and line total >= 0; NULLs drop out."""
    return lines.where((F.col("order_qty") > 0) & (F.col("unit_price") >= 0)
                       & (F.col("line_total") >= 0))


def line_amounts(lines: DataFrame) -> DataFrame:
    """Gross, discount and effective unit price of each line."""
    gross = F.col("unit_price") * F.col("order_qty")
    return lines.withColumns({
        "gross_amount": gross,
        "discount_amount": gross - F.col("line_total"),
        "effective_unit_price": F.when(
            F.col("order_qty") > 0,
            F.col("line_total").cast("double") / F.col("order_qty").cast("double"),
        ).otherwise(F.lit(0.0)),
    })


def calendar_parts(lines: DataFrame, date_col: str = "order_date") -> DataFrame:
    d = F.col(date_col)
    return lines.withColumns({
        "order_year": F.year(d),
        "order_quarter": F.quarter(d),
        "order_month": F.month(d),
        "order_day": F.dayofmonth(d),
        "order_day_of_week": F.dayofweek(d),
        "order_day_name": weekday_name(d),
        "order_month_name": month_name(d),
        "fiscal_year": fiscal_year(d),
        "fiscal_quarter": fiscal_quarter(d),
        "is_weekday": is_weekday(d),
        "is_weekend": is_weekend(d),
    })


WINDOW_COLUMNS = ("product_rank_in_order", "cumulative_order_total", "percentage_of_order_total")


def order_line_windows(lines: DataFrame, order: str | list[str] = "sales_order_id", line: str = "order_detail_id",
                       amount: str = "line_total") -> DataFrame:
    """Rank by value, running total and share of the order, per order.

    All three windows partition on the order id; Spark plans them over a single
    exchange.  Ranks break ties by line id, so they are deterministic.  Rows are
    sorted twice, so call this while they are narrow.
    """
    by_order = Window.partitionBy(order)
    ranked = by_order.orderBy(F.col(amount).desc(), F.col(line).asc())
    running = by_order.orderBy(line).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order_sum = F.sum(amount).over(by_order)
    return lines.withColumns(dict(zip(WINDOW_COLUMNS, (
        F.row_number().over(ranked), F.sum(amount).over(running), pct_if_positive(F.col(amount), order_sum)))))


SILVER_LINE_COLUMNS = (
    "sales_order_id", "order_detail_id", "sales_order_number", "order_date", "due_date",
    "ship_date", "days_to_ship", "order_year", "order_quarter", "order_month", "order_day",
    "order_day_of_week", "order_day_name", "order_month_name", "fiscal_year", "fiscal_quarter",
    "is_weekday", "is_weekend", "status", "status_description", "online_order_flag",
    "order_channel", "order_channel_detail", "customer_id", "sales_person_id", "territory_id",
    "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total",
    "discount_percentage", "is_discounted", "gross_amount", "discount_amount",
    "effective_unit_price", "line_item_value_category", "discount_strategy", "order_subtotal",
    "order_tax_amount", "order_freight", "order_total_due", "tax_rate_percentage",
    "freight_percentage", "order_value_tier", "shipping_performance", "days_late",
    "shipping_speed_category", "order_size_category", "has_data_quality_issue",
    "has_high_discount_flag", "is_cancelled", "is_completed", "bronze_loaded_at",
    "silver_loaded_at", "product_rank_in_order", "cumulative_order_total",
    "percentage_of_order_total")


def enrich_lines(kept: DataFrame) -> DataFrame:
    """Row-level silver rules over lines that already passed the amount rules."""
    c = F.col
    out = calendar_parts(line_amounts(kept))
    perf = rules.shipping_performance("ship_date", "due_date")
    return out.withColumns({
        "order_channel_detail": rules.channel_detail("online_order_flag", "sales_person_id"),
        "line_item_value_category": rules.line_value_band("line_total"),
        "discount_strategy": rules.discount_strategy("discount_percentage"),
        "tax_rate_percentage": pct_if_positive(c("order_tax_amount"), c("order_subtotal")),
        "freight_percentage": pct_if_positive(c("order_freight"), c("order_subtotal")),
        "order_value_tier": rules.order_value_tier("order_total_due"),
        "shipping_performance": perf,
        "days_late": F.when(perf == "Late", day_diff("due_date", "ship_date")).otherwise(0),
        "shipping_speed_category": rules.shipping_speed("days_to_ship"),
        "order_size_category": rules.order_size_band("order_qty"),
        "has_data_quality_issue": F.when(
            (c("unit_price") <= 0) | (c("order_qty") <= 0) | (c("line_total") <= 0)
            | (c("order_total_due") <= 0), 1).otherwise(0),
        "has_high_discount_flag": F.when(c("discount_percentage") > 50, 1).otherwise(0),
        "is_cancelled": rules.is_cancelled("status"),
        "is_completed": rules.is_completed("status", "ship_date"),
    })


#: The bronze and window columns from which all silver columns follow, row by row.
BASE_COLUMNS = (*(c for c in bronze.BRONZE_LINE_COLUMNS if c in SILVER_LINE_COLUMNS), "loaded_at", *WINDOW_COLUMNS)


def silver_columns(base: DataFrame, as_of: dt.datetime, more: Sequence[str] = ()) -> DataFrame:
    """The silver lines from their ``BASE_COLUMNS``; columns ``more`` stay as they are.

    Rows have half the columns before this step, so shuffle and sort them first.
    """
    return enrich_lines(base).withColumns({
        "bronze_loaded_at": F.col("loaded_at"),
        "silver_loaded_at": lit_ts(as_of),
    }).select(*SILVER_LINE_COLUMNS, *more)


def silver_sales_orders(bronze_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver order lines (58 columns) from bronze lines."""
    return silver_columns(order_line_windows(passes_amount_rules(bronze_lines)), as_of)


def base_lines_of(headers: DataFrame, details: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``BASE_COLUMNS`` of the same lines from current headers and distinct details.

    An order's lines are all kept or all dropped by the join with its header, and the amount rules read
    only the details.  So the windows are taken over the details before the wider headers join them.
    """
    c = F.col
    kept = details.where((c("SalesOrderID") > 0) & (c("OrderQty") > 0) & (c("UnitPrice") >= 0) & (c("LineTotal") >= 0))
    windowed = order_line_windows(kept, "SalesOrderID", "SalesOrderDetailID", "LineTotal")
    return bronze.bronze_line_columns(bronze.join_order_lines(headers, windowed), as_of, WINDOW_COLUMNS).select(*BASE_COLUMNS)


def all_lines_of(headers: DataFrame, details: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All bronze lines with the window columns, for jobs that need both layers.

    The windows of lines that fail the amount rules hold only such lines, so ``passes_amount_rules``
    leaves exactly the rows of ``base_lines_of``.
    """
    c = F.col
    passes = F.coalesce((c("UnitPrice") >= 0) & (c("LineTotal") >= 0), F.lit(False))
    # dealt by order, the rows serve the windows and the join
    dealt = details.where((c("SalesOrderID") > 0) & (c("OrderQty") > 0)).repartition("SalesOrderID")
    windowed = order_line_windows(dealt.withColumn("_passes", passes), ["SalesOrderID", "_passes"], "SalesOrderDetailID", "LineTotal")
    return bronze.bronze_line_columns(bronze.join_order_lines(headers, windowed), as_of, WINDOW_COLUMNS)


def completed_lines(silver_lines: DataFrame) -> DataFrame:
    """Completed silver lines: shipped status with a ship date."""
    return silver_lines.where(rules.completed_condition("status", "ship_date"))
