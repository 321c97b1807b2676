"""Revenue reviews: what is lost between layers, why revenue changed, and what still waits for shipment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import fiscal_year, lit_ts
from ..operators.checks import union_all
from .silver import completed_lines

MONEY = "decimal(38,6)"


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def _lines_without(lines: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Number of lines whose key is NULL or not in ``known``.  Lines are counted by key before the join."""
    counts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known.select(column).distinct(), column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("missing_lines"))


def mart_revenue_reconciliation(models: dict[str, DataFrame]) -> DataFrame:
    """Revenue of each layer's lines against what was built from them, and the lines that are missing there."""
    bronze, silver = models["bronze_sales_orders"], models["silver_sales_orders"]
    dropped = bronze.join(silver.select("sales_order_id", "order_detail_id"), ["sales_order_id", "order_detail_id"], "left_anti")
    none = silver.limit(0).agg(F.count(F.lit(1)).alias("missing_lines"))
    steps = [
        ("bronze_sales_orders", bronze, "silver_sales_orders", "line_total", dropped.agg(F.count(F.lit(1)).alias("missing_lines"))),
        ("silver_sales_orders", silver, "gold_customer_metrics", "lifetime_value",
         _lines_without(silver, "customer_id", models["gold_customer_metrics"])),
        ("silver_sales_orders", silver, "gold_product_performance", "total_revenue",
         _lines_without(silver, "product_id", models["gold_product_performance"])),
        ("silver_sales_orders", completed_lines(silver), "gold_sales_summary", "total_revenue", none),
    ]
    rows = []
    for source, lines, target, value, missing in steps:
        totals = lines.agg(_money(F.sum("line_total")).alias("source_revenue")) \
            .join(models[target].agg(_money(F.sum(value)).alias("target_revenue")), F.lit(True)).join(missing, F.lit(True))
        rows.append(totals.select(F.lit(source).alias("source_table"), F.lit(target).alias("target_table"), "*"))
    difference = (F.col("source_revenue") - F.col("target_revenue")).cast(MONEY)
    return union_all(rows).select(
        "source_table", "target_table", "source_revenue", "target_revenue", difference.alias("difference"),
        F.col("missing_lines").cast("long").alias("missing_lines"),
        F.when((difference == 0) & (F.col("missing_lines") == 0), "pass").otherwise("fail").alias("status"))


def revenue_change_breakdown(completed: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Each category's revenue change from the fiscal year before ``year``, by cause.

    A product sold in both years changes revenue by volume, at the old price, and by price, at the
    new volume.  Products sold in one of them only count as new or lost.
    """
    c, is_now = F.col, fiscal_year("order_date") == year
    sold = completed.where(fiscal_year("order_date").isin(year - 1, year)).groupBy("product_id").agg(*[
        F.sum(F.when(when, c(value))).alias(name) for when, value, name in (
            (~is_now, "order_qty", "units_before"), (is_now, "order_qty", "units_now"),
            (~is_now, "line_total", "before"), (is_now, "line_total", "now"))])
    old_price = c("before").cast("double") / c("units_before")
    price = c("now").cast("double") / c("units_now")
    both = c("units_before").isNotNull() & c("units_now").isNotNull()
    effects = {
        "volume_effect": F.when(both, (c("units_now") - c("units_before")) * old_price),
        "price_effect": F.when(both, (price - old_price) * c("units_now")),
        "new_product_effect": F.when(c("units_before").isNull(), c("now").cast("double")),
        "lost_product_effect": F.when(c("units_now").isNull(), -c("before").cast("double"))}
    return sold.join(products.select("product_id", "category_name"), "product_id", "left").groupBy("category_name").agg(
        _money(F.sum("before")).alias("revenue_before"), _money(F.sum("now")).alias("revenue_after"),
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()])


def unshipped_product_demand(bronze_lines: DataFrame, product: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per product, what is ordered but neither shipped nor rejected or cancelled, and whether safety stock covers it."""
    c = F.col
    waiting = bronze_lines.where(c("ship_date").isNull() & ~F.coalesce(c("status").isin(4, 6), F.lit(False)))
    # orders are counted from one row per product and order, so no set of orders is held for a product
    orders = waiting.groupBy("product_id", "sales_order_id").agg(
        F.sum("order_qty").alias("units"), F.sum("line_total").alias("value"),
        F.sum(F.when(c("due_date") < lit_ts(as_of), c("order_qty"))).alias("overdue"), F.min(F.to_date("order_date")).alias("oldest"))
    open_now = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum("units").cast("long").alias("open_units"), _money(F.sum("value")).alias("open_value"),
        F.coalesce(F.sum("overdue"), F.lit(0)).cast("long").alias("overdue_units"), F.min("oldest").alias("oldest_order_date"))
    stock = product.select(c("ProductID").alias("product_id"), c("SafetyStockLevel").alias("stock"))
    return open_now.join(stock, "product_id", "left").select(
        *open_now.columns, (c("open_units") <= c("stock")).alias("covered_by_safety_stock"))
