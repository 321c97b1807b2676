"""Product models: sales rollup, profit, lifecycle, inventory and the mart.

The rollup aggregates silver lines of every status per product and is
attached to every valid product with a left join; unsold products get zero
measures, NULL sale dates and realized prices that default to the list price.

Kept as the business defined them: a product sold on one day only has a span
of 0 days and so no velocity; Dormant products are always Slow Moving, so the
Stop Reordering action never applies; the health score peaks at 79.

The per-product aggregation combines map-side, so a product on a large share
of all lines (a hot key) is reduced in parallel before the final exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import count_if, day_diff, int_mean, lit_ts, pct_if_positive

ROLLUP_COLUMNS = (
    "product_id", "total_orders", "unique_customers", "total_line_items", "total_units_sold",
    "avg_units_per_order", "max_units_per_order", "total_revenue", "avg_line_item_revenue",
    "avg_selling_price", "min_selling_price", "max_selling_price",
    "avg_price_variance_percentage", "discounted_sales_count", "total_discount_given",
    "first_sale_date", "last_sale_date", "actual_days_on_sale")


def product_line_rollup(silver_lines: DataFrame) -> DataFrame:
    c = F.col
    band = rules.line_value_band("line_total")
    return silver_lines.groupBy("product_id").agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count("order_detail_id").alias("total_line_items"),  # no two lines share an id
        F.sum("order_qty").cast("long").alias("total_units_sold"),
        int_mean("order_qty").alias("avg_units_per_order"),
        F.max("order_qty").cast("int").alias("max_units_per_order"),
        F.sum("line_total").alias("total_revenue"),
        F.avg(c("line_total").cast("double")).alias("avg_line_item_revenue"),
        F.avg(c("unit_price").cast("double")).alias("_avg_price"),
        F.min("unit_price").alias("_min_price"),
        F.max("unit_price").alias("_max_price"),
        count_if(c("unit_price_discount") > 0).alias("discounted_sales_count"),
        F.avg(F.when(c("unit_price_discount") > 0, c("discount_percentage")).otherwise(F.lit(0.0)))
        .alias("avg_discount_percentage"),
        F.sum(c("unit_price") * c("order_qty") - c("line_total")).alias("total_discount_given"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        count_if(band == "High Value").alias("high_value_lines"),
        count_if(band == "Medium Value").alias("medium_value_lines"),
        count_if(band == "Low Value").alias("low_value_lines"),
    ).withColumns({
        "actual_days_on_sale": day_diff("first_sale_date", "last_sale_date"),
        "sold": F.lit(True),
    })


_ZERO_FILL = {"total_orders": 0, "unique_customers": 0, "total_line_items": 0,
              "total_units_sold": 0, "avg_units_per_order": 0, "max_units_per_order": 0,
              "avg_line_item_revenue": 0.0, "discounted_sales_count": 0,
              "avg_discount_percentage": 0.0, "actual_days_on_sale": 0, "high_value_lines": 0,
              "medium_value_lines": 0, "low_value_lines": 0}


def attach_sales(products: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left-join the rollup to every product; zero-fill measures, default prices
    to the list price, keep sale dates NULL for unsold products."""
    c = F.col
    joined = products.join(rollup, "product_id", "left")
    fills = {k: F.coalesce(c(k), F.lit(v)) for k, v in _ZERO_FILL.items()}
    fills.update({
        "sold": F.coalesce(c("sold"), F.lit(False)),
        "total_revenue": F.coalesce(c("total_revenue"), F.lit(0).cast("decimal(38,6)")),
        "total_discount_given": F.coalesce(c("total_discount_given"),
                                           F.lit(0).cast("decimal(38,6)")),
        "avg_selling_price": F.coalesce(c("_avg_price"), c("list_price").cast("double")),
        "min_selling_price": F.coalesce(c("_min_price"), c("list_price")),
        "max_selling_price": F.coalesce(c("_max_price"), c("list_price")),
        "avg_price_variance_percentage": F.when(
            c("_avg_price").isNotNull() & (c("list_price") > 0),
            (c("_avg_price") - c("list_price").cast("double")) / c("list_price").cast("double")
            * 100.0).otherwise(F.lit(0.0)),
    })
    return joined.withColumns(fills).drop("_avg_price", "_min_price", "_max_price")


def product_history(products: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """``products`` needs ``product_id`` and ``list_price``."""
    return attach_sales(products, product_line_rollup(silver_lines))


def profit_measures(history: DataFrame) -> DataFrame:
    """Profit, actual margin, revenue tier, ABC class, rating and score.

    Needs ``standard_cost`` and ``profit_margin_percentage`` (the list margin)."""
    c = F.col
    profit = c("total_revenue") - c("standard_cost") * c("total_units_sold")
    out = history.withColumn("total_profit", profit)
    return out.withColumns({
        "avg_profit_per_unit": F.when(
            c("total_units_sold") > 0,
            c("total_profit").cast("double") / c("total_units_sold").cast("double"),
        ).otherwise((c("list_price") - c("standard_cost")).cast("double")),
        "actual_profit_margin_percentage": F.when(
            c("total_revenue") > 0,
            c("total_profit").cast("double") / c("total_revenue").cast("double") * 100.0,
        ).otherwise(c("profit_margin_percentage")),
        "revenue_tier": rules.revenue_tier("total_revenue"),
        "profitability_rating": rules.profitability_rating_exact(
            "total_profit", "total_revenue", "list_price", "standard_cost"),
        "sales_performance_score": rules.sales_performance_score(
            "total_revenue", "total_units_sold", "unique_customers"),
    }).withColumn("abc_classification", rules.abc_class("revenue_tier"))


def lifecycle_measures(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Idle days, velocity, lifecycle stage, movement, stock health and days of
    inventory.  Needs ``product_status``, ``sell_start_date`` and
    ``safety_stock_level``."""
    now = lit_ts(as_of)
    c = F.col
    out = history.withColumns({
        "days_since_last_sale": day_diff("last_sale_date", now),
        "units_per_day": F.when(c("actual_days_on_sale") > 0,
                                c("total_units_sold").cast("double")
                                / c("actual_days_on_sale").cast("double")).otherwise(F.lit(0.0)),
        "revenue_per_day": F.when(c("actual_days_on_sale") > 0,
                                  c("total_revenue").cast("double")
                                  / c("actual_days_on_sale").cast("double")).otherwise(F.lit(0.0)),
    })
    out = out.withColumns({
        "lifecycle_stage": rules.lifecycle_stage("product_status", "sold", "days_since_last_sale",
                                                 day_diff("sell_start_date", now), "total_orders"),
        "inventory_movement_category": rules.inventory_movement(
            "product_status", "sold", "days_since_last_sale", "total_units_sold",
            "actual_days_on_sale"),
        "estimated_days_of_inventory": rules.days_of_inventory("safety_stock_level",
                                                               "units_per_day"),
    })
    return out.withColumn("stock_health", rules.stock_health("inventory_movement_category",
                                                             "lifecycle_stage"))


def strategy_measures(scored: DataFrame) -> DataFrame:
    c = F.col
    out = scored.withColumn("discount_frequency_percentage",
                            pct_if_positive(c("discounted_sales_count"), c("total_line_items")))
    return out.withColumns({
        "strategic_recommendation": rules.product_strategy(
            "sales_performance_score", "profitability_rating", "lifecycle_stage",
            "inventory_movement_category"),
        "pricing_recommendation": rules.pricing_recommendation(
            "avg_price_variance_percentage", "discount_frequency_percentage",
            "profitability_rating", "sales_performance_score"),
        "inventory_action": rules.inventory_action(
            "inventory_movement_category", "estimated_days_of_inventory", "lifecycle_stage"),
        "product_health_score": rules.product_health_score(
            "sales_performance_score", "profitability_rating", "lifecycle_stage"),
        "management_priority": rules.management_priority(
            "sales_performance_score", "inventory_movement_category", "lifecycle_stage",
            "profitability_rating"),
    })


def product_profile(bronze_products_df: DataFrame, silver_lines: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Every bronze product with sales history, profit, lifecycle and strategy."""
    history = product_history(bronze_products_df, silver_lines)
    return strategy_measures(lifecycle_measures(profit_measures(history), as_of))


SILVER_PRODUCT_COLUMNS = (
    "product_id", "product_number", "product_name", "category_name", "subcategory_name",
    "product_subcategory_id", "product_category_id", "color", "size", "weight", "make_flag",
    "make_description", "finished_goods_flag", "finished_goods_description",
    "safety_stock_level", "reorder_point", "standard_cost", "list_price", "profit_margin",
    "profit_margin_percentage", "sell_start_date", "sell_end_date", "discontinued_date",
    "product_status", "days_on_market", "total_orders", "unique_customers", "total_line_items",
    "total_units_sold", "avg_units_per_order", "max_units_per_order", "total_revenue",
    "avg_line_item_revenue", "avg_selling_price", "min_selling_price", "max_selling_price",
    "avg_price_variance_percentage", "discounted_sales_count", "avg_discount_percentage",
    "total_discount_given", "discount_frequency_percentage", "discount_pattern", "units_per_day",
    "revenue_per_day", "popularity_tier", "revenue_tier", "value_mix_classification",
    "total_profit", "avg_profit_per_unit", "actual_profit_margin_percentage", "customer_reach",
    "orders_per_customer", "first_sale_date", "last_sale_date", "actual_days_on_sale",
    "days_since_last_sale", "lifecycle_stage", "inventory_movement_category", "bronze_loaded_at",
    "silver_loaded_at")


def silver_products(bronze_products_df: DataFrame, silver_lines: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    c = F.col
    history = product_history(bronze_products_df, silver_lines)
    out = lifecycle_measures(profit_measures(history), as_of).withColumns({
        "discount_frequency_percentage": pct_if_positive(c("discounted_sales_count"),
                                                         c("total_line_items")),
        "discount_pattern": rules.usage_pattern("discounted_sales_count", "total_line_items"),
        "popularity_tier": rules.popularity_tier("total_orders", "unique_customers"),
        "value_mix_classification": rules.value_mix("high_value_lines", "medium_value_lines",
                                                    "low_value_lines"),
        "customer_reach": rules.customer_reach("unique_customers"),
        "orders_per_customer": F.when(c("unique_customers") > 0,
                                      c("total_orders").cast("double")
                                      / c("unique_customers").cast("double"))
        .otherwise(F.lit(0.0)),
        "bronze_loaded_at": c("loaded_at"),
        "silver_loaded_at": lit_ts(as_of),
    })
    return out.select(*SILVER_PRODUCT_COLUMNS)


GOLD_PRODUCT_COLUMNS = (
    "product_id", "product_number", "product_name", "category_name", "subcategory_name", "color",
    "size", "product_status", "make_description", "finished_goods_description", "list_price",
    "standard_cost", "avg_selling_price", "min_selling_price", "max_selling_price",
    "avg_price_variance_percentage", "price_segment", "profit_margin", "profit_margin_percentage",
    "actual_profit_margin_percentage", "total_profit", "avg_profit_per_unit",
    "profitability_rating", "total_orders", "unique_customers", "total_units_sold",
    "total_revenue", "avg_line_item_revenue", "sales_performance_score", "popularity_tier",
    "revenue_tier", "value_mix_classification", "lifecycle_stage", "abc_classification",
    "units_per_day", "revenue_per_day", "actual_days_on_sale", "days_since_last_sale",
    "velocity_category", "discount_frequency_percentage", "avg_discount_percentage",
    "total_discount_given", "discount_pattern", "discount_impact_on_revenue", "customer_reach",
    "orders_per_customer", "customer_loyalty_pattern", "inventory_movement_category",
    "safety_stock_level", "reorder_point", "first_sale_date", "last_sale_date", "sell_start_date",
    "sell_end_date", "created_at", "stock_health", "estimated_days_of_inventory",
    "strategic_recommendation", "pricing_recommendation", "inventory_action",
    "product_health_score", "management_priority")


def gold_product_performance(silver_products_df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product mart, row-wise over silver products (no shuffle)."""
    c = F.col
    scored = silver_products_df.withColumns({
        "price_segment": rules.price_segment("list_price"),
        "profitability_rating": rules.profitability_rating_exact(
            "total_profit", "total_revenue", "list_price", "standard_cost"),
        "sales_performance_score": rules.sales_performance_score(
            "total_revenue", "total_units_sold", "unique_customers"),
        "abc_classification": rules.abc_class("revenue_tier"),
        "velocity_category": rules.velocity_category("units_per_day"),
        "discount_impact_on_revenue": pct_if_positive(c("total_discount_given"),
                                                      c("total_revenue")),
        "customer_loyalty_pattern": rules.loyalty_pattern("orders_per_customer"),
        "stock_health": rules.stock_health("inventory_movement_category", "lifecycle_stage"),
        "estimated_days_of_inventory": rules.days_of_inventory("safety_stock_level",
                                                               "units_per_day"),
        "created_at": lit_ts(as_of),
    })
    return strategy_measures(scored).select(*GOLD_PRODUCT_COLUMNS)
