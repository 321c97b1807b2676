"""Customer models: purchase rollup, RFM measures and segments, and the mart.

The rollup aggregates silver lines of *every* status per customer (cancelled
orders count toward lifetime value) and is attached to every customer with a
left join, so customers who never ordered get zero measures and NULL dates.
Segments are classified on the unfilled side of that join: recency is NULL
without orders, which routes such customers to Prospect.

Kept as the business defined them: ``avg_order_value`` sums each line's order
total (inflated for multi-line orders), and the completion rate divides
completed *lines* by orders, so it can exceed 100.

The aggregation is keyed by customer; Spark combines partial aggregates
map-side, so a customer with a large share of all orders is reduced in
parallel before the final exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import count_if, day_diff, lit_ts, month_diff, pct_if_positive

ROLLUP_COLUMNS = (
    "customer_id", "total_orders", "total_line_items", "unique_products_purchased",
    "lifetime_value", "avg_line_item_value", "avg_order_value", "largest_order_value",
    "total_units_purchased", "avg_discount_percentage", "total_discount_received",
    "first_order_date", "last_order_date", "customer_tenure_days", "online_lines",
    "offline_lines", "completed_lines", "cancelled_lines")


def customer_line_rollup(silver_lines: DataFrame) -> DataFrame:
    """Per customer id found on lines: counts, sums, dates and line counts."""
    c = F.col
    return silver_lines.groupBy("customer_id").agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count("order_detail_id").alias("total_line_items"),  # no two lines share an id
        F.count_distinct("product_id").alias("unique_products_purchased"),
        F.sum("line_total").alias("lifetime_value"),
        F.avg(c("line_total").cast("double")).alias("avg_line_item_value"),
        F.sum("order_total_due").alias("_sum_total_due"),
        F.max("order_total_due").alias("largest_order_value"),
        F.sum("order_qty").cast("long").alias("total_units_purchased"),
        F.avg("discount_percentage").alias("avg_discount_percentage"),
        F.sum(c("unit_price") * c("order_qty") - c("line_total")).alias("total_discount_received"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_if(c("online_order_flag") == 1).alias("online_lines"),
        count_if(c("online_order_flag") != 1).alias("offline_lines"),
        count_if(rules.completed_condition("status", "ship_date")).alias("completed_lines"),
        count_if(c("status").isin(4, 6)).alias("cancelled_lines"),
        count_if(c("unit_price_discount") > 0).alias("discounted_lines"),
        count_if(rules.order_value_tier("order_total_due") == "Enterprise")
        .alias("enterprise_lines"),
        count_if(rules.order_value_tier("order_total_due") == "High Value")
        .alias("high_value_lines"),
    ).withColumns({
        "avg_order_value": c("_sum_total_due").cast("double") / c("total_orders").cast("double"),
        "customer_tenure_days": day_diff("first_order_date", "last_order_date"),
        "has_orders": F.lit(True),
    }).drop("_sum_total_due")


_ZERO_FILL = {
    "total_orders": 0, "total_line_items": 0, "unique_products_purchased": 0,
    "avg_line_item_value": 0.0, "avg_order_value": 0.0, "total_units_purchased": 0,
    "avg_discount_percentage": 0.0, "customer_tenure_days": 0, "online_lines": 0,
    "offline_lines": 0, "completed_lines": 0, "cancelled_lines": 0, "discounted_lines": 0,
    "enterprise_lines": 0, "high_value_lines": 0,
}


def attach_history(customers: DataFrame, rollup: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join the rollup to every customer and zero-fill the measures; dates
    stay NULL and ``has_orders`` tells customers with lines apart."""
    joined = customers.join(rollup, key, "left")
    fills = {k: F.coalesce(F.col(k), F.lit(v)) for k, v in _ZERO_FILL.items()}
    fills["lifetime_value"] = F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(38,6)"))
    fills["total_discount_received"] = F.coalesce(F.col("total_discount_received"),
                                                  F.lit(0).cast("decimal(38,6)"))
    fills["largest_order_value"] = F.coalesce(F.col("largest_order_value"),
                                              F.lit(0).cast("decimal(19,4)"))
    fills["has_orders"] = F.coalesce(F.col("has_orders"), F.lit(False))
    return joined.withColumns(fills)


def customer_purchase_rollup(customer: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """One row per ``sales_customer`` row with its zero-filled purchase history."""
    base = customer.select(F.col("CustomerID").alias("customer_id"))
    return attach_history(base, customer_line_rollup(silver_lines)).select(*ROLLUP_COLUMNS)


def rfm_measures(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds recency, age, purchase frequency, channel preference, completion rate
    and the four segment labels to a customer history."""
    now = lit_ts(as_of)
    c = F.col
    recency = F.when(c("has_orders"), day_diff("last_order_date", now))
    out = history.withColumns({
        "days_since_last_order": recency,
        "customer_age_months": F.coalesce(month_diff("first_order_date", now), F.lit(0)),
        "orders_per_month": F.when(
            c("customer_tenure_days") > 30,
            c("total_orders").cast("double") / (c("customer_tenure_days").cast("double") / 30.0),
        ).otherwise(F.lit(0.0)),
        "channel_preference": rules.channel_preference("online_lines", "offline_lines"),
        "order_completion_rate": pct_if_positive(c("completed_lines"), c("total_orders")),
        "_days_since_first": day_diff("first_order_date", now),
    })
    return out.withColumns({
        "recency_segment": rules.recency_segment("days_since_last_order", "has_orders"),
        "frequency_segment": rules.frequency_segment("total_orders"),
        "monetary_segment": rules.monetary_segment("lifetime_value"),
        "customer_segment": rules.customer_segment(
            "days_since_last_order", "total_orders", "lifetime_value", "_days_since_first",
            "has_orders"),
    }).drop("_days_since_first")


def customer_profile(customer: DataFrame, silver_lines: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Every customer with purchase history, RFM measures and segments (no names)."""
    base = customer.select(F.col("CustomerID").alias("customer_id"),
                           F.col("TerritoryID").alias("territory_id"))
    return rfm_measures(attach_history(base, customer_line_rollup(silver_lines)), as_of)


def engagement_measures(profile: DataFrame) -> DataFrame:
    c = F.col
    return profile.withColumns({
        "engagement_score": rules.engagement_score(
            "days_since_last_order", "orders_per_month", "order_completion_rate", "has_orders"),
        "churn_risk_score": rules.churn_risk("customer_segment", "days_since_last_order",
                                             "order_completion_rate"),
        "customer_value_rating": rules.customer_value_rating("lifetime_value"),
        "product_diversity_score": F.when(
            c("total_orders") > 0,
            c("unique_products_purchased").cast("double")
            / c("total_line_items").cast("double") * 100.0).otherwise(F.lit(0.0)),
    })


def next_actions(profile: DataFrame) -> DataFrame:
    return profile.withColumns({
        "recommended_action": rules.recommended_action("customer_segment"),
        "marketing_priority": rules.marketing_priority("customer_segment"),
        "reactivation_potential": rules.reactivation_potential(
            "customer_segment", "lifetime_value", "total_orders"),
        "upsell_opportunity": rules.upsell_opportunity(
            "customer_segment", "avg_order_value", "total_orders", "largest_order_value"),
        "crosssell_opportunity": rules.crosssell_opportunity("unique_products_purchased",
                                                             "total_orders"),
    })


SILVER_CUSTOMER_COLUMNS = (
    "customer_id", "account_number", "person_id", "person_type", "person_type_description",
    "customer_type", "full_name", "first_name", "last_name", "title", "store_id", "territory_id",
    "total_orders", "total_line_items", "unique_products_purchased", "lifetime_value",
    "avg_line_item_value", "avg_order_value", "largest_order_value", "total_units_purchased",
    "avg_discount_percentage", "total_discount_received", "first_order_date", "last_order_date",
    "customer_tenure_days", "days_since_last_order", "customer_age_months", "orders_per_month",
    "channel_preference", "online_orders_count", "offline_orders_count", "order_completion_rate",
    "cancelled_orders_count", "recency_segment", "frequency_segment", "monetary_segment",
    "customer_segment", "discount_usage_pattern", "enterprise_orders_count",
    "high_value_orders_count", "has_enterprise_orders", "bronze_loaded_at", "silver_loaded_at")


def silver_customers(bronze_customers: DataFrame, silver_lines: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Every bronze customer with purchase history, RFM measures and segments."""
    c = F.col
    history = attach_history(bronze_customers, customer_line_rollup(silver_lines))
    out = rfm_measures(history, as_of).withColumns({
        "online_orders_count": c("online_lines"),
        "offline_orders_count": c("offline_lines"),
        "cancelled_orders_count": c("cancelled_lines"),
        "discount_usage_pattern": rules.usage_pattern("discounted_lines", "total_orders"),
        "enterprise_orders_count": c("enterprise_lines"),
        "high_value_orders_count": c("high_value_lines"),
        "has_enterprise_orders": F.when(c("enterprise_lines") > 0, 1).otherwise(0),
        "bronze_loaded_at": c("loaded_at"),
        "silver_loaded_at": lit_ts(as_of),
    })
    return out.select(*SILVER_CUSTOMER_COLUMNS)


GOLD_CUSTOMER_COLUMNS = (
    "customer_id", "account_number", "full_name", "customer_type", "person_type_description",
    "customer_segment", "recency_segment", "frequency_segment", "monetary_segment",
    "channel_preference", "total_orders", "total_line_items", "unique_products_purchased",
    "total_units_purchased", "orders_per_month", "product_diversity_score", "lifetime_value",
    "avg_order_value", "avg_line_item_value", "largest_order_value", "customer_value_rating",
    "first_order_date", "last_order_date", "customer_age_months", "customer_tenure_days",
    "days_since_last_order", "ltv_per_month", "order_completion_rate", "cancelled_orders_count",
    "online_orders_count", "offline_orders_count", "engagement_score", "avg_discount_percentage",
    "total_discount_received", "discount_usage_pattern", "discount_dependency_percentage",
    "churn_risk_score", "reactivation_potential", "upsell_opportunity", "crosssell_opportunity",
    "recommended_action", "marketing_priority", "created_at")


def gold_customer_metrics(silver_customers_df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer mart: scores and next actions, row-wise over silver customers (no shuffle)."""
    c = F.col
    base = silver_customers_df.withColumn("has_orders", c("total_orders") > 0)
    out = next_actions(engagement_measures(base)).withColumns({
        "ltv_per_month": F.when(c("customer_age_months") > 0,
                                c("lifetime_value").cast("double")
                                / c("customer_age_months").cast("double")).otherwise(F.lit(0.0)),
        "discount_dependency_percentage": F.when(
            c("total_orders") > 0,
            F.when(c("lifetime_value") != 0,
                   c("total_discount_received").cast("double")
                   / c("lifetime_value").cast("double") * 100.0)).otherwise(F.lit(0.0)),
        "created_at": lit_ts(as_of),
    })
    return out.select(*GOLD_CUSTOMER_COLUMNS)
