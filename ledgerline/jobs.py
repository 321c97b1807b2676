"""Public jobs: each takes a Spark session and the folder holding the seven
source extracts (plus optional parameters) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; they compose the
layer models in :mod:`ledgerline.plans` and select the published columns.
Every job reads the whole source tables; parameters only change the clock,
thresholds or reporting window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions import rules
from .functions.scalar import (count_if, first_match, lit_date, lit_ts, month_name, surrogate_key,
    to_datetime, two_part_name)
from .operators.checks import date_range_violations, union_all
from .operators.merges import table_exists
from .operators.ranking import (exact_group_quantiles, global_ntile, global_percent_rank,
    global_row_number, top_k_per_group)
from .operators.sequences import session_numbers
from .operators.storage import new_folder
from .operators.tables import check_equality, date_spine, pivot_values, union_relations
from .plans import (analytics, backfill, baskets, bronze, clustering, customers, daily, demand, drift, models, order_state, paths,
    products, profile, quality, recommendations, restatement, reviews, shipping_risk, silver, sketches, subset)
from .plans.analytics import late_header_rows
from .plans.deployment import deploy_with_rollback as run_deployment
from .plans.failed_values import failed_check_values as run_failed_values
from .plans.quality import CheckSpec
from .plans.refresh import (build_layers, check_parents, default_target, ingest_sources as run_ingest, row_counts,
    warehouse_refresh as run_refresh)
from .plans.silver import passes_amount_rules
from .plans.staged import staged_warehouse_run as run_steps
from .plans.warehouse import DEFAULT_AS_OF, Warehouse
from .sources.sinks import publish_view
from .streaming import jobs as streams
from .streaming.incremental import incremental_bronze_lines as run_incremental_load
from .streaming.jobs import work_folder

AsOf = dt.datetime | dt.date | str


def _w(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, root, as_of)


# ==========================================================================
# Current state and layer models
# ==========================================================================

def current_order_headers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per order: the latest header version with every source column and
    the number of distinct versions seen.

    New versions are merged into the table at ``target``, by default one for ``root`` below the
    shared checkpoint folder."""
    return order_state.merge_current_headers(target or work_folder(spark, "current_headers", root), _w(spark, root).sources.header)


def bronze_sales_orders(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Bronze order lines: current headers joined to distinct lines, renamed and labelled.

    Like the other bronze models they are published: later SQL of the session reads them by name."""
    return publish_view(_w(spark, root, as_of).bronze_lines, "bronze_sales_orders")


def bronze_customers(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with its person's names, display name, type labels."""
    return publish_view(_w(spark, root, as_of).bronze_customers, "bronze_customers")


def bronze_products(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Valid products with hierarchy names, flag labels, list margin and status."""
    return publish_view(_w(spark, root, as_of).bronze_products, "bronze_products")


def silver_sales_orders(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Silver order lines: amount rules, enrichment and per-order windows."""
    return _w(spark, root, as_of).silver_lines


def silver_customers(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with purchase history, RFM measures and segments."""
    return _w(spark, root, as_of).silver_customers


def silver_products(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every valid product with sales history, velocity, profit and lifecycle."""
    return _w(spark, root, as_of).silver_products


def gold_sales_summary(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales mart over completed lines."""
    return _w(spark, root, as_of).gold_sales_summary


def gold_customer_metrics(spark: SparkSession, root: str,
                          as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Customer mart: scores, risks and next actions."""
    return _w(spark, root, as_of).gold_customer_metrics


def gold_product_performance(spark: SparkSession, root: str,
                             as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Product mart: scores, stock health and recommendations."""
    return _w(spark, root, as_of).gold_product_performance


# ==========================================================================
# Order lines
# ==========================================================================

def order_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per silver line: amounts, value and discount bands, tier, rates and flags."""
    return _w(spark, root).silver_lines.select(
        "sales_order_id", "order_detail_id", "gross_amount", "discount_amount",
        "effective_unit_price", "discount_percentage", "line_item_value_category",
        "discount_strategy", "order_size_category", "order_value_tier", "tax_rate_percentage",
        "freight_percentage", "has_data_quality_issue", "has_high_discount_flag")


def order_line_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Per silver line: calendar and fiscal parts, channel detail and shipping."""
    return _w(spark, root).silver_lines.select(
        "sales_order_id", "order_detail_id", "order_day_of_week", "is_weekday", "is_weekend",
        "fiscal_year", "fiscal_quarter", "order_channel_detail", "days_to_ship",
        "shipping_performance", "days_late", "shipping_speed_category", "is_cancelled",
        "is_completed")


def line_windows_within_order(spark: SparkSession, root: str) -> DataFrame:
    """Per silver line: rank by value, running total and share within its order."""
    return _w(spark, root).silver_lines.select(
        "sales_order_id", "order_detail_id", "line_total", "product_rank_in_order",
        "cumulative_order_total", "percentage_of_order_total")


def order_line_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """A hashed surrogate key per bronze line from its order id and line id."""
    return _w(spark, root).bronze_lines.select(
        "sales_order_id", "order_detail_id",
        surrogate_key("sales_order_id", "order_detail_id").alias("line_key"))


def wide_order_lines(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Bronze lines widened with customer and product names, profit estimate and
    calendar parts."""
    w = _w(spark, root, as_of)
    cust = w.bronze_customers.select("customer_id", F.col("full_name").alias("customer_name"),
                                     "account_number")
    prod = w.bronze_products.select("product_id", "product_name", "category_name",
                                    "profit_margin")
    lines = w.bronze_lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    d = F.col("order_date")
    return lines.select(
        "sales_order_id", "order_detail_id", "customer_id", "product_id", "customer_name",
        "account_number", "product_name", "category_name",
        F.col("line_total").alias("revenue"),
        (F.col("line_total") * F.col("profit_margin")).cast("decimal(38,6)")
        .alias("estimated_profit"),
        F.year(d).alias("order_year"), F.quarter(d).alias("order_quarter"),
        F.month(d).alias("order_month"), F.date_format(d, "EEEE").alias("order_weekday"),
        rules.three_way_value_band("line_total").alias("order_value_category"))


# ==========================================================================
# Daily series
# ==========================================================================

def daily_completed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and orders per date with year-to-date, lags, moving
    averages and growth."""
    return daily.daily_completed_revenue(_w(spark, root).completed_lines)


def daily_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per date over completed lines: distinct counts, gross and discount sums,
    channel mix and shipping punctuality."""
    return daily.daily_measures(_w(spark, root).completed_lines).select(
        "order_date", "total_orders", "total_line_items", "unique_customers",
        "unique_products_sold", "territories_with_sales", "total_gross_revenue",
        "total_discounts_given", "total_tax_collected", "online_revenue", "offline_revenue",
        F.col("online_orders_count").alias("online_line_count"),
        F.col("offline_orders_count").alias("offline_line_count"), "online_revenue_percentage",
        "on_time_shipments", "late_shipments", "on_time_delivery_rate", "avg_days_to_ship")


def daily_order_values(spark: SparkSession, root: str) -> DataFrame:
    """Per date over completed lines: order-amount sums and statistics, lines per
    order and unit statistics."""
    return daily.daily_measures(_w(spark, root).completed_lines).select(
        "order_date", "total_tax_collected", "total_freight_revenue", "total_revenue_with_tax",
        "avg_order_value", "largest_order_value", "smallest_order_value",
        "avg_line_items_per_order", "total_units_sold", "avg_units_per_line_item",
        "max_units_in_single_line", "total_rows_aggregated")


def daily_discount_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per date over completed lines: discount penetration and impact, order tier
    counts and revenue, line value bands."""
    return daily.daily_measures(_w(spark, root).completed_lines).select(
        "order_date", "discounted_line_items", "full_price_line_items",
        "discount_penetration_rate", "avg_discount_percentage", "discount_impact_percentage",
        "enterprise_orders", "high_value_orders", "medium_value_orders", "standard_orders",
        "enterprise_revenue", "high_value_revenue", "high_value_line_items",
        "medium_value_line_items", "low_value_line_items")


def daily_all_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts, units, revenue statistics and value bands over silver lines
    of every status."""
    lines = _w(spark, root).silver_lines.withColumn("order_date", F.to_date("order_date"))
    band = rules.three_way_value_band("line_total")
    return lines.groupBy("order_date").agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("order_qty").cast("long").alias("total_quantity"),
        F.sum("line_total").alias("total_revenue"),
        F.avg(F.col("line_total").cast("double")).alias("avg_line_value"),
        F.min("line_total").alias("min_line_value"),
        F.max("line_total").alias("max_line_value"),
        count_if(band == "High Value").alias("high_value_lines"),
        count_if(band == "Medium Value").alias("medium_value_lines"),
        count_if(band == "Low Value").alias("low_value_lines"))


def daily_sales_gap_filled(spark: SparkSession, root: str, start: dt.date | str | None = None,
                           end: dt.date | str | None = None) -> DataFrame:
    """Completed revenue and orders for every calendar date in a range, zero on
    dates without sales.  The range defaults to the first and last completed
    order dates and is generated as a date spine by Spark."""
    series = daily.daily_revenue_series(_w(spark, root).completed_lines) \
        .where(F.col("order_date").isNotNull())
    bounds = series.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    if start is not None:
        bounds = bounds.withColumn("lo", F.lit(str(start)).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("hi", F.lit(str(end)).cast("date"))
    spine = date_spine(bounds, "lo", "hi", "order_date")
    return spine.join(series, "order_date", "left").select(
        "order_date",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(38,6)")).alias("total_revenue"),
        (F.coalesce("total_orders", F.lit(0)) > 0).alias("has_sales"))


# ==========================================================================
# Customers
# ==========================================================================

def customer_purchase_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per customer purchase history over silver lines of every status."""
    w = _w(spark, root)
    return customers.customer_purchase_rollup(w.sources.customer, w.silver_lines)


def customer_rfm_segments(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per customer recency, frequency, monetary value and the ten-way segment."""
    return _w(spark, root, as_of).customer_profile.select(
        "customer_id", "days_since_last_order", "total_orders", "lifetime_value",
        "customer_segment")


def customer_rfm_bands(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per customer recency, frequency and monetary band labels."""
    return _w(spark, root, as_of).customer_profile.select(
        "customer_id", "days_since_last_order", "total_orders", "lifetime_value",
        "recency_segment", "frequency_segment", "monetary_segment")


def customer_engagement_scores(spark: SparkSession, root: str,
                               as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per customer frequency, completion, engagement, churn risk, value rating
    and product diversity."""
    return customers.engagement_measures(_w(spark, root, as_of).customer_profile).select(
        "customer_id", "customer_segment", "orders_per_month", "order_completion_rate",
        "engagement_score", "churn_risk_score", "customer_value_rating",
        "product_diversity_score")


def customer_next_actions(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per customer recommended action, priority, reactivation, upsell, cross-sell."""
    return customers.next_actions(_w(spark, root, as_of).customer_profile).select(
        "customer_id", "customer_segment", "recommended_action", "marketing_priority",
        "reactivation_potential", "upsell_opportunity", "crosssell_opportunity")


def customer_mart_export(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Customer bands, segments and scores with every personal column removed."""
    return customers.engagement_measures(_w(spark, root, as_of).customer_profile).select(
        "customer_id", "days_since_last_order", "total_orders", "lifetime_value",
        "recency_segment", "frequency_segment", "monetary_segment", "customer_segment",
        "orders_per_month", "order_completion_rate", "engagement_score", "churn_risk_score",
        "customer_value_rating", "product_diversity_score")


def recent_customer_activity(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                             days: int = 90) -> DataFrame:
    """Per customer distinct orders and revenue since ``as_of`` minus ``days``."""
    w = _w(spark, root, as_of)
    since = lit_ts(to_datetime(as_of) - dt.timedelta(days=days))
    recent = w.silver_lines.where(F.col("order_date") >= since).groupBy("customer_id").agg(
        F.count_distinct("sales_order_id").alias("orders_last_n_days"),
        F.sum("line_total").alias("revenue_last_n_days"))
    base = w.sources.customer.select(F.col("CustomerID").alias("customer_id"))
    return base.join(recent, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders_last_n_days", F.lit(0)).cast("long").alias("orders_last_n_days"),
        F.coalesce("revenue_last_n_days", F.lit(0).cast("decimal(38,6)"))
        .alias("revenue_last_n_days"))


def rfm_quintiles(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Quintile scores 1-5 on recency, frequency and spend over every customer and
    a four-way segment; tiles are computed with distributed global ranks."""
    w = _w(spark, root, as_of)
    lines = w.bronze_lines.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("sales_order_id").alias("frequency_orders"),
        F.sum("line_total").alias("monetary_total"))
    base = w.sources.customer.select(F.col("CustomerID").alias("customer_id"))
    df = base.join(lines, "customer_id", "left").select(
        "customer_id",
        F.datediff(F.to_date(lit_ts(w.as_of)), F.to_date("_last")).alias("recency_days"),
        F.coalesce("frequency_orders", F.lit(0)).cast("long").alias("frequency_orders"),
        "monetary_total")
    key = F.col("customer_id").asc()
    df = global_ntile(df, [F.col("recency_days").desc_nulls_last(), key], 5, "recency_score")
    df = global_ntile(df, [F.col("frequency_orders").asc(), key], 5, "frequency_score")
    df = global_ntile(df, [F.col("monetary_total").asc_nulls_first(), key], 5, "monetary_score")
    return df.select("customer_id", "recency_days", "frequency_orders", "monetary_total",
                     "recency_score", "frequency_score", "monetary_score",
                     rules.rfm_segment("recency_score", "frequency_score")
                     .alias("customer_segment"))


def top_customers_per_territory(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers by lifetime value within each sales territory."""
    prof = _w(spark, root).customer_profile.where(F.col("lifetime_value") > 0)
    ranked = top_k_per_group(prof, ["territory_id"],
                             [F.col("lifetime_value").desc(), F.col("customer_id").asc()], k)
    return ranked.select("territory_id", F.col("rank").cast("int"), "customer_id",
                         "lifetime_value", "total_orders")


# ==========================================================================
# Products
# ==========================================================================

def _product_history(w: Warehouse) -> DataFrame:
    return products.product_history(w.bronze_products, w.silver_lines)


def product_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per product sales history with realized prices defaulting to list price."""
    return _product_history(_w(spark, root)).select(*products.ROLLUP_COLUMNS)


def product_lifecycle_inventory(spark: SparkSession, root: str,
                                as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per product lifecycle stage, movement, stock health and days of inventory."""
    w = _w(spark, root, as_of)
    return products.lifecycle_measures(_product_history(w), w.as_of).select(
        "product_id", "product_status", "days_since_last_sale", "units_per_day",
        "lifecycle_stage", "inventory_movement_category", "stock_health",
        "estimated_days_of_inventory")


def product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per product revenue tier, ABC class, profit, margin, rating and score."""
    return products.profit_measures(_product_history(_w(spark, root))).select(
        "product_id", "revenue_tier", "abc_classification", "total_profit",
        "actual_profit_margin_percentage", "profitability_rating", "sales_performance_score")


def product_strategy(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per product strategic and pricing recommendations."""
    return _w(spark, root, as_of).product_profile.select(
        "product_id", "strategic_recommendation", "pricing_recommendation",
        "discount_frequency_percentage")


def product_inventory_priority(spark: SparkSession, root: str,
                               as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per product inventory action, health score and management priority."""
    return _w(spark, root, as_of).product_profile.select(
        "product_id", "inventory_action", "product_health_score", "management_priority")


def product_performance_band(spark: SparkSession, root: str) -> DataFrame:
    """Per product orders, units, revenue, revenue per unit and a performance band
    over bronze lines of every status."""
    w = _w(spark, root)
    agg = w.bronze_lines.groupBy("product_id").agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.sum("order_qty").cast("long").alias("total_quantity_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.avg(F.col("line_total").cast("double")).alias("avg_sale_amount"),
        F.max("order_date").alias("last_sold_date"))
    prod = w.bronze_products.select("product_id", "category_name")
    return prod.join(agg, "product_id", "left").select(
        "product_id", "category_name",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        "total_quantity_sold", "total_revenue", "avg_sale_amount", "last_sold_date",
        F.when(F.col("total_quantity_sold") > 0,
               F.col("total_revenue").cast("double") / F.col("total_quantity_sold").cast("double"))
        .alias("revenue_per_unit"),
        rules.performance_band("total_revenue").alias("performance_category"))


def product_revenue_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rank of each product within its category and overall."""
    w = _w(spark, root)
    hist = _product_history(w).select("product_id", "category_name", "total_revenue")
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    # Products number a few thousand; a window per category is bounded by that.
    in_cat = hist.withColumn("revenue_rank_in_category", F.row_number().over(
        Window.partitionBy("category_name").orderBy(*order)))
    ranked = global_row_number(in_cat, order, "overall_revenue_rank")
    return ranked.select("product_id", "category_name", "total_revenue",
                         F.col("revenue_rank_in_category").cast("int"), F.col("overall_revenue_rank").cast("int"))


def product_revenue_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of each product's revenue and a four-way tier from it."""
    hist = _product_history(_w(spark, root)).select("product_id", "total_revenue")
    ranked = global_percent_rank(hist, "total_revenue", "product_id", "revenue_percentile")
    return ranked.select("product_id", "total_revenue", "revenue_percentile",
                         rules.percentile_tier("revenue_percentile").alias("revenue_tier"))


def product_pareto_abc(spark: SparkSession, root: str) -> DataFrame:
    """True ABC classes by cumulative revenue share (80% / 95% cuts)."""
    hist = _product_history(_w(spark, root)).select("product_id", "total_revenue")
    ranked = global_row_number(hist, [F.col("total_revenue").desc(), F.col("product_id").asc()],
                               "revenue_rank", running_sums={"_running": "total_revenue"},
                               totals={"_all": "total_revenue"})
    run, allv = F.col("_running"), F.col("_all")
    prev = run - F.col("total_revenue")
    share = F.when(allv > 0, run.cast("double") / allv.cast("double")).otherwise(F.lit(0.0))
    # The product whose running share first reaches a cut still belongs to the
    # class below it, so classes compare the share *before* the product; exact
    # decimal comparison keeps products on a cut in the right class.
    abc = first_match([((allv > 0) & (prev * 100 < allv * 80), "A"),
                       ((allv > 0) & (prev * 100 < allv * 95), "B")], "C")
    return ranked.select("product_id", "total_revenue", "revenue_rank",
                         share.alias("cumulative_share"), abc.alias("abc_class"))


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by completed revenue within each category."""
    w = _w(spark, root)
    sales = w.completed_lines.groupBy("product_id").agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum("order_qty").cast("long").alias("total_units"))
    prod = w.bronze_products.select("product_id", "category_name")
    joined = sales.join(prod, "product_id", "inner")
    ranked = top_k_per_group(joined, ["category_name"],
                             [F.col("total_revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("category_name", F.col("rank").cast("int"), "product_id",
                         "total_revenue", "total_units")


# ==========================================================================
# Quality checks, freshness, health and refresh
# ==========================================================================

def bronze_line_checks(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The declared checks on bronze order lines, one report row per check."""
    w = _w(spark, root, as_of)
    parents = {"customers": w.sources.customer,
               "products": bronze.valid_products(w.sources.product)}
    return quality.run_checks(w.bronze_lines, quality.BRONZE_LINE_CHECKS, parents, w.as_of,
                              materialize=True)


def source_quality_checks(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The thirty declared checks on the raw source rows."""
    w = _w(spark, root, as_of)
    return quality.source_quality_checks(w.sources.by_name(), w.as_of)


def quality_check_suite(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """All 91 declared checks over sources and the built models."""
    w = _w(spark, root, as_of).with_stored_lines()
    models = w.models()
    return quality.quality_check_suite(w.sources.by_name(), models, check_parents(w, models), w.as_of)


def failed_check_values(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                        more_checks: Mapping[str, Sequence[CheckSpec]] | None = None) -> DataFrame:
    """The values behind every failed check of source tables, layers and marts, with row counts.

    ``more_checks`` adds checks by table name; a ``custom`` check takes any SQL condition."""
    w = _w(spark, root, as_of).with_stored_lines()
    models = w.models()
    checks = {table: [*specs, *(more_checks or {}).get(table, ())] for table, specs in quality.ALL_CHECKS.items()}
    return run_failed_values(w.sources.by_name() | models, checks, check_parents(w, models), w.as_of)


def source_freshness(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Age of each source's newest load time, graded pass, warn or error."""
    w = _w(spark, root, as_of)
    return quality.source_freshness(w.sources.by_name(), w.as_of)


def warehouse_health(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                     raise_on_failure: bool = True) -> DataFrame:
    """Post-build health report; gathers all four checks, then raises once if any
    failed (unless ``raise_on_failure`` is False)."""
    w = _w(spark, root, as_of)
    report = quality.warehouse_health({
        "bronze_products": w.bronze_products, "silver_products": w.silver_products,
        "gold_product_performance": w.gold_product_performance})
    if raise_on_failure:
        quality.raise_on_failed_health(report)
    return report


def warehouse_refresh(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """Daily entry point: freshness gate, build and write the nine tables, run
    the checks and health checks, and report the written row counts.

    ``target`` defaults to a folder under the session's shared checkpoint folder.
    """
    return run_refresh(_w(spark, root, as_of), target or default_target(spark))


def staged_warehouse_run(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, start_at: str = "source_freshness",
                         stop_on_failed_checks: bool = True, target: str | None = None) -> DataFrame:
    """The daily run step by step: one row per step with its status and the rows it wrote.

    A run that stopped goes on with ``start_at``: freshness, bronze, silver, gold, quality or health
    checks.  Pass it the same ``target``, which defaults to a folder under the shared checkpoint folder.
    """
    return run_steps(_w(spark, root, as_of), target or default_target(spark, "staged-warehouse"), start_at, stop_on_failed_checks)


def ingest_sources(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the seven extracts with declared schemas, write typed tables (flags as
    0/1) and report load counts per table."""
    w = _w(spark, root)
    return run_ingest(spark, w.sources.by_name(), target or default_target(spark, "sources"))


def layer_row_counts(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Raw row counts of the seven sources and counts of the nine built tables."""
    w = _w(spark, root, as_of)
    src = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
           .select(F.lit("source").alias("layer"), F.lit(name).alias("table_name"), "row_count")
           for name, df in w.sources.by_name().items()]
    return union_all(src).unionByName(row_counts(w.models()))


def order_date_range_check(spark: SparkSession, root: str, start_date: dt.date | str = "2019-07-01",
                           end_date: dt.date | str = "2023-07-01") -> DataFrame:
    """Current-header order dates outside [start, end midnight], grouped by value."""
    s = dt.date.fromisoformat(str(start_date))
    e = dt.date.fromisoformat(str(end_date))
    headers = bronze.current_headers(_w(spark, root).sources.header, ("OrderDate", "ModifiedDate"))
    return date_range_violations(headers, "OrderDate", s, e).select(
        F.col("OrderDate").alias("date_value"), F.col("n").cast("long").alias("invalid_count"),
        F.lit("Date outside valid range").alias("error_message"),
        lit_date(s).alias("expected_start_date"), lit_date(e).alias("expected_end_date"))


def mart_recency_check(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                       max_age_days: int = 30) -> DataFrame:
    """Fail when the newest completed order date is older than ``max_age_days``."""
    w = _w(spark, root, as_of)
    newest = w.completed_lines.agg(F.max(F.to_date("order_date")).alias("newest_order_date"))
    age = F.datediff(F.to_date(lit_ts(w.as_of)), F.col("newest_order_date"))
    return newest.select(
        "newest_order_date", age.alias("age_days"), F.lit(max_age_days).alias("max_age_days"),
        F.when(F.col("newest_order_date").isNull() | (age > max_age_days), "fail")
        .otherwise("pass").alias("status"))


def bronze_silver_line_diff(spark: SparkSession, root: str) -> DataFrame:
    """Line keys present in only one of bronze and silver lines."""
    w = _w(spark, root)
    keys = ["sales_order_id", "order_detail_id"]
    return check_equality(w.bronze_lines, passes_amount_rules(w.bronze_lines), keys,
                          a_label="only_in_bronze", b_label="only_in_silver")


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, exact repeats, keys held by several distinct rows and
    extra versions."""
    parts = []
    for name, df in _w(spark, root).sources.by_name().items():
        key = df.columns[0]
        distinct = df.distinct()
        per_key = distinct.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"))
        keys = per_key.agg(
            F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("multi_version_keys"),
            (F.coalesce(F.sum("versions"), F.lit(0)) - F.count(F.lit(1))).alias("extra_versions"))
        totals = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(F.struct(*[F.col(c) for c in df.columns]))
                        .alias("distinct_rows"))
        parts.append(totals.withColumn("_k", F.lit(1)).join(keys.withColumn("_k", F.lit(1)), "_k")
                     .select(F.lit(name).alias("source_table"), F.col("rows").cast("long"),
                             (F.col("rows") - F.col("distinct_rows")).cast("long")
                             .alias("exact_duplicate_rows"),
                             F.col("multi_version_keys").cast("long"),
                             F.col("extra_versions").cast("long")))
    return union_all(parts)


def header_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose SubTotal differs from their distinct lines' sum by
    more than 0.01, or that have a line with a NULL LineTotal."""
    w = _w(spark, root)
    headers = bronze.current_headers(w.sources.header, ("SubTotal", "ModifiedDate"))
    lines = w.details.groupBy("SalesOrderID").agg(
        F.sum("LineTotal").alias("_sum"), F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("LineTotal").isNull(), F.lit(1))).alias("_nulls"))
    joined = headers.join(lines, "SalesOrderID", "left").withColumns({
        "lines_total": F.coalesce("_sum", F.lit(0).cast("decimal(38,6)")),
        "line_count": F.coalesce("line_count", F.lit(0)).cast("long"),
    })
    diff = F.col("SubTotal") - F.col("lines_total")
    return joined.where((F.abs(diff) > F.lit(0.01)) | (F.coalesce("_nulls", F.lit(0)) > 0)).select(
        "SalesOrderID", "SubTotal", "lines_total", "line_count",
        diff.cast("decimal(38,6)").alias("difference"))


def quarantine_invalid_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Distinct detail rows that silver would drop, with the first rule they break.

    They are written to their own table at ``target``, by default below the shared checkpoint folder."""
    w = _w(spark, root)
    ids = w.headers.select("SalesOrderID").withColumn("_has_header", F.lit(True))
    d = w.sources.detail.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty",
                                "UnitPrice", "LineTotal", "CarrierTrackingNumber",
                                "SpecialOfferID", "UnitPriceDiscount", "ModifiedDate") \
        .dropDuplicates()
    joined = d.join(ids, "SalesOrderID", "left")
    c = F.col
    reason = first_match([
        (c("_has_header").isNull(), "no_header"),
        (c("SalesOrderID") <= 0, "bad_order_id"),
        (c("OrderQty").isNull() | (c("OrderQty") <= 0), "bad_quantity"),
        (c("UnitPrice").isNull() | (c("UnitPrice") < 0), "bad_price"),
        (c("LineTotal").isNull() | (c("LineTotal") < 0), "bad_line_total"),
    ])
    out = joined.withColumn("reason", reason).where(c("reason").isNotNull()).select(
        "SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", "UnitPrice", "LineTotal",
        "reason")
    path = target or work_folder(spark, "quarantined_lines", root)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_arrival_report(spark: SparkSession, root: str, lateness_days: int = 14) -> DataFrame:
    """Per load date, header versions that arrived more than ``lateness_days``
    after their order date."""
    return late_header_rows(_w(spark, root).sources.header.distinct(), lateness_days)


# ==========================================================================
# Lookups and reports
# ==========================================================================

def union_product_groupings(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory and category tables stacked by column name with their origin."""
    w = _w(spark, root)
    return union_relations({"product_subcategory": w.sources.subcategory,
                            "product_category": w.sources.category},
                           columns=["ProductSubcategoryID", "ProductCategoryID", "Name",
                                    "ModifiedDate"])


def named_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose person has a first name, with a two-part display name."""
    w = _w(spark, root)
    p = w.sources.person.where(F.col("FirstName").isNotNull()).select(
        F.col("BusinessEntityID").alias("PersonID"), "FirstName", "MiddleName", "LastName",
        "EmailPromotion")
    return w.sources.customer.join(p, "PersonID", "inner").select(
        F.col("CustomerID").alias("customer_id"), F.col("AccountNumber").alias("account_number"),
        F.col("FirstName").alias("first_name"), F.col("MiddleName").alias("middle_name"),
        F.col("LastName").alias("last_name"), two_part_name("FirstName", "LastName")
        .alias("full_name"), F.col("EmailPromotion").alias("email_promotion"),
        F.col("ModifiedDate").alias("modified_date"))


def price_tier(spark: SparkSession, root: str) -> DataFrame:
    """Priced products classed Premium, Standard or Budget by list price."""
    w = _w(spark, root)
    priced = w.sources.product.where(F.col("ListPrice") > 0)
    joined = bronze.join_product_hierarchy(priced, w.sources.subcategory, w.sources.category)
    return joined.select(
        F.col("ProductID").alias("product_id"), F.col("Name").alias("product_name"),
        F.col("CategoryName").alias("category_name"),
        F.col("SubcategoryName").alias("subcategory_name"),
        F.col("ListPrice").alias("list_price"), F.col("StandardCost").alias("standard_cost"),
        (F.col("ListPrice") - F.col("StandardCost")).alias("profit_margin"),
        rules.list_price_tier("ListPrice").alias("price_tier"))


def report_vip_customers(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """VIP customers, highest lifetime value first (a caller's limit gives top k)."""
    return _w(spark, root, as_of).customer_profile.where(F.col("customer_segment") == "VIP") \
        .select("customer_id", "lifetime_value", "total_orders", "days_since_last_order") \
        .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())


def report_at_risk_customers(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                             floor: float = 10000) -> DataFrame:
    """At Risk customers whose lifetime value exceeds ``floor``."""
    return _w(spark, root, as_of).customer_profile.where(
        (F.col("customer_segment") == "At Risk") & (F.col("lifetime_value") > F.lit(floor))) \
        .select("customer_id", "lifetime_value", "total_orders", "days_since_last_order")


def report_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products scoring at least 70, highest revenue first."""
    w = _w(spark, root)
    scored = products.profit_measures(_product_history(w))
    return scored.where(F.col("sales_performance_score") >= 70).select(
        "product_id", "product_name", "total_revenue", "total_units_sold", "unique_customers",
        "sales_performance_score").orderBy(F.col("total_revenue").desc(), F.col("product_id"))


def report_clearance_products(spark: SparkSession, root: str,
                              as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Products whose strategic recommendation is Discontinue or Clearance."""
    return _w(spark, root, as_of).product_profile.where(
        F.col("strategic_recommendation") == "Discontinue or Clearance").select(
        "product_id", "sales_performance_score", "profitability_rating", "total_revenue")


def report_restock_products(spark: SparkSession, root: str,
                            as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Fast-moving products with under seven days of safety stock."""
    return _w(spark, root, as_of).product_profile.where(
        (F.col("inventory_movement_category") == "Fast Moving")
        & (F.col("estimated_days_of_inventory") < 7)).select(
        "product_id", "units_per_day", "safety_stock_level", "estimated_days_of_inventory")


def report_sales_for_year(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """One calendar year's daily completed sales, windows computed over all years."""
    return daily_completed_revenue(spark, root).where(F.year("order_date") == year).select(
        "order_date", "total_orders", "total_revenue", "ytd_revenue").orderBy("order_date")


def report_monthly_revenue(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """One calendar year's completed revenue and orders per month."""
    lines = _w(spark, root).completed_lines.where(F.year("order_date") == year)
    monthly = lines.groupBy(F.month("order_date").alias("order_month")).agg(
        F.sum("line_total").alias("total_revenue"),
        F.count_distinct("sales_order_id").alias("total_orders"))
    return monthly.select(
        "order_month",
        month_name(F.make_date(F.lit(year), F.col("order_month"), F.lit(1)))
        .alias("order_month_name"), "total_revenue", "total_orders")


# ==========================================================================
# Analytics
# ==========================================================================

def category_channel_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per category and month with one column per sales
    channel (a pivot over the two known channel values, so no discovery pass)."""
    w = _w(spark, root)
    names = w.bronze_products.select("product_id", "category_name")
    lines = w.completed_lines.where(F.col("order_date").isNotNull()) \
        .join(names, "product_id", "left").select(
            "category_name", F.trunc("order_date", "month").alias("month"),
            F.col("order_channel"), "line_total")
    pivoted = pivot_values(lines, ["category_name", "month"], "order_channel",
                           ["Online", "Offline"], F.sum("line_total"))
    zero = F.lit(0).cast("decimal(38,6)")
    return pivoted.select("category_name", "month",
                          F.coalesce("Online", zero).alias("online_revenue"),
                          F.coalesce("Offline", zero).alias("offline_revenue"))


def territory_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, orders and customers per territory and date with a
    running total per territory."""
    return analytics.territory_daily_sales(_w(spark, root).completed_lines)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and units per category, subcategory and month, with
    year-over-year growth."""
    w = _w(spark, root)
    return analytics.category_monthly_revenue(w.completed_lines, w.bronze_products)


def salesperson_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per sales person and fiscal year: orders, revenue, customers, on-time share
    and revenue rank."""
    w = _w(spark, root)
    return analytics.salesperson_performance(w.completed_lines, w.sources.person)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-order cohorts and how many order again in each later month."""
    return analytics.customer_cohort_retention(_w(spark, root).silver_lines)


def shipping_performance_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Per ship method and month: shipped, on-time and late orders and mean days."""
    w = _w(spark, root)
    headers = bronze.current_headers(w.sources.header, ("OrderDate", "DueDate", "ShipDate",
                                                        "ShipMethodID", "ModifiedDate"))
    return analytics.shipping_performance_by_method(headers)


def order_level_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with kept lines: an order-grain fact table."""
    return analytics.order_level_summary(_w(spark, root).silver_lines)


def special_offer_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per special offer: lines, orders, units, revenue, discount and revenue share."""
    return analytics.special_offer_effectiveness(passes_amount_rules(_w(spark, root).bronze_lines))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date, first-time versus returning customers and their revenue."""
    return analytics.new_vs_returning_daily(_w(spark, root).silver_lines)


def customer_segment_migration(spark: SparkSession, root: str,
                               from_date: AsOf = "2022-07-01",
                               to_date: AsOf = "2023-07-15") -> DataFrame:
    """Transition counts between the ten segments from one as-of date to another,
    each computed only from lines ordered before that date."""
    w = _w(spark, root)
    a, b = to_datetime(from_date), to_datetime(to_date)
    lines = w.silver_lines
    pa = customers.customer_profile(w.sources.customer, lines.where(F.col("order_date") < lit_ts(a)), a)
    pb = customers.customer_profile(w.sources.customer, lines.where(F.col("order_date") < lit_ts(b)), b)
    return analytics.segment_migration(pa, pb)


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per repeat customer: median, mean and longest gap between order dates."""
    return analytics.repeat_purchase_gaps(_w(spark, root).silver_lines)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of lines per order by channel with mean order value and share."""
    return analytics.basket_size_distribution(_w(spark, root).silver_lines)


def customer_order_sessions(spark: SparkSession, root: str, gap_days: int = 30) -> DataFrame:
    """Buying spells per customer: orders separated by more than ``gap_days``
    start a new spell (session windows computed over range partitions)."""
    w = _w(spark, root)
    h = bronze.current_headers(w.sources.header, ("CustomerID", "OrderDate", "TotalDue",
                                                  "ModifiedDate"))
    h = h.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    spells = session_numbers(h, "CustomerID", "OrderDate", gap_days * 86400, "spell_number",
                             tie_cols=("SalesOrderID",))
    return spells.groupBy(F.col("CustomerID").alias("customer_id"), "spell_number").agg(
        F.min("OrderDate").alias("spell_start"), F.max("OrderDate").alias("spell_end"),
        F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("total_due"))


def order_status_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type-2 history of order versions with validity intervals.

    New versions are merged into the table at ``target``, as in ``current_order_headers``."""
    return order_state.merge_history(target or work_folder(spark, "status_history", root), _w(spark, root).sources.header)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes in each product's daily highest unit price per channel."""
    return analytics.product_price_changes(_w(spark, root).silver_lines)


def daily_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose completed revenue is more than three trailing standard
    deviations from the trailing 28-row mean."""
    return analytics.daily_revenue_anomalies(
        daily.daily_revenue_series(_w(spark, root).completed_lines))


def order_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders outside 1.5 interquartile ranges of their channel."""
    w = _w(spark, root)
    h = bronze.current_headers(w.sources.header, ("Status", "ShipDate", "OnlineOrderFlag",
                                                  "TotalDue", "ModifiedDate"))
    h = h.where(rules.completed_condition("Status", "ShipDate")).withColumn(
        "order_channel", rules.order_channel("OnlineOrderFlag"))
    q = exact_group_quantiles(h, ["order_channel"], "TotalDue", "SalesOrderID",
                              {"q1": 0.25, "q3": 0.75})
    j = h.join(q, "order_channel")
    iqr = F.col("q3") - F.col("q1")
    v = F.col("TotalDue").cast("double")
    direction = first_match([(v < F.col("q1") - 1.5 * iqr, "low"),
                             (v > F.col("q3") + 1.5 * iqr, "high")])
    return j.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        F.col("SalesOrderID").alias("sales_order_id"), "order_channel",
        F.col("TotalDue").alias("total_due"), "q1", "q3", "direction")


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and products per date (exact when small)."""
    return sketches.approx_daily_unique_customers(_w(spark, root).completed_lines)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed order value per month and channel."""
    w = _w(spark, root)
    h = bronze.current_headers(w.sources.header, ("Status", "ShipDate", "OrderDate",
                                                  "OnlineOrderFlag", "TotalDue", "ModifiedDate"))
    return sketches.approx_order_value_quantiles(h)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of order lines, with line counts and share."""
    return sketches.heavy_hitter_products(_w(spark, root).silver_lines)


def product_pair_affinity(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    return baskets.product_pair_affinity(_w(spark, root).silver_lines, min_orders)


def frequent_product_sets(spark: SparkSession, root: str, min_support: float = 0.005) -> DataFrame:
    """Product sets of any size bought together in at least a share of orders."""
    return baskets.frequent_product_sets(_w(spark, root).silver_lines, min_support)


def copurchase_product_groups(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Connected groups of products linked by frequent co-purchase."""
    return baskets.copurchase_product_groups(_w(spark, root).silver_lines, min_orders)


# ==========================================================================
# Models
# ==========================================================================

def churn_propensity_model(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                           horizon_days: int = 180) -> DataFrame:
    """Held-out customers' probability of not ordering in the next horizon."""
    w = _w(spark, root, as_of)
    return models.churn_propensity(w.silver_lines, w.sources.customer, w.as_of, horizon_days)


def customer_ltv_model(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Predicted revenue over the next 365 days per customer."""
    w = _w(spark, root, as_of)
    return models.customer_ltv(w.silver_lines, w.sources.customer, w.as_of)


def customer_kmeans_segments(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                             k: int = 4) -> DataFrame:
    """K-means clusters of customers on scaled recency, frequency and value."""
    return models.customer_kmeans(_w(spark, root, as_of).customer_profile, k)


def daily_revenue_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Completed revenue forecast for the next ``horizon`` days with intervals."""
    return models.daily_revenue_forecast(
        daily.daily_revenue_series(_w(spark, root).completed_lines), horizon)


# ==========================================================================
# Streaming and incremental loads
# ==========================================================================

def stream_bronze_order_lines(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                              folder: str | None = None) -> DataFrame:
    """Stream header and detail rows into the bronze line table, revising lines
    when newer header versions arrive; restartable from its checkpoint."""
    return streams.stream_bronze_order_lines(spark, root, to_datetime(as_of), folder)


def stream_daily_completed_revenue(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                                   folder: str | None = None) -> DataFrame:
    """Streaming daily completed revenue and orders, revised as versions arrive."""
    return streams.stream_daily_completed_revenue(spark, root, to_datetime(as_of), folder)


def stream_current_order_headers(spark: SparkSession, root: str,
                                 folder: str | None = None) -> DataFrame:
    """Streaming conditional upsert of header versions into the current-order table."""
    return streams.stream_current_order_headers(spark, root, folder)


def stream_late_row_monitor(spark: SparkSession, root: str, lateness_days: int = 14,
                            folder: str | None = None) -> DataFrame:
    """Streaming count of late-arriving header versions per load day."""
    return streams.stream_late_row_monitor(spark, root, lateness_days, folder)


def incremental_bronze_lines(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                             days_per_batch: int = 183, folder: str | None = None) -> DataFrame:
    """Merge header and line rows into a stored bronze line table in load-date
    batches; only load dates that are new or have changed since the last run."""
    w = _w(spark, root, as_of)
    folder = folder or work_folder(spark, "incremental_bronze_lines", root, w.as_of)
    return run_incremental_load(spark, w.sources.header, w.sources.detail, folder, w.as_of,
                                days_per_batch) \
        .select(*bronze.BRONZE_LINE_COLUMNS)


# ==========================================================================
# Reviews, forecasts and recommendations
# ==========================================================================

def mart_revenue_reconciliation(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Revenue totals between layers, and the lines that each step leaves out."""
    return reviews.mart_revenue_reconciliation(_w(spark, root, as_of).with_stored_lines().models())


def revenue_change_breakdown(spark: SparkSession, root: str, fiscal_year: int = 2023) -> DataFrame:
    """Each category's revenue change between two fiscal years by volume, price, new and lost products."""
    w = _w(spark, root)
    return reviews.revenue_change_breakdown(w.completed_lines, w.bronze_products, fiscal_year)


def unshipped_product_demand(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per product, units that still wait for shipment, overdue ones, and whether safety stock covers them."""
    w = _w(spark, root, as_of)
    return reviews.unshipped_product_demand(w.bronze_lines, w.sources.product, w.as_of)


def monthly_revenue_restatement(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, closing_days: int = 5) -> DataFrame:
    """Each month's completed revenue when its books closed and as it is known now."""
    w = _w(spark, root, as_of)
    return restatement.monthly_revenue_restatement(w.sources.header, w.sources.detail, w.as_of, closing_days)


def source_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and distinct values, ranges, means and lengths of every source column."""
    return profile.source_column_profile(_w(spark, root).sources.by_name())


def customer_product_recommendations(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, days: int = 90,
                                     k: int = 10) -> DataFrame:
    """The ``k`` products each customer is likeliest to buy next, from purchases until ``days`` before ``as_of``."""
    w = _w(spark, root, to_datetime(as_of) - dt.timedelta(days=days))
    return recommendations.customer_product_recommendations(w.silver_lines, w.bronze_products, w.as_of, k)


def product_demand_forecast(spark: SparkSession, root: str, first_day: dt.date | str = "2023-06-02", weeks: int = 4) -> DataFrame:
    """Expected and actual weekly units of every product sold in the year before ``first_day``."""
    return demand.product_demand_forecast(_w(spark, root).silver_lines, dt.date.fromisoformat(str(first_day)), weeks)


def clustered_order_lines(spark: SparkSession, root: str, files: int = 64, target: str | None = None) -> DataFrame:
    """Store the silver order lines for lookups by customer, product or day, and report each file's ranges."""
    w = _w(spark, root)
    columns = {"customer_id": F.col("customer_id"), "product_id": F.col("product_id"), "order_date": F.to_date("order_date")}
    # customers come last, where ranges are narrowest: there are far more of them than products or days
    numbers = {"product_id": columns["product_id"], "order_date": F.unix_date(columns["order_date"]), "customer_id": columns["customer_id"]}
    table = clustering.write_clustered(w.silver_base, target or work_folder(spark, "clustered_order_lines", root),
                                       numbers, ["sales_order_id", "order_detail_id"], files, w.as_silver_lines)
    return clustering.file_ranges(table, columns)


# ==========================================================================
# Operations: deployment, backfill, drift and development data
# ==========================================================================

def deploy_with_rollback(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, stored_at: AsOf = "2023-07-01",
                         target: str | None = None) -> DataFrame:
    """Rebuild the warehouse at ``target``, and put all its tables back if a check of the new ones fails.

    A target without a warehouse, as is the default, first gets one of the orders loaded before ``stored_at``."""
    w, target = _w(spark, root, as_of), target or new_folder(spark, "production")
    if not table_exists(spark, f"{target}/gold"):
        build_layers(Warehouse(spark, w.sources.orders_loaded_before(to_datetime(stored_at)), w.as_of), target)
    return run_deployment(w, target)


def order_date_backfill(spark: SparkSession, root: str, stored_at: AsOf = "2023-06-15", start_date: dt.date | str = "2023-03-01",
                        end_date: dt.date | str = "2023-05-31", target: str | None = None) -> DataFrame:
    """Rebuild the stored completed lines of one period of order dates, and report daily revenue afterwards.

    A target without a table, as is the default, first gets the lines of orders loaded before ``stored_at``."""
    w, target = _w(spark, root), target or new_folder(spark, "lines-by-day")
    start, end = (dt.date.fromisoformat(str(d)) for d in (start_date, end_date))
    if not table_exists(spark, target):
        earlier = Warehouse(spark, w.sources.orders_loaded_before(to_datetime(stored_at)), w.as_of)
        backfill.store_lines_by_day(silver.completed_lines(earlier.silver_base), target, earlier.as_silver_lines)
    lines = backfill.backfill_days(target, silver.completed_lines(w.silver_base), start, end, w.as_silver_lines)
    return backfill.refreshed_daily_revenue(lines, start, end)


def monthly_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the values loaded each month have moved from the month before, per source column."""
    return drift.monthly_load_drift(_w(spark, root).sources.by_name())


def development_subset(spark: SparkSession, root: str, share: float = 0.05, seed: int = 1, target: str | None = None) -> DataFrame:
    """Write a small copy of the sources whose customers are complete, and count its rows per key."""
    return subset.rows_per_key(subset.development_subset(_w(spark, root).sources, target or new_folder(spark, "subset"), share, seed))


def late_shipment_risk(spark: SparkSession, root: str, first_day: AsOf = "2023-04-01", days: int = 61) -> DataFrame:
    """Chance that each order placed in the ``days`` from ``first_day`` on ships after its due date."""
    return shipping_risk.late_shipment_risk(_w(spark, root).sources.header, to_datetime(first_day), days)


def frequent_purchase_paths(spark: SparkSession, root: str, min_support: float = 0.05) -> DataFrame:
    """Product subcategories that customers buy one after another, with the share that goes on at each step."""
    w = _w(spark, root)
    items = w.sources.product.select(F.col("ProductID").alias("product_id"), F.col("ProductSubcategoryID").alias("item"))
    purchases = w.silver_lines.select("customer_id", "product_id", F.to_date("order_date").alias("day")).join(items, "product_id")
    return paths.frequent_purchase_paths(
        purchases.where("customer_id is not null and day is not null and item is not null"), min_support)
