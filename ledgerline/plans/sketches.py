"""Approximate aggregates for fast dashboards over very large line tables.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) and switch to
  an exact count for groups whose estimate is small, where a sketch's absolute
  error would be visible;
* quantiles use ``percentile_approx`` (Greenwald-Khanna) with a rank error of
  at most 1 / accuracy;
* heavy hitters come from one map-side combined count per product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules


def approx_distinct_exact_small(df: DataFrame, group_cols: Sequence[str], value: str, out: str,
                                exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """Per group, an HLL++ estimate of distinct non-NULL ``value``s, replaced by the
    exact count when the estimate is below ``exact_below``.

    The exact pass only keeps rows of the small groups (a semi-join on
    the group keys, which Spark broadcasts when they are few), so its cost is bounded
    by ``exact_below`` values per small group.
    """
    groups = list(group_cols)
    est = df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*groups)
    cond = [df[g].eqNullSafe(small[g]) for g in groups]
    exact = df.join(small, cond, "left_semi").where(F.col(value).isNotNull()) \
        .select(*groups, value).distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact"))
    joined = est.join(exact, [est[g].eqNullSafe(exact[g]) for g in groups], "left") \
        .select(*[est[g] for g in groups], "_est", "_exact")
    small_est = F.col("_est") < exact_below
    return joined.select(*groups, F.when(small_est, F.coalesce("_exact", F.lit(0)))
                         .otherwise(F.col("_est")).cast("long").alias(out))


def approx_daily_unique_customers(completed: DataFrame) -> DataFrame:
    """Per order date: exact line count and approximate distinct customers and
    products (exact for small days)."""
    lines = completed.withColumn("order_date", F.to_date("order_date"))
    customers = approx_distinct_exact_small(lines, ["order_date"], "customer_id",
                                            "approx_unique_customers") \
        .withColumnRenamed("order_date", "_dc")
    prods = approx_distinct_exact_small(lines, ["order_date"], "product_id",
                                        "approx_unique_products") \
        .withColumnRenamed("order_date", "_dp")
    total = lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("total_lines"))
    out = total.join(customers, total["order_date"].eqNullSafe(customers["_dc"]), "left") \
        .join(prods, total["order_date"].eqNullSafe(prods["_dp"]), "left")
    return out.select("order_date", "total_lines", "approx_unique_customers",
                      "approx_unique_products")


def approx_order_value_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of completed order value per month and
    channel; rank error at most 1 / ``accuracy`` of the group size."""
    h = headers.where(rules.completed_condition("Status", "ShipDate")
                      & F.col("OrderDate").isNotNull())
    q = F.percentile_approx("TotalDue", [0.5, 0.9, 0.99], accuracy)
    agg = h.groupBy(F.trunc("OrderDate", "month").alias("month"),
                    rules.order_channel("OnlineOrderFlag").alias("order_channel")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("month", "order_channel", "orders",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitter_products(silver_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all lines, with their line counts.

    One aggregate per product, combined map-side before the shuffle, so a
    product on a large share of lines never lands whole in one task; the
    counts are exact (error 0)."""
    counts = silver_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    # One row per product: the line total M is a window over that small table.
    m = F.sum("approx_lines").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("_m", m).where(F.col("approx_lines") >= F.col("_m") * min_share) \
        .select("product_id", F.col("approx_lines").cast("long"),
                (F.col("approx_lines").cast("double") / F.col("_m").cast("double") * 100.0)
                .alias("share_percentage"))
