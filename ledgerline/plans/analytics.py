"""Sales analytics built on the silver lines and current headers.

Each function takes the DataFrames it needs and returns a lazy DataFrame.
Windows are only partitioned by keys whose groups are bounded by the calendar
or by a small dimension (dates, territories, sales people, special offers);
per-customer sequences that could be dominated by one very large customer use
the range-partitioned operators in :mod:`ledgerline.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import count_if, fiscal_year, month_diff, pct_if_positive, two_part_name


def late_header_rows(distinct_headers: DataFrame, lateness_days: int = 14) -> DataFrame:
    """Per load date, distinct header rows that arrived more than
    ``lateness_days`` x 24 hours after their order date."""
    h = distinct_headers.where(F.col("OrderDate").isNotNull())
    late = h.where(F.col("ModifiedDate") > F.col("OrderDate")
                   + F.make_dt_interval(F.lit(lateness_days)))
    days = F.expr("timestampdiff(DAY, OrderDate, ModifiedDate)")
    return late.groupBy(F.to_date("ModifiedDate").alias("load_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("SalesOrderID").alias("late_orders"),
        F.max(days).cast("int").alias("max_lateness_days"))


def territory_daily_sales(completed: DataFrame) -> DataFrame:
    """Completed revenue, orders and customers per territory and date, with a
    running revenue total per territory (a window bounded by the calendar)."""
    daily = completed.groupBy("territory_id", F.to_date("order_date").alias("order_date")).agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("line_total").alias("total_revenue"))
    w = (Window.partitionBy("territory_id").orderBy(F.col("order_date").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue", F.sum("total_revenue").over(w))


def category_monthly_revenue(completed: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Completed revenue and units per category, subcategory and month, with the
    same month a year earlier and the growth against it."""
    names = bronze_products.select("product_id", "category_name", "subcategory_name")
    lines = completed.where(F.col("order_date").isNotNull()).join(names, "product_id", "left")
    monthly = lines.groupBy("category_name", "subcategory_name",
                            F.trunc("order_date", "month").alias("month")).agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum("order_qty").cast("long").alias("total_units"))
    prior = monthly.select(
        F.col("category_name").alias("_c"), F.col("subcategory_name").alias("_s"),
        F.add_months("month", 12).alias("_m"), F.col("total_revenue").alias("prior_year_revenue"))
    cond = [monthly["category_name"].eqNullSafe(prior["_c"]),
            monthly["subcategory_name"].eqNullSafe(prior["_s"]), monthly["month"] == prior["_m"]]
    out = monthly.join(prior, cond, "left")
    growth = F.when(F.col("prior_year_revenue") > 0,
                    (F.col("total_revenue") - F.col("prior_year_revenue")).cast("double")
                    / F.col("prior_year_revenue").cast("double") * 100.0)
    return out.select("category_name", "subcategory_name", "month", "total_revenue",
                      "total_units", "prior_year_revenue", growth.alias("yoy_growth_percentage"))


def salesperson_performance(completed: DataFrame, person: DataFrame) -> DataFrame:
    """Per sales person and fiscal year: orders, revenue, customers, on-time
    share and rank by revenue within the year."""
    lines = completed.where(F.col("sales_person_id").isNotNull() & F.col("order_date").isNotNull())
    agg = lines.groupBy("sales_person_id", fiscal_year("order_date").alias("fiscal_year")).agg(
        F.count_distinct("sales_order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("line_total").alias("total_revenue"),
        count_if(F.col("ship_date") <= F.col("due_date")).alias("_on_time"),
        F.count(F.lit(1)).alias("_lines"))
    names = person.select(F.col("BusinessEntityID").alias("sales_person_id"),
                          two_part_name("FirstName", "LastName").alias("full_name"))
    rank = Window.partitionBy("fiscal_year").orderBy(F.col("total_revenue").desc(),
                                                     F.col("sales_person_id").asc())
    return agg.join(names, "sales_person_id", "left").select(
        "sales_person_id", "fiscal_year", "full_name", "total_orders", "unique_customers",
        "total_revenue", pct_if_positive(F.col("_on_time"), F.col("_lines"))
        .alias("on_time_percentage"),
        F.row_number().over(rank).alias("revenue_rank"))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month and the share of each cohort that
    orders again in each later month.  Works on distinct (customer, month)
    pairs, so a very active customer contributes one row per month."""
    cm = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = cm.join(first, "customer_id").groupBy(
        "cohort_month", month_diff("cohort_month", "month").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double") * 100.0)
        .alias("retention_percentage"))


def shipping_performance_by_method(headers: DataFrame) -> DataFrame:
    """Per ship method and order month: shipped orders, on-time and late counts,
    mean days to ship and mean days late."""
    h = headers.where(F.col("ShipDate").isNotNull() & F.col("OrderDate").isNotNull())
    on_time = F.coalesce(F.col("ShipDate") <= F.col("DueDate"), F.lit(False))
    return h.groupBy(F.col("ShipMethodID").alias("ship_method_id"),
                     F.trunc("OrderDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        count_if(on_time).alias("on_time_orders"),
        count_if(~on_time).alias("late_orders"),
        F.avg(F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate")).cast("double"))
        .alias("avg_days_to_ship"),
        F.avg(F.when(~on_time, F.datediff(F.to_date("ShipDate"), F.to_date("DueDate")))
              .cast("double")).alias("avg_days_late"))


def order_level_summary(silver_lines: DataFrame) -> DataFrame:
    """One row per order with kept lines: line count, products, units, net,
    gross and discount amounts and the header totals (an order-grain fact)."""
    gross = F.col("unit_price") * F.col("order_qty")
    agg = silver_lines.groupBy("sales_order_id", "customer_id", "order_date", "status",
                               "online_order_flag", "order_total_due").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("order_qty").cast("long").alias("total_units"),
        F.sum("line_total").alias("net_amount"),
        F.sum(gross).alias("gross_amount"))
    return agg.select("sales_order_id", "customer_id", "order_date", "status",
                      "online_order_flag", "line_count", "distinct_products", "total_units",
                      "net_amount", "gross_amount",
                      (F.col("gross_amount") - F.col("net_amount")).alias("discount_amount"),
                      F.col("order_total_due").alias("total_due"))


def special_offer_effectiveness(silver_lines: DataFrame) -> DataFrame:
    """Per special offer: lines, orders, units, revenue, discount given, mean
    discount fraction and share of all silver revenue."""
    gross = F.col("unit_price") * F.col("order_qty")
    agg = silver_lines.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sales_order_id").alias("order_count"),
        F.sum("order_qty").cast("long").alias("total_units"),
        F.sum("line_total").alias("total_revenue"),
        F.sum(gross - F.col("line_total")).alias("discount_given"),
        F.avg(F.col("unit_price_discount").cast("double")).alias("avg_discount_fraction"))
    # One row per offer: the grand total is a window over that small table.
    total = F.sum("total_revenue").over(Window.partitionBy(F.lit(1)))
    return agg.withColumn("revenue_share_percentage",
                          pct_if_positive(F.col("total_revenue"), total, default=None))


def new_vs_returning_daily(lines: DataFrame) -> DataFrame:
    """Per date, customers placing their first order versus returning ones."""
    ln = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .withColumn("d", F.to_date("order_date"))
    first = ln.groupBy("customer_id").agg(F.min("d").alias("first_day"))
    tagged = ln.join(first, "customer_id").withColumn("is_new", F.col("d") == F.col("first_day"))
    zero = F.lit(0).cast("decimal(38,6)")
    return tagged.groupBy(F.col("d").alias("order_date")).agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("customer_id")))
        .alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("line_total"))), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("line_total"))), zero)
        .alias("returning_revenue"))


def repeat_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Per repeat customer: order days and the median, mean and longest gap in
    days between consecutive distinct order dates."""
    from ..operators.sequences import previous_in_sequence
    days = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_id", F.to_date("order_date").alias("d")).distinct()
    with_prev = previous_in_sequence(days, "customer_id", "d", "d", "_prev")
    gaps = with_prev.withColumn("gap", F.datediff("d", "_prev"))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_gap_days"),
        F.avg(F.col("gap").cast("double")).alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days")).where(F.col("order_days") >= 2)


def basket_size_distribution(silver_lines: DataFrame) -> DataFrame:
    """Histogram of lines per order by channel with order counts, mean order net
    amount and the share of the channel's orders."""
    orders = silver_lines.groupBy("sales_order_id", "online_order_flag").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("net"))
    hist = orders.groupBy(rules.order_channel("online_order_flag").alias("order_channel"),
                          "line_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("net").cast("double")).alias("avg_net_amount"))
    # One row per channel and basket size: bounded by the largest basket.
    channel_total = F.sum("orders").over(Window.partitionBy("order_channel"))
    return hist.withColumn("share_percentage",
                           F.col("orders").cast("double") / channel_total.cast("double") * 100.0)


def order_status_history(distinct_versions: DataFrame) -> DataFrame:
    """Type-2 history: each distinct header version with the interval during
    which it was current (windows per order, bounded by its version count)."""
    v = distinct_versions.where(F.col("SalesOrderID").isNotNull()) \
        .dropDuplicates(["SalesOrderID", "ModifiedDate"])
    nxt = F.lead("ModifiedDate").over(Window.partitionBy("SalesOrderID").orderBy("ModifiedDate"))
    return v.select(F.col("SalesOrderID").alias("sales_order_id"),
                    F.col("RevisionNumber").alias("revision_number"),
                    F.col("Status").alias("status"), F.col("ShipDate").alias("ship_date"),
                    F.col("ModifiedDate").alias("valid_from"), nxt.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def merge_status_history(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Merge newly arrived header versions into a stored history table, closing
    the previous current row of each order that gained a later version."""
    stored = history.select(
        F.col("sales_order_id").alias("SalesOrderID"), F.col("revision_number").alias("RevisionNumber"),
        F.col("status").alias("Status"), F.col("ship_date").alias("ShipDate"),
        F.col("valid_from").alias("ModifiedDate"))
    fresh = new_versions.select("SalesOrderID", "RevisionNumber", "Status", "ShipDate",
                                "ModifiedDate")
    return order_status_history(stored.unionByName(fresh))


def product_price_changes(lines: DataFrame) -> DataFrame:
    """Per product and channel, sales days whose highest unit price differs from
    the previous sales day's."""
    day = lines.where(F.col("order_date").isNotNull()).groupBy(
        "product_id", rules.order_channel("online_order_flag").alias("order_channel"),
        F.to_date("order_date").alias("order_date")).agg(F.max("unit_price").alias("day_price"))
    w = Window.partitionBy("product_id", "order_channel").orderBy("order_date")
    out = day.withColumn("previous_price", F.lag("day_price").over(w))
    out = out.where(F.col("previous_price").isNotNull()
                    & (F.col("day_price") != F.col("previous_price")))
    return out.select("product_id", "order_channel", "order_date", "day_price", "previous_price",
                      F.when(F.col("previous_price") != 0,
                             (F.col("day_price") - F.col("previous_price")).cast("double")
                             / F.col("previous_price").cast("double") * 100.0)
                      .alias("change_percentage"))


def daily_revenue_anomalies(series: DataFrame, window_rows: int = 28, min_rows: int = 7,
                            threshold: float = 3.0) -> DataFrame:
    """Flag dates whose revenue is more than ``threshold`` sample standard
    deviations from the mean of the preceding ``window_rows`` rows."""
    w = Window.orderBy(F.col("order_date").asc_nulls_first()).rowsBetween(-window_rows, -1)
    rev = F.col("total_revenue").cast("double")
    out = series.withColumns({
        "_n": F.count(rev).over(w),
        "_mean": F.avg(rev).over(w),
        "_std": F.stddev_samp(rev).over(w),
    })
    enough = F.col("_n") >= min_rows
    out = out.withColumns({
        "trailing_mean": F.when(enough, F.col("_mean")),
        "trailing_stddev": F.when(enough, F.col("_std")),
    })
    z = F.when(F.col("trailing_stddev").isNotNull() & (F.col("trailing_stddev") != 0),
               (rev - F.col("trailing_mean")) / F.col("trailing_stddev"))
    return out.withColumn("z_score", z).select(
        "order_date", "total_revenue", "trailing_mean", "trailing_stddev", "z_score",
        F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)).alias("is_anomaly"))


def segment_migration(from_profile: DataFrame, to_profile: DataFrame) -> DataFrame:
    """Transition counts between the segments of two customer profiles."""
    a = from_profile.select("customer_id", F.col("customer_segment").alias("from_segment"))
    b = to_profile.select("customer_id", F.col("customer_segment").alias("to_segment"))
    return a.join(b, "customer_id").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))
