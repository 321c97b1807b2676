"""Revenue as it was known when a month's books closed, beside what is known now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import completed_condition
from ..functions.scalar import lit_ts


def monthly_revenue_restatement(header: DataFrame, detail: DataFrame, as_of: dt.datetime, closing_days: int = 5) -> DataFrame:
    """Completed revenue per month of order, at closing and at ``as_of``, and how it changed.

    A month closes ``closing_days`` days into the one after the next month's first.  Header versions
    are read once: each is current from its load until the next version's, so both points in time
    are two tests on the same row.  Orders without a date belong to no month.
    """
    c, now = F.col, lit_ts(as_of)
    versions = header.where((c("SalesOrderID") > 0) & (c("ModifiedDate") < now)) \
        .select("SalesOrderID", "ModifiedDate", "OrderDate", "Status", "ShipDate").dropDuplicates(["SalesOrderID", "ModifiedDate"])
    # the window holds the versions of one order
    following = F.lead("ModifiedDate").over(Window.partitionBy("SalesOrderID").orderBy("ModifiedDate"))
    month = F.trunc("OrderDate", "month")
    closed_at = F.date_add(F.add_months(month, 1), closing_days).cast("timestamp_ntz")
    states = versions.withColumns({"following": following, "month": month, "closed_at": closed_at}).where(
        completed_condition("Status", "ShipDate") & (c("closed_at") <= now)).select(
        "SalesOrderID", "month", "closed_at", c("following").isNull().alias("is_current"),
        ((c("ModifiedDate") < c("closed_at")) & F.coalesce(c("following") >= c("closed_at"), F.lit(True))).alias("was_current")) \
        .where("is_current or was_current")
    lines = detail.where((c("OrderQty") > 0) & (c("UnitPrice") >= 0) & (c("LineTotal") >= 0) & (c("ModifiedDate") < now)) \
        .select("SalesOrderID", "SalesOrderDetailID", "LineTotal", c("ModifiedDate").alias("loaded_at")).dropDuplicates()
    reported, current = c("was_current") & (c("loaded_at") < c("closed_at")), c("is_current")

    def revenue(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, c("LineTotal"))), F.lit(0)).cast("decimal(38,6)")

    orders = states.join(lines, "SalesOrderID").groupBy("month", "closed_at", "SalesOrderID").agg(
        revenue(reported).alias("reported"), revenue(current).alias("current"),
        F.max(reported).alias("was_reported"), F.max(current).alias("is_known"))
    months = orders.where("was_reported or is_known").groupBy("month", "closed_at").agg(
        F.sum("reported").cast("decimal(38,6)").alias("reported_revenue"), F.sum("current").cast("decimal(38,6)").alias("current_revenue"),
        F.count_if(c("is_known") & ~c("was_reported")).alias("late_orders"))
    change = (c("current_revenue") - c("reported_revenue")).cast("decimal(38,6)")
    return months.select(
        "month", "closed_at", "reported_revenue", "current_revenue", change.alias("restated_amount"),
        F.when(c("reported_revenue") != 0, change.cast("double") / c("reported_revenue").cast("double") * 100).alias("restated_percentage"),
        "late_orders")
