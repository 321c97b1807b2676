"""Declared quality checks, the freshness gate and post-build health checks.

The 91 declared checks are data: a list of ``CheckSpec`` per table, run by
``run_checks`` into one report DataFrame with a status per check.  Freshness
grades each source by the age of its newest load time.  Health checks confirm
that the product table of every layer is non-empty and that no gold product
is missing from silver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import CUSTOMER_SEGMENTS
from ..functions.scalar import first_match as ck_first_match
from ..functions.scalar import lit_ts
from ..operators import checks as ck
from ..operators.storage import stored


@dataclass(frozen=True)
class CheckSpec:
    """One declared check: its kind, column(s) and arguments."""

    kind: str  # not_null | unique | unique_combination | accepted_values | relationships |
    # positive | percentage | no_future_dates | date_range |
    # custom: args name, valid (an SQL condition that good rows meet) and message
    column: str | tuple[str, ...]
    args: dict = field(default_factory=dict)

    @property
    def column_name(self) -> str:
        return ", ".join(self.column) if isinstance(self.column, tuple) else self.column

    @property
    def check_name(self) -> str:
        return self.args["name"] if self.kind == "custom" else self.kind


def _nn(*cols):
    return [CheckSpec("not_null", c) for c in cols]


STATUS_VALUES = (1, 2, 3, 4, 5, 6)
POPULARITY_TIERS = ("Best Seller", "Popular", "Moderate", "Low Demand", "No Sales")
MOVEMENT_CATEGORIES = ("Obsolete", "Dead Stock", "Slow Moving", "Fast Moving", "Normal")

#: The declared checks on the raw sources (thirty in all).
SOURCE_CHECKS: dict[str, list[CheckSpec]] = {
    "sales_order_header": _nn("SalesOrderID", "OrderDate", "CustomerID")
    + [CheckSpec("unique", "SalesOrderID"),
       CheckSpec("accepted_values", "Status", {"values": STATUS_VALUES})],
    "sales_order_detail": _nn("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty",
                              "UnitPrice"),
    "sales_customer": _nn("CustomerID") + [CheckSpec("unique", "CustomerID")],
    "product": _nn("ProductID", "Name", "ProductNumber", "ListPrice", "SellStartDate")
    + [CheckSpec("unique", "ProductID"), CheckSpec("unique", "ProductNumber")],
    "product_subcategory": _nn("ProductSubcategoryID", "ProductCategoryID", "Name")
    + [CheckSpec("unique", "ProductSubcategoryID")],
    "product_category": _nn("ProductCategoryID", "Name") + [CheckSpec("unique", "ProductCategoryID")],
    "person": _nn("BusinessEntityID", "FirstName", "LastName")
    + [CheckSpec("unique", "BusinessEntityID")],
}

#: The declared checks on bronze order lines.
BRONZE_LINE_CHECKS: list[CheckSpec] = (
    _nn("sales_order_id", "order_detail_id", "order_date", "customer_id", "product_id",
        "order_qty", "unit_price", "line_total")
    + [CheckSpec("unique_combination", ("sales_order_id", "order_detail_id")),
       CheckSpec("accepted_values", "status", {"values": STATUS_VALUES}),
       CheckSpec("relationships", "customer_id", {"to": "customers", "field": "CustomerID"}),
       CheckSpec("relationships", "product_id", {"to": "products", "field": "ProductID"}),
       CheckSpec("positive", "order_qty"), CheckSpec("positive", "unit_price"),
       CheckSpec("positive", "line_total"),
       CheckSpec("percentage", "discount_percentage", {"lo": 0, "hi": 100}),
       CheckSpec("no_future_dates", "order_date"), CheckSpec("no_future_dates", "ship_date")]
)

#: Declared checks on the built tables (bronze, silver and gold), by table.
MODEL_CHECKS: dict[str, list[CheckSpec]] = {
    "bronze_sales_orders": BRONZE_LINE_CHECKS,
    "bronze_customers": _nn("customer_id", "account_number") + [CheckSpec("unique", "customer_id")],
    "bronze_products": _nn("product_id", "product_number", "product_name", "list_price")
    + [CheckSpec("unique", "product_id"),
       CheckSpec("percentage", "profit_margin_percentage", {"lo": -50, "hi": 200})],
    "silver_sales_orders": _nn("sales_order_id", "order_detail_id", "customer_id", "product_id",
                               "order_date", "line_total")
    + [CheckSpec("unique_combination", ("sales_order_id", "order_detail_id")),
       CheckSpec("relationships", "customer_id",
                 {"to": "silver_customers", "field": "customer_id"}),
       CheckSpec("relationships", "product_id", {"to": "silver_products", "field": "product_id"})],
    "silver_customers": _nn("customer_id", "account_number", "total_orders", "lifetime_value",
                            "customer_segment")
    + [CheckSpec("unique", "customer_id"),
       CheckSpec("accepted_values", "customer_segment", {"values": CUSTOMER_SEGMENTS})],
    "silver_products": _nn("product_id", "product_name", "product_number", "list_price")
    + [CheckSpec("unique", "product_id"),
       CheckSpec("accepted_values", "popularity_tier", {"values": POPULARITY_TIERS}),
       CheckSpec("accepted_values", "inventory_movement_category",
                 {"values": MOVEMENT_CATEGORIES})],
    "gold_sales_summary": _nn("order_date", "total_orders", "total_revenue")
    + [CheckSpec("unique", "order_date")],
    "gold_customer_metrics": _nn("customer_id", "customer_segment", "lifetime_value")
    + [CheckSpec("unique", "customer_id"),
       CheckSpec("accepted_values", "customer_segment", {"values": CUSTOMER_SEGMENTS})],
    "gold_product_performance": _nn("product_id") + [CheckSpec("unique", "product_id")],
}

ALL_CHECKS = SOURCE_CHECKS | MODEL_CHECKS


#: Every row takes part in these; the others only look at the rows that fail.
UNIQUE_KINDS = ("unique", "unique_combination")
GROUPED_KINDS = ("accepted_values", "positive", "percentage", "no_future_dates", "date_range", "custom")


def failing_rows(spec: CheckSpec, as_of: dt.datetime) -> tuple[Column, int]:
    """Which rows may fail a check, and how many of them must share a value to fail."""
    if spec.kind == "unique_combination":
        return F.lit(True), 2
    if spec.kind == "custom":
        return ~F.coalesce(F.expr(spec.args["valid"]), F.lit(False)), 1
    c = F.col(spec.column)
    if spec.kind == "not_null":
        return c.isNull(), 1
    if spec.kind == "unique":
        return c.isNotNull(), 2
    if spec.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(spec.args["values"])), 1
    if spec.kind == "positive":
        return (c <= 0) | c.isNull(), 1
    if spec.kind == "percentage":
        lo, hi = spec.args.get("lo", 0), spec.args.get("hi", 100)
        return (c < lo) | (c > hi) | c.isNull(), 1
    if spec.kind == "no_future_dates":
        midnight = lit_ts(dt.datetime(as_of.year, as_of.month, as_of.day))
        return c.isNotNull() & (c > midnight), 1
    if spec.kind == "date_range":
        lo = F.lit(spec.args["start"]).cast("date").cast("timestamp_ntz")
        hi = F.lit(spec.args["end"]).cast("date").cast("timestamp_ntz")
        return c.isNotNull() & ((c < lo) | (c > hi)), 1
    raise ValueError(f"unknown check kind {spec.kind!r}")


def grouped_checks(df: DataFrame, specs: Sequence[CheckSpec], as_of: dt.datetime) -> DataFrame:
    """All value-grouped checks of one table in a single aggregation pass.

    Each row contributes one (check, value) entry per check it is a candidate
    for; one aggregate counts rows per (check, value) (combined map-side, so a
    hot value is reduced in parallel), and a second reduces that to failures
    and failed rows per check."""
    spark = df.sparkSession
    keys = [F.to_json(F.struct(*s.column), {"ignoreNullFields": "false"}) if isinstance(s.column, tuple)
            else F.col(s.column).cast("string") for s in specs]
    parts = [(cond, key, need) for key, (cond, need) in zip(keys, [failing_rows(s, as_of) for s in specs])]
    entries = F.filter(F.array(*[
        F.when(cond, F.struct(F.lit(i).alias("c"), key.alias("v")))
        for i, (cond, key, _) in enumerate(parts)]), lambda x: x.isNotNull())
    counted = df.select(F.explode(entries).alias("e")).groupBy("e.c", "e.v") \
        .agg(F.count(F.lit(1)).alias("n"))
    minimum = ck_first_match([(F.col("c") == i, need) for i, (_, _, need) in enumerate(parts)], 1)
    per_check = counted.where(F.col("n") >= minimum).groupBy("c").agg(
        F.count(F.lit(1)).alias("failures"), F.sum("n").alias("failed_rows"))
    names = spark.createDataFrame([(i, s.check_name, s.column_name) for i, s in enumerate(specs)],
                                  "c int, check_name string, column_name string")
    return names.join(per_check, "c", "left").select(
        "check_name", "column_name",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"))


def checked_columns(specs: Sequence[CheckSpec]) -> list[str]:
    cols: list[str] = []
    for s in specs:
        for c in (s.column if isinstance(s.column, tuple) else (s.column,)):
            if c not in cols:
                cols.append(c)
    return cols


def run_checks(df: DataFrame, specs: Sequence[CheckSpec], parents: Mapping[str, DataFrame],
               as_of: dt.datetime, materialize: bool = False) -> DataFrame:
    """Run the checks of one table into report rows
    ``(check_name, column_name, failures, failed_rows, status)``.

    Not-null checks share one pass, value-grouped checks share another, each
    unique check counts its keys and each relationship is one anti-join.  With
    ``materialize`` the checked columns are stored first, so a computed table is
    built once for all checks."""
    if materialize:
        df = stored(df.select(*checked_columns(specs)), "checked-columns")
    parts = []
    not_null = [s.column for s in specs if s.kind == "not_null"]
    if not_null:
        parts.append(ck.not_null_summary(df, not_null))
    grouped = [s for s in specs if s.kind in GROUPED_KINDS]
    if grouped:
        parts.append(grouped_checks(df, grouped, as_of))
    for s in specs:
        if s.kind == "relationships":
            v = ck.relationship_violations(df, s.column, parents[s.args["to"]], s.args["field"])
            parts.append(ck.summarize(v, s.kind, s.column_name))
        elif s.kind in UNIQUE_KINDS:
            parts.append(ck.summarize(ck.unique_violations(df, s.column, skip_nulls=s.kind == "unique"), s.kind, s.column_name))
        elif s.kind not in GROUPED_KINDS and s.kind != "not_null":
            raise ValueError(f"unknown check kind {s.kind!r}")
    return ck.with_status(ck.union_all(parts))


def source_quality_checks(sources: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """The thirty declared checks on the raw source rows, repeats included."""
    parts = [run_checks(sources[t], SOURCE_CHECKS[t], {}, as_of)
             .withColumn("source_table", F.lit(t)) for t in SOURCE_CHECKS]
    return ck.union_all(parts).select("source_table", *ck.REPORT_COLUMNS)


def quality_check_suite(sources: Mapping[str, DataFrame], models: Mapping[str, DataFrame],
                        parents: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """All 91 declared checks over sources and built tables: one report row each
    with ``layer``, ``table_name``, check, column, counts and status."""
    parts = [run_checks(sources[t], SOURCE_CHECKS[t], {}, as_of)
             .withColumns({"layer": F.lit("source"), "table_name": F.lit(t)})
             for t in SOURCE_CHECKS]
    for t, specs in MODEL_CHECKS.items():
        parts.append(run_checks(models[t], specs, parents, as_of)
                     .withColumns({"layer": F.lit(t.split("_")[0]), "table_name": F.lit(t)}))
    return ck.union_all(parts).select("layer", "table_name", *ck.REPORT_COLUMNS)


# --------------------------------------------------------------------------
# Freshness
# --------------------------------------------------------------------------

WARN_AFTER_DAYS = 30
ERROR_AFTER_DAYS = 7300


def source_freshness(sources: Mapping[str, DataFrame], as_of: dt.datetime,
                     warn_after_days: int = WARN_AFTER_DAYS,
                     error_after_days: int = ERROR_AFTER_DAYS,
                     column: str = "ModifiedDate") -> DataFrame:
    """Age of each source's newest load time, graded pass, warn or error."""
    now = lit_ts(as_of)
    parts = [df.agg(F.max(column).alias("max_loaded_at")).withColumn("source_table", F.lit(name))
             for name, df in sources.items()]
    out = ck.union_all(parts)
    micros = F.expr("timestampdiff(MICROSECOND, max_loaded_at, as_of_ts)")
    age = F.floor(micros / F.lit(1_000_000)).cast("long")
    out = out.withColumn("as_of_ts", now).withColumn("age_seconds", age).drop("as_of_ts")
    status = (F.when(F.col("max_loaded_at").isNull()
                     | (F.col("age_seconds") > error_after_days * 86400), "error")
              .when(F.col("age_seconds") > warn_after_days * 86400, "warn").otherwise("pass"))
    return out.select("source_table", "max_loaded_at", "age_seconds",
                      F.lit(warn_after_days).alias("warn_after_days"),
                      F.lit(error_after_days).alias("error_after_days"),
                      status.alias("status"))


class FreshnessError(RuntimeError):
    """A source is older than its error threshold; the run must not build."""


def freshness_gate(report: DataFrame) -> list:
    """Collect the (seven-row) freshness report and raise if any source errors."""
    rows = report.collect()
    stale = [r["source_table"] for r in rows if r["status"] == "error"]
    if stale:
        raise FreshnessError(f"sources in error, build stopped: {', '.join(stale)}")
    return rows


# --------------------------------------------------------------------------
# Health
# --------------------------------------------------------------------------

class HealthCheckError(RuntimeError):
    """One or more post-build health checks failed."""


def warehouse_health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-empty product tables in every layer and no gold product missing from
    silver (a NULL gold key counts as missing)."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("value"))
             .select(F.lit("non_empty").alias("check_name"), F.lit(t).alias("table_name"),
                     F.col("value").cast("long").alias("value"))
             for t in ("bronze_products", "silver_products", "gold_product_performance")]
    gold, silver = tables["gold_product_performance"], tables["silver_products"]
    orphans = gold.select("product_id").join(
        silver.select("product_id").distinct(), "product_id", "left_anti")
    parts.append(orphans.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("orphans").alias("check_name"), F.lit("gold_product_performance").alias("table_name"),
        F.col("value").cast("long").alias("value")))
    out = ck.union_all(parts)
    ok = F.when(F.col("check_name") == "non_empty", F.col("value") > 0).otherwise(F.col("value") == 0)
    return out.withColumn("status", F.when(ok, "pass").otherwise("fail"))


def raise_on_failed_health(report: DataFrame) -> list:
    """Gather every health row, then fail once if any check failed."""
    rows = report.collect()
    failed = [f"{r['check_name']}({r['table_name']})={r['value']}" for r in rows
              if r["status"] != "pass"]
    if failed:
        raise HealthCheckError("health checks failed: " + "; ".join(failed))
    return rows

