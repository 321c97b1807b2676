"""Plan properties that matter at scale.

* No Python evaluation in the core jobs: rules and aggregates stay in the JVM.
* Every exchange that moves rows into a single partition sits on an aggregate
  whose keys are bounded by something other than the data volume: per-range
  offsets, calendar dates, special offers, products or channels.
* Filters reach the scan of the largest table.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from ledgerline import jobs, session
from ledgerline.plans.refresh import ingest_sources
from ledgerline.sources.readers import load_sources

CORE_JOBS = [
    "bronze_sales_orders", "silver_sales_orders", "gold_sales_summary", "gold_customer_metrics",
    "gold_product_performance", "customer_purchase_rollup", "customer_rfm_segments",
    "product_sales_rollup", "product_scores", "daily_completed_revenue", "rfm_quintiles",
    "product_pareto_abc", "product_revenue_percentile", "top_customers_per_territory",
    "bronze_line_checks", "order_value_outliers", "customer_order_sessions",
    "repeat_purchase_interval", "special_offer_effectiveness", "basket_size_distribution",
    "territory_daily_sales", "new_vs_returning_daily", "customer_cohort_retention",
]

# Keys whose number of distinct values does not grow with the number of rows.
BOUNDED_KEYS = {"_range_id", "order_date", "special_offer_id", "product_id", "order_channel",
                "c", "fiscal_year", "territory_id", "cohort_month"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_and_bounded_single_partition(spark, sf0001, name):
    lines = plan_lines(getattr(jobs, name)(spark, sf0001))
    assert not [ln for ln in lines if any(node in ln for node in PYTHON_NODES)]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = next((ln for ln in lines[i + 1:i + 6] if "Aggregate(keys=[" in ln), None)
        assert below is not None, f"{name}: single partition without an aggregate below\n{line}"
        keys = re.search(r"keys=\[([^\]]*)\]", below).group(1)
        names = {k.strip().split("#")[0] for k in keys.split(",") if k.strip()}
        assert names <= BOUNDED_KEYS, f"{name}: single partition over {names}"


def test_filters_reach_the_line_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        scans = [ln for ln in plan_lines(jobs.silver_sales_orders(spark, sf0001))
                 if "FileScan parquet" in ln and "SalesOrderDetailID" in ln]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all("GreaterThan(OrderQty,0)" in s and "GreaterThanOrEqual(UnitPrice,0" in s
                         for s in scans)
    assert all("CarrierTrackingNumber" not in s.split("ReadSchema")[1] for s in scans)


def test_unused_header_columns_are_not_read(spark, sf0001):
    lines = jobs.silver_sales_orders(spark, sf0001).select("customer_id", "product_id")
    scans = [ln for ln in plan_lines(lines) if "FileScan parquet [" in ln]
    assert any("CustomerID" in ln for ln in scans) and not any("SubTotal#" in ln or "SalesOrderNumber#" in ln for ln in scans)


def test_order_windows_sort_only_detail_columns(spark, sf0001):
    lines = plan_lines(jobs.silver_sales_orders(spark, sf0001))
    join = next(i for i, ln in enumerate(lines) if "Join" in ln)
    windows = [i for i, ln in enumerate(lines) if "Window [" in ln]
    assert windows and min(windows) > join  # what comes first stands below


def test_larger_inputs_get_more_tasks_not_larger_ones(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "INPUT_PER_TASK", 1000)
    before = spark.conf.get(session.SHUFFLE_START, None)
    path = f"{sf0001}/sales_order_detail.parquet"
    try:
        session.fit_tasks_to_input(spark, [path])
        assert session.shuffle_start(spark) == os.path.getsize(path) // 250 > 4
        session.fit_tasks_to_input(spark, [f"{sf0001}/product_category.parquet"])
        assert session.shuffle_start(spark) == os.path.getsize(path) // 250
    finally:
        spark.conf.unset(session.SHUFFLE_START) if before is None else spark.conf.set(session.SHUFFLE_START, before)


def test_recommendation_candidates_stay_with_their_customer(spark, sf0001):
    lines = plan_lines(jobs.customer_product_recommendations(spark, sf0001))
    dealt = [ln for ln in lines if "hashpartitioning(" in ln]
    assert len(dealt) == 1 and re.search(r"hashpartitioning\(customer_id#\d+L?, \d+\)", dealt[0])


def test_load_counts_do_not_expand_rows(spark, sf0001, scratch_dir):
    sources = load_sources(spark, sf0001).by_name()
    # made up for the test: one category without a key, which comes twice
    extra = spark.sql("select cast(null as bigint) ProductCategoryID, 'x' Name from range(2)")
    sources["product_category"] = sources["product_category"].unionByName(extra, allowMissingColumns=True)
    report = ingest_sources(spark, sources, scratch_dir)
    assert not [ln for ln in plan_lines(report) if "Expand" in ln]
    row = report.where("source_table = 'product_category'").first()
    assert (row.rows_read, row.distinct_rows, row.null_keys, row.distinct_keys) == (6, 5, 2, 4)
