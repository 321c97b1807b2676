"""Invariants the jobs must keep, checked on the smallest test folder (and the
churn model's quality bar on the next one)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import bronze
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.readers import load_sources

from .frames import assert_same_rows


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_customer_and_product_revenue_equal_silver_revenue(spark, sf0001):
    silver = total(jobs.silver_sales_orders(spark, sf0001), "line_total")
    lines = jobs.silver_sales_orders(spark, sf0001)
    known_customers = lines.join(
        jobs.customer_purchase_rollup(spark, sf0001).select("customer_id"), "customer_id")
    assert total(jobs.customer_purchase_rollup(spark, sf0001), "lifetime_value") == \
        total(known_customers, "line_total")
    known_products = lines.join(jobs.product_sales_rollup(spark, sf0001).select("product_id"),
                                "product_id")
    assert total(jobs.product_sales_rollup(spark, sf0001), "total_revenue") == \
        total(known_products, "line_total")
    assert total(jobs.order_level_summary(spark, sf0001), "net_amount") == silver


def test_daily_revenue_equals_completed_revenue(spark, sf0001):
    completed = Warehouse(spark, sf0001).completed_lines
    assert total(jobs.daily_completed_revenue(spark, sf0001), "total_revenue") == \
        total(completed, "line_total")


def test_gap_filled_series_covers_every_day(spark, sf0001):
    filled = jobs.daily_sales_gap_filled(spark, sf0001)
    lo, hi, n = filled.agg(F.min("order_date"), F.max("order_date"), F.count("*")).first()
    assert n == (hi - lo).days + 1
    dated = jobs.daily_completed_revenue(spark, sf0001).where(F.col("order_date").isNotNull())
    assert total(filled, "total_revenue") == total(dated, "total_revenue")


def test_quarantine_and_silver_partition_the_distinct_lines(spark, sf0001):
    w = Warehouse(spark, sf0001)
    distinct = w.sources.detail.distinct().count()
    assert jobs.quarantine_invalid_lines(spark, sf0001).count() + w.silver_lines.count() == distinct


def test_current_headers_merge_in_any_split(spark, sf0001):
    from ledgerline.operators.versions import merge_latest
    header = Warehouse(spark, sf0001).sources.header
    full = bronze.current_headers(header)
    cols = full.columns
    empty = spark.createDataFrame([], header.schema)
    a, b = header.where(F.col("SalesOrderID") % 2 == 0), header.where(F.col("SalesOrderID") % 2 == 1)
    late, early = header.where("ModifiedDate >= '2022-01-01'"), header.where("ModifiedDate < '2022-01-01'")
    for first, second in [(a, b), (late, early), (early, late)]:
        state = merge_latest(merge_latest(empty, first, "SalesOrderID", "ModifiedDate"),
                             second, "SalesOrderID", "ModifiedDate")
        state = merge_latest(state, second, "SalesOrderID", "ModifiedDate")  # a replay
        assert state.select(cols).exceptAll(full).count() == 0
        assert full.exceptAll(state.select(cols)).count() == 0


def test_status_history_has_one_current_row_per_order(spark, sf0001):
    hist = jobs.order_status_history(spark, sf0001)
    per_order = hist.groupBy("sales_order_id").agg(
        F.sum(F.col("is_current").cast("int")).alias("cur"), F.count("*").alias("n"))
    assert per_order.where("cur != 1").count() == 0
    overlapping = hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    assert overlapping.count() == 0


def test_ingest_counts_obey_their_order(spark, sf0001):
    target = tempfile.mkdtemp(prefix="ingest-")
    rows = jobs.ingest_sources(spark, sf0001, target=target).collect()
    assert len(rows) == 7
    for r in rows:
        assert r["distinct_keys"] <= r["distinct_rows"] <= r["rows_read"]
        assert spark.read.parquet(os.path.join(target, r["source_table"])).count() == r["rows_read"]


def test_segments_cover_every_customer(spark, sf0001):
    n = Warehouse(spark, sf0001).sources.customer.count()
    moved = jobs.customer_segment_migration(spark, sf0001)
    assert total(moved, "customers") == n
    assert jobs.customer_mart_export(spark, sf0001).count() == n


def test_frequent_sets_are_closed_under_subsets(spark, sf0001):
    sets = {tuple(r["items"]): r["set_orders"]
            for r in jobs.frequent_product_sets(spark, sf0001, 0.02).collect()}
    for items, n in sets.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sets[sub] >= n


def test_refresh_twice_writes_identical_tables(spark, sf0001):
    first, second = tempfile.mkdtemp(prefix="wh1-"), tempfile.mkdtemp(prefix="wh2-")
    counts = {r["table_name"]: r["row_count"]
              for r in jobs.warehouse_refresh(spark, sf0001, target=first).collect()}
    jobs.warehouse_refresh(spark, sf0001, target=second).collect()
    assert len(counts) == 9 and all(v > 0 for v in counts.values())
    for layer in ("bronze", "silver", "gold"):
        for name in os.listdir(os.path.join(first, layer)):
            a = spark.read.parquet(os.path.join(first, layer, name))
            b = spark.read.parquet(os.path.join(second, layer, name))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_health_report_passes_on_built_tables(spark, sf0001):
    rows = jobs.warehouse_health(spark, sf0001).collect()
    assert len(rows) == 4 and all(r["status"] == "pass" for r in rows)


@pytest.mark.parametrize("name", ["stream_current_order_headers", "stream_bronze_order_lines"])
def test_streams_match_batch_jobs(spark, sf0001, name):
    stream = getattr(jobs, name)(spark, sf0001, folder=tempfile.mkdtemp(prefix="stream-"))
    batch = {"stream_current_order_headers": jobs.current_order_headers,
             "stream_bronze_order_lines": jobs.bronze_sales_orders}[name](spark, sf0001)
    batch = batch.select(*stream.columns)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_stream_reads_part_files_and_later_additions(spark, sf0001):
    root, folder = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="stream-")
    sources = load_sources(spark, sf0001)
    first = F.col("SalesOrderID") % 2 == 0
    for name, rows in (("", first), ("-later", ~first)):
        for table, df in (("sales_order_header", sources.header), ("sales_order_detail", sources.detail)):
            df.where(rows).repartition(3).write.parquet(f"{root}/{table}{name}.parquet")
        stream = jobs.stream_bronze_order_lines(spark, root, folder=folder)
        batch = jobs.bronze_sales_orders(spark, sf0001).select(*stream.columns)
        if not name:
            batch = batch.where("sales_order_id % 2 = 0")
        assert stream.count() == batch.count() > 0
        assert stream.exceptAll(batch).count() == 0


def test_churn_model_ranks_held_out_customers(spark, sf001):
    scored = jobs.churn_propensity_model(spark, sf001)
    assert scored.where("churn_probability < 0 or churn_probability > 1").count() == 0
    assert scored.where("customer_id % 5 != 0").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("churned", F.col("churned").cast("double")))
    assert auc >= 0.65


def test_forecast_and_clusters(spark, sf0001):
    fc = jobs.daily_revenue_forecast(spark, sf0001).collect()
    assert len(fc) == 28 and all(r["lower_bound"] <= r["predicted_revenue"] <= r["upper_bound"]
                                 for r in fc)
    clusters = jobs.customer_kmeans_segments(spark, sf0001, k=4)
    assert clusters.count() == Warehouse(spark, sf0001).sources.customer.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_approximate_distinct_counts_within_bounds(spark, sf001):
    approx = {r["order_date"]: r for r in jobs.approx_daily_unique_customers(spark, sf001).collect()}
    exact = Warehouse(spark, sf001).completed_lines.groupBy(F.to_date("order_date").alias("d")).agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("product_id").alias("p"),
        F.count("*").alias("n")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["d"]]
        assert a["total_lines"] == r["n"]
        for got, want in ((a["approx_unique_customers"], r["c"]), (a["approx_unique_products"], r["p"])):
            assert got == want if want <= 100 else abs(got - want) <= 0.1 * want


def test_heavy_hitters_cover_every_product_above_one_percent(spark, sf001):
    lines = Warehouse(spark, sf001).silver_lines
    m = lines.count()
    counts = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["approx_lines"] for r in jobs.approx_top_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * m} <= set(got)
    assert all(counts[p] >= 0.009 * m and abs(n - counts[p]) <= 0.001 * m for p, n in got.items())


def test_order_value_quantiles_within_rank_error(spark, sf001):
    from ledgerline.functions import rules
    h = bronze.current_headers(Warehouse(spark, sf001).sources.header).where(
        rules.completed_condition("Status", "ShipDate") & F.col("OrderDate").isNotNull()).select(
        F.trunc("OrderDate", "month").alias("month"),
        rules.order_channel("OnlineOrderFlag").alias("order_channel"), "TotalDue").toPandas()
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        values = sorted(h[(h["month"] == r["month"]) & (h["order_channel"] == r["order_channel"])]["TotalDue"])
        n = len(values)
        assert n == r["orders"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_copurchase_groups_are_components_of_the_pair_graph(spark, sf001):
    pairs = [(r["product_a"], r["product_b"])
             for r in jobs.product_pair_affinity(spark, sf001, 20).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r["product_id"]: r["group_id"] for r in jobs.copurchase_product_groups(spark, sf001).collect()}
    assert got == {n: find(n) for n in parent}


def test_both_layers_read_the_same_stored_lines(spark, sf0001):
    plain, kept = Warehouse(spark, sf0001), Warehouse(spark, sf0001).with_stored_lines()
    for name in ("bronze_lines", "silver_lines"):
        assert_same_rows(getattr(kept, name).toPandas(), getattr(plain, name).toPandas(), label=name)
    assert set(kept.bronze_lines.inputFiles()) == set(kept.silver_lines.inputFiles())
