"""Deployment, backfill, development data, purchase paths and shipping risk."""

from __future__ import annotations

import datetime as dt
from itertools import product as combinations

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.ranking import group_running_sums
from ledgerline.plans import paths
from ledgerline.plans.backfill import backfill_days, read_lines_by_day, store_lines_by_day
from ledgerline.plans.paths import frequent_purchase_paths
from ledgerline.plans.refresh import build_layers, read_tables
from ledgerline.plans.shipping_risk import late_shipment_risk
from ledgerline.plans.silver import SILVER_LINE_COLUMNS
from ledgerline.plans.subset import development_subset, rows_per_key
from ledgerline.plans.warehouse import DEFAULT_AS_OF, Warehouse
from ledgerline.sources.readers import Sources, load_sources


def contents(spark, target: str) -> dict[str, list]:
    return {name: sorted(map(str, df.collect())) for name, df in read_tables(spark, target).items()}


@pytest.fixture(scope="module")
def production(spark, sf0001, tmp_path_factory):
    """A warehouse of the orders loaded before July."""
    target = str(tmp_path_factory.mktemp("production"))
    sources = load_sources(spark, sf0001).orders_loaded_before(dt.datetime(2023, 7, 1))
    build_layers(Warehouse(spark, sources, DEFAULT_AS_OF), target)
    return target


@pytest.fixture
def dealt(monkeypatch):
    """The lines that jobs have dealt to files before they add the derived columns."""
    seen, derive = [], Warehouse.as_silver_lines
    monkeypatch.setattr(Warehouse, "as_silver_lines", lambda w, base: seen.append(base) or derive(w, base))
    return seen


def test_clustered_lines_are_shuffled_without_derived_columns(spark, sf0001, scratch_dir, dealt):
    jobs.clustered_order_lines(spark, sf0001, files=4, target=scratch_dir)
    assert [len(set(SILVER_LINE_COLUMNS) - set(df.columns)) > 25 for df in dealt] == [True]
    assert "RepartitionByExpression" in dealt[0]._jdf.queryExecution().optimizedPlan().toString()
    assert spark.read.parquet(scratch_dir).columns == list(SILVER_LINE_COLUMNS)


def test_backfilled_lines_are_shuffled_without_derived_columns(spark, sf0001, scratch_dir, dealt):
    jobs.order_date_backfill(spark, sf0001, target=f"{scratch_dir}/lines")
    assert [len(set(SILVER_LINE_COLUMNS) - set(df.columns)) > 25 for df in dealt] == [True, True]
    assert all("RebalancePartitions" in df._jdf.queryExecution().optimizedPlan().toString() for df in dealt)
    assert set(spark.read.parquet(f"{scratch_dir}/lines").columns) == set(SILVER_LINE_COLUMNS)


def test_backfill_replaces_only_its_days(spark, scratch_dir):
    def lines(*rows):
        return spark.createDataFrame([(i, d and dt.datetime.fromisoformat(d), v) for i, d, v in rows],
                                     "sales_order_id long, order_date timestamp_ntz, line_total int")

    path = f"{scratch_dir}/lines"
    store_lines_by_day(lines((1, "2023-01-01 10:00", 1), (2, "2023-01-02", 2), (3, "2023-01-03", 3), (4, None, 4)), path)
    # order 2 moved out of the period, order 1 has a new value outside of it, and order 5 is new
    new = lines((1, "2023-01-01", 9), (2, "2023-01-05", 2), (3, "2023-01-03", 7), (5, "2023-01-04", 5))
    for _ in range(2):
        table = backfill_days(path, new, dt.date(2023, 1, 2), dt.date(2023, 1, 4))
        assert sorted((r.sales_order_id, r.line_total) for r in table.collect()) == [(1, 1), (3, 7), (4, 4), (5, 5)]
    assert read_lines_by_day(spark, path).where("order_date is null").count() == 1


def test_backfill_of_every_date_gives_current_revenue(spark, sf0001):
    columns = ["order_date", "total_orders", "total_revenue", "ytd_revenue"]
    rows = jobs.order_date_backfill(spark, sf0001, start_date="1900-01-01", end_date="2999-12-31").where("order_date is not null")
    now = jobs.daily_completed_revenue(spark, sf0001).where("order_date is not null")
    assert sorted(rows.select(columns).collect()) == sorted(now.select(columns).collect())


def test_subset_is_complete_and_repeatable(spark, sf001, scratch_dir):
    full = load_sources(spark, sf001)
    part = development_subset(full, f"{scratch_dir}/a", share=0.1, seed=3)
    drawn = {r.CustomerID for r in part.customer.collect()}
    n = full.customer.count()
    assert abs(len(drawn) - 0.1 * n) <= 5 * (0.1 * n) ** 0.5
    latest = full.header.groupBy("SalesOrderID").agg(F.max_by("CustomerID", "ModifiedDate").alias("c")).collect()
    orders = {r.SalesOrderID for r in latest if r.c in drawn}
    for name in ("header", "detail"):
        expected = [r for r in getattr(full, name).collect() if r.SalesOrderID in orders]
        assert sorted(map(str, getattr(part, name).collect())) == sorted(map(str, expected))
    people = {r.PersonID for r in part.customer.collect()} | {r.SalesPersonID for r in part.header.collect()}
    assert {r.BusinessEntityID for r in part.person.collect()} == people & {r.BusinessEntityID for r in full.person.collect()}
    mixed = Sources(*[df.orderBy(F.rand(1)) for df in full.by_name().values()])
    again = development_subset(mixed, f"{scratch_dir}/b", share=0.1, seed=3)
    assert sorted(rows_per_key(again).collect()) == sorted(rows_per_key(part).collect())


def test_paths_match_a_plain_search(spark):
    """Invented purchases of 12 customers; one of them buys every day."""
    bought = {(c, (c * d) % 4, d) for c in range(1, 12) for d in range(1, 6) if (c + d) % 3} | {(0, d % 4, d) for d in range(40)}
    df = spark.createDataFrame([(c, i, dt.date(2023, 1, 1) + dt.timedelta(days=d)) for c, i, d in bought] * 2,
                               "customer_id long, item long, day date")

    def followers(path) -> int:
        n = 0
        for customer in {c for c, _, _ in bought}:
            day = -1
            for item in path:
                day = min((d for c, i, d in bought if c == customer and i == item and d > day), default=None)
                if day is None:
                    break
            n += day is not None
        return n

    total = len({c for c, _, _ in bought})
    expected = {p: followers(p) for k in range(1, 7) for p in combinations(range(4), repeat=k)}
    rows = {tuple(r.path): r for r in frequent_purchase_paths(df, 0.25).collect()}
    assert {p: r.customers for p, r in rows.items()} == {p: n for p, n in expected.items() if len(p) > 1 and n >= 0.25 * total}
    for path, r in rows.items():
        assert (r.path_length, r.support) == (len(path), r.customers / total)
        assert r.continuation_share == r.customers / expected[path[:-1]]
    assert frequent_purchase_paths(df.limit(0)).collect() == []


def test_paths_are_counted_over_all_blocks_of_customers(spark, monkeypatch):
    """Invented purchases: most customers buy 1 then 2, the others 2 then 1, and a few go on to 3."""
    df = spark.range(60).select(F.col("id").alias("customer_id"), F.explode(F.expr(
        "case when id % 3 = 0 then array(2, 1) when id % 10 = 1 then array(1, 2, 3) else array(1, 2) end")).alias("item")) \
        .withColumn("day", F.expr("date_add(date'2023-01-01', cast(if(customer_id % 3 = 0, 5 - item, item) as int))"))
    whole = sorted(map(tuple, frequent_purchase_paths(df, 0.06).collect()))
    monkeypatch.setattr(paths, "CUSTOMERS_PER_BLOCK", 7)
    assert sorted(map(tuple, frequent_purchase_paths(df, 0.06).collect())) == whole
    assert {tuple(p): n for p, _, n, *_ in whole} == {(1, 2): 40, (2, 1): 20, (1, 3): 4, (2, 3): 4, (1, 2, 3): 4}


def test_follower_rows_are_not_stored(spark, monkeypatch):
    """Every customer follows the same 57 paths, so followers are many times the purchases."""
    written = []
    monkeypatch.setattr(paths, "stored", lambda df, name: written.append(df.cache()) or df)
    df = spark.range(200).select(F.col("id").alias("customer_id"), F.explode(F.sequence(F.lit(1), F.lit(6))).alias("item")) \
        .withColumn("day", F.expr("date_add(date'2023-01-01', item)"))
    assert frequent_purchase_paths(df, 0.5).count() == 2 ** 6 - 1 - 6
    assert sum(part.count() for part in written) <= df.count() + 2 ** 6


def area_under_curve(scores, labels) -> float:
    ranks = scores.rank()
    late = labels == 1
    return (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())


def test_late_orders_rank_high(spark, sf001):
    rows = jobs.late_shipment_risk(spark, sf001).toPandas()
    assert rows.late_probability.between(0, 1).all() and rows.sales_order_id.is_unique
    header = load_sources(spark, sf001).header
    online = header.select("SalesOrderID", "OnlineOrderFlag").distinct().toPandas().drop_duplicates("SalesOrderID").set_index("SalesOrderID")
    known = rows.dropna(subset="was_late")
    by_channel = (~known.sales_order_id.map(online.OnlineOrderFlag).astype(bool)).astype(float)
    assert area_under_curve(known.late_probability, known.was_late) >= area_under_curve(by_channel, known.was_late) - 0.03
    # nothing was loaded before the first order, so there is nothing to learn from
    early = late_shipment_risk(header, dt.datetime(2015, 1, 1), days=9999).select("late_probability").distinct().collect()
    assert [r[0] for r in early] == [0.5]


def test_running_sums_of_a_group_larger_than_a_range(spark):
    rows = [("big", v, v % 7) for v in range(500)] + [("small", v, 1) for v in range(3)]
    df = spark.createDataFrame(rows, "g string, v int, n int").orderBy(F.rand(2))
    upto = {(r.g, r.v): (r.n_upto, r.n_total) for r in group_running_sums(df, ["g"], "v", ["n"], num_ranges=6).collect()}
    for g, v, _ in rows:
        assert upto[g, v] == (sum(n for h, u, n in rows if h == g and u <= v), sum(n for h, _, n in rows if h == g))
