"""Reviews, forecasts, recommendations, profiles and clustered storage."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.restatement import monthly_revenue_restatement


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return jobs.silver_sales_orders(spark, sf001).select(
        "customer_id", "product_id", "order_date", "order_qty", F.to_date("order_date").alias("day")).toPandas()


def test_late_version_moves_revenue_in_exactly_its_month(spark):
    """Two invented orders of January and February; the first is only known as shipped after January's books closed."""
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(text)

    header = spark.createDataFrame([
        (1, at("2023-01-10"), at("2023-01-10"), 1, None), (1, at("2023-02-20"), at("2023-01-10"), 5, at("2023-01-12")),
        (2, at("2023-02-03"), at("2023-02-02"), 5, at("2023-02-03")), (3, at("2023-02-03"), None, 5, at("2023-02-03"))],
        "SalesOrderID long, ModifiedDate timestamp_ntz, OrderDate timestamp_ntz, Status short, ShipDate timestamp_ntz")
    detail = spark.createDataFrame([(i, 10 * i, 1, i * 100, i * 100, at("2023-02-03")) for i in (1, 2, 3)] * 2,
                                   "SalesOrderID long, SalesOrderDetailID long, OrderQty short, UnitPrice int, LineTotal int, ModifiedDate timestamp_ntz")
    rows = monthly_revenue_restatement(header, detail, at("2023-04-01")).orderBy("month").collect()
    assert [(r.month.month, r.closed_at, r.reported_revenue, r.current_revenue, r.restated_percentage, r.late_orders) for r in rows] == [
        (1, at("2023-02-06"), 0, 100, None, 1), (2, at("2023-03-06"), 200, 200, 0.0, 0)]
    before = monthly_revenue_restatement(header, detail, at("2023-02-10")).collect()
    assert before == []


def test_profile_matches_exact_counts(spark, sf001):
    rows = {(r.source_table, r.column_name): r for r in jobs.source_column_profile(spark, sf001).collect()}
    for table in ("person", "sales_order_header"):
        path = os.path.join(sf001, f"{table}.parquet")
        for name, kind in duckdb.sql(f"select column_name, column_type from (describe select * from '{path}')").fetchall():
            r = rows[table, name]
            text = kind == "VARCHAR"
            n, nulls, distinct, longest, blank = duckdb.sql(
                f"select count(*), count(*) - count({name}), count(distinct {name}), max(length({name}::varchar)), "
                f"count(*) filter (trim({name}::varchar, E' \\t\\r\\n') = '') from '{path}'").fetchall()[0]
            assert (r.row_count, r.null_count) == (n, nulls)
            assert abs(r.distinct_values - distinct) <= 0.05 * distinct
            assert (r.max_length, r.blank_count) == ((longest, blank) if text and nulls < n else (None, None))
    assert len(rows) == 77


def test_effects_add_up_to_the_change(spark, sf001):
    rows = jobs.revenue_change_breakdown(spark, sf001).collect()
    assert len({r.category_name for r in rows}) == len(rows) > 3
    for r in rows:
        effects = r.volume_effect + r.price_effect + r.new_product_effect + r.lost_product_effect
        assert effects == pytest.approx(float(r.revenue_after - r.revenue_before), abs=0.01)


def test_revenue_is_reconciled_between_layers(spark, sf001):
    rows = {r.target_table: r for r in jobs.mart_revenue_reconciliation(spark, sf001).collect()}
    diff = jobs.bronze_silver_line_diff(spark, sf001).count()
    assert rows["silver_sales_orders"].missing_lines == diff
    assert rows["gold_sales_summary"].status == "pass"
    assert all((r.status == "pass") == (r.difference == 0 and r.missing_lines == 0) for r in rows.values())


def test_waiting_units(spark, sf001):
    rows = jobs.unshipped_product_demand(spark, sf001).toPandas()
    waiting = jobs.bronze_sales_orders(spark, sf001).where("ship_date is null and coalesce(status not in (4, 6), true)").toPandas()
    assert rows.open_units.sum() == waiting.order_qty.sum()
    assert dict(zip(rows.product_id, rows.open_orders)) == waiting.groupby("product_id").sales_order_id.nunique().to_dict()
    assert spark.table("bronze_sales_orders").count() > len(waiting)  # bronze models can be read by name


def test_lookups_open_few_files(spark, sf001, scratch_dir, lines):
    files = jobs.clustered_order_lines(spark, sf001, target=f"{scratch_dir}/lines").toPandas()
    assert sorted(files.file_number) == list(range(1, len(files) + 1))
    assert files.row_count.sum() == len(lines) and files.row_count.max() <= 2 * files.row_count.mean()
    for name, column in (("customer_id", "customer_id"), ("product_id", "product_id"), ("order_date", "day")):
        values = lines[column].dropna().unique()
        opened = sum(((files[f"min_{name}"] <= v) & (files[f"max_{name}"] >= v)).sum() for v in values)
        assert opened <= 0.6 * len(values) * len(files)


def test_forecast_beats_the_recent_mean(spark, sf001, lines):
    rows = jobs.product_demand_forecast(spark, sf001).toPandas()
    first = dt.datetime(2023, 6, 2)
    recent = lines[(lines.order_date < first) & (lines.order_date >= first - dt.timedelta(weeks=8))].groupby("product_id").order_qty.sum() / 8
    simple = rows.product_id.map(recent).fillna(0)
    assert (rows.forecast_units >= 0).all()
    ahead = lines[(lines.order_date >= first) & (lines.order_date < first + dt.timedelta(weeks=4))]
    assert rows.actual_units.sum() == ahead[ahead.product_id.isin(rows.product_id)].order_qty.sum()
    assert (rows.forecast_units - rows.actual_units).abs().sum() <= (simple - rows.actual_units).abs().sum()


def test_recommendations_are_nearly_as_good_as_bestsellers_or_better(spark, sf001, lines):
    end = dt.datetime(2023, 7, 15)
    cutoff = end - dt.timedelta(days=90)
    active = set(jobs.bronze_products(spark, sf001, as_of=cutoff).where("finished_goods_flag = 1 and product_status = 'Active'")
                 .toPandas().product_id)
    rows = jobs.customer_product_recommendations(spark, sf001).toPandas().sort_values(["customer_id", "rank"])
    assert (rows.groupby("customer_id").score.diff().dropna() <= 0).all()
    found = rows.groupby("customer_id").product_id.agg(list)
    before, after = lines[lines.order_date < cutoff], lines[(lines.order_date >= cutoff) & (lines.order_date < end)]
    popular = before[before.product_id.isin(active)].groupby("product_id").size()
    order = sorted(active, key=lambda p: (-popular.get(p, 0), p))
    later, hits, simple_hits = after.groupby("customer_id").product_id.agg(set), 0, 0
    for customer, bought in before.groupby("customer_id").product_id.agg(set).items():
        own = found.get(customer, [])
        assert len(set(own)) == len(own) == min(10, len(active - bought)) and not set(own) & bought
        hits += bool(later.get(customer, set()) & set(own))
        simple_hits += bool(later.get(customer, set()) & set([p for p in order if p not in bought][:10]))
    assert hits >= 0.8 * simple_hits > 0
