"""Failed check values, the run lock and the staged run.  All faults are planted by the tests."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from ledgerline import jobs
from ledgerline.plans.quality import CheckSpec, run_checks

AS_OF = dt.datetime(2023, 7, 15, 8)

CHECKS = [
    CheckSpec("not_null", "name"), CheckSpec("unique", "id"), CheckSpec("unique_combination", ("id", "name")),
    CheckSpec("accepted_values", "name", {"values": ["a", "b"]}), CheckSpec("relationships", "parent", {"to": "parents", "field": "key"}),
    CheckSpec("positive", "amount"), CheckSpec("percentage", "share", {"lo": 0, "hi": 100}), CheckSpec("no_future_dates", "day"),
    CheckSpec("date_range", "day", {"start": "2020-01-01", "end": "2023-12-31"}),
    CheckSpec("custom", "name", {"name": "short_name", "valid": "length(name) < 3", "message": "Name is too long"}),
]


@pytest.fixture(scope="module")
def faulty(spark):
    good = (1, "a", 7, "5.00", 50.0, "2023-01-01 00:00:00")
    rows = [good, (2, "b", 7, "0.00", -0.123456, "2023-07-15 00:00:00"), (2, "b", 8, "-1.50", 100.5, "2023-07-15 09:00:00"),
            (3, None, None, None, None, None), (4, "long", 8, "1.00", 100.0, "2024-02-01 00:00:00")]
    return spark.createDataFrame(rows, "id int, name string, parent int, amount string, share double, day string") \
        .selectExpr("id", "name", "parent", "cast(amount as decimal(19,4)) amount", "share", "cast(day as timestamp_ntz) day")


def test_own_checks_and_declared_ones_share_a_report(spark, sf0001):
    own = CheckSpec("custom", "ListPrice", {"name": "cheap", "valid": "ListPrice < 1000", "message": "Too dear"})
    rows = jobs.failed_check_values(spark, sf0001, more_checks={"product": [own]}).collect()
    assert {"cheap"} < {r.check_name for r in rows}
    assert len({(r.table_name, r.check_name, r.column_name, r.value) for r in rows}) == len(rows)
    suite = {(r.table_name, r.check_name, r.column_name): r.failed_rows for r in jobs.quality_check_suite(spark, sf0001).collect()}
    assert len(suite) == 91
    counts = dict.fromkeys(suite, 0)
    for r in rows:
        if r.check_name != "cheap":
            counts[r.table_name, r.check_name, r.column_name] += r.row_count
    assert counts == suite


def table_sums(spark, target: str) -> dict[str, int]:
    from ledgerline.plans.refresh import read_tables
    return {name: df.selectExpr("count(*)", "sum(cast(xxhash64(*) as decimal(38,0)))").first() for name, df in read_tables(spark, target).items()}


def test_stopped_run_goes_on_from_any_step(spark, sf0001, scratch_dir):
    def run(target: str, **options):
        return {r.step: (r.status, r.rows_written) for r in jobs.staged_warehouse_run(spark, sf0001, target=f"{scratch_dir}/{target}", **options).collect()}

    full = run("full")
    assert [s for s, _ in full.values()] == ["passed"] * 4 + ["failed", "not run"]
    assert [rows is None for _, rows in full.values()] == [True, False, False, False, True, True]
    run("halves", as_of="2001-01-01")
    assert run("halves", start_at="bronze") == full | {"source_freshness": ("skipped", None)}
    last = run("halves", start_at="gold", stop_on_failed_checks=False)
    assert [s for s, _ in last.values()] == ["skipped"] * 3 + ["passed", "failed", "passed"]
    assert table_sums(spark, f"{scratch_dir}/halves") == table_sums(spark, f"{scratch_dir}/full")


def test_a_step_that_cannot_run_is_reported(spark, sf0001, scratch_dir):
    rows = jobs.staged_warehouse_run(spark, sf0001, target=scratch_dir, start_at="silver").collect()
    assert [r.status for r in rows] == ["skipped", "skipped", "failed", "not run", "not run", "not run"]
    assert "PATH_NOT_FOUND" in spark.read.parquet(f"{scratch_dir}/checks/run_steps").where("step = 'silver'").first().error


def test_declared_checks_build_the_order_lines_once(spark, sf0001):
    files = jobs.quality_check_suite(spark, sf0001).inputFiles()
    tables = {f.split("/tables/")[1].split("/")[0] for f in files if "/tables/" in f}
    assert len([t for t in tables if t.startswith("order-lines")]) == 1
    assert not [t for t in tables if t.startswith("checked-columns")]
