"""Stored order state: results do not depend on how versions arrive, and small loads touch few files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.order_state import merge_current_headers, merge_history
from ledgerline.sources.readers import read_source


def files(path: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_any_split_into_loads_gives_the_same_tables(spark, sf0001, scratch_dir):
    header = read_source(spark, sf0001, "sales_order_header")
    parts = [header.where(F.pmod(F.xxhash64("SalesOrderID", "ModifiedDate"), F.lit(3)) == i) for i in (2, 0, 1)]
    for merge, job in ((merge_current_headers, jobs.current_order_headers), (merge_history, jobs.order_status_history)):
        path = f"{scratch_dir}/{merge.__name__}"
        for part in (*parts, parts[0]):
            merged = merge(path, part)
        once = job(spark, sf0001, target=f"{path}-once")
        assert merged.columns == once.columns
        assert rows(merged) == rows(once) and merged.count() == once.count() > 100


def test_small_load_leaves_other_buckets_alone(spark, sf0001, scratch_dir):
    header = read_source(spark, sf0001, "sales_order_header")
    merge_current_headers(scratch_dir, header)
    before = files(scratch_dir)
    merge_current_headers(scratch_dir, header)
    assert files(scratch_dir) == before  # nothing new, nothing written
    later = header.limit(1).withColumn("ModifiedDate", F.lit("2030-01-01").cast("timestamp_ntz")).withColumn("Status", F.lit(6).cast("short"))
    order = later.first().SalesOrderID
    changed = merge_current_headers(scratch_dir, later).where(F.col("SalesOrderID") == order).first()
    assert changed.Status == 6 and changed.versions > 1
    kept = before.items() & files(scratch_dir).items()
    assert len(before) > 30 and len(kept) >= len(before) - 2
