"""Distributed operators against brute-force versions on small built inputs.

Inputs include a hot key holding a third of the rows, ties, NULLs and exact
repeats; the operators use few rows per range so that the hot key is spread
over several ranges.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import checks as ck
from ledgerline.operators.ranking import (exact_group_quantiles, global_ntile, global_percent_rank,
                                          global_row_number, top_k_per_group)
from ledgerline.operators.sequences import previous_in_sequence, session_numbers
from ledgerline.operators.tables import check_equality, date_spine, union_relations
from ledgerline.operators.versions import latest_versions, merge_latest
from ledgerline.functions.scalar import month_diff, surrogate_key
from ledgerline.plans.baskets import _block_cooccurrence, connected_components, copurchase_product_groups, pair_counts
from ledgerline.plans.sketches import approx_distinct_exact_small


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        key = 1 if i % 3 == 0 else rng.randint(2, 40)  # key 1 holds a third of the rows
        rows.append((i, key, rng.choice([None, *range(8)]), dt.datetime(2020, 1, 1)
                     + dt.timedelta(days=rng.randint(0, 400))))
    df = spark.createDataFrame(rows, "id long, k long, v int, ts timestamp_ntz")
    return df.repartition(5, "v")  # a shuffled input


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_global_row_number_matches_window(skewed):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = global_row_number(skewed, order, "pos", num_ranges=7,
                            running_sums={"run": "v"}, totals={"all": "v"})
    w = Window.orderBy(*order)
    want = skewed.withColumn("pos", F.row_number().over(w)).withColumn(
        "run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert collect(got, "id", "pos", "run") == collect(want, "id", "pos", "run")
    assert {r["all"] for r in got.collect()} == {skewed.agg(F.sum("v")).first()[0]}


def test_global_ntile_matches_window(skewed):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = global_ntile(skewed, order, 5, "tile", num_ranges=6)
    want = skewed.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    assert collect(got, "id", "tile") == collect(want, "id", "tile")


@pytest.mark.parametrize("n", [1, 2, 7, 13])
def test_ntile_sizes_on_small_inputs(spark, n):
    df = spark.range(n).withColumnRenamed("id", "x")
    got = global_ntile(df, [F.col("x")], 5, "t", num_ranges=3)
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy("x")))
    assert collect(got, "x", "t") == collect(want, "x", "t")


def test_global_percent_rank_matches_window(skewed):
    got = global_percent_rank(skewed, "v", "id", "pr", num_ranges=4)
    want = skewed.withColumn("pr", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    assert collect(got, "id", "pr") == collect(want, "id", "pr")


def test_exact_group_quantiles_match_numpy(skewed):
    got = {r["k"]: (r["q1"], r["q3"]) for r in exact_group_quantiles(
        skewed, ["k"], "v", "id", {"q1": 0.25, "q3": 0.75}, num_ranges=5).collect()}
    pdf = skewed.toPandas().dropna(subset=["v"])
    for k, g in pdf.groupby("k"):
        q1, q3 = np.percentile(g["v"].to_numpy(dtype=float), [25, 75])
        assert got[k] == pytest.approx((q1, q3))


def test_top_k_per_group_matches_window(skewed):
    order = [F.col("ts").desc(), F.col("id").asc()]
    got = top_k_per_group(skewed, ["k"], order, 3)
    w = Window.partitionBy("k").orderBy(*order)
    want = skewed.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert collect(got, "k", "rank", "id") == collect(want, "k", "rank", "id")


def test_previous_in_sequence_matches_lag(skewed):
    got = previous_in_sequence(skewed, "k", "ts", "ts", "prev", tie_cols=("id",), num_ranges=9)
    want = skewed.withColumn("prev", F.lag("ts").over(Window.partitionBy("k").orderBy("ts", "id")))
    assert collect(got, "id", "prev") == collect(want, "id", "prev")


def test_session_numbers_match_running_count(skewed):
    gap = 20 * 86400
    got = session_numbers(skewed, "k", "ts", gap, "s", tie_cols=("id",), num_ranges=9)
    w = Window.partitionBy("k").orderBy("ts", "id")
    prev = F.lag("ts").over(w)
    start = (prev.isNull() | (F.col("ts") > prev + F.expr("INTERVAL 20 DAYS"))).cast("int")
    want = skewed.withColumn("_st", start).withColumn(
        "s", F.sum("_st").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert collect(got, "id", "s") == collect(want, "id", "s")


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for order in range(300):
        size = 40 if order == 0 else rng.randint(1, 6)  # one very large basket
        for p in rng.sample(range(1, 60), size):
            lines.append((order, p))
    lines += lines[:10]  # exact repeats count once
    df = spark.createDataFrame(lines, "sales_order_id long, product_id long")
    got = {(r["product_a"], r["product_b"]): r["pair_orders"]
           for r in pair_counts(df, lines_per_block=200).collect()}
    baskets = {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
    want = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_pairs_of_a_large_catalogue_take_memory_only_where_products_meet():
    """Invented baskets of two or three among 60,000 products; a table of all their pairs would need 14 GB."""
    first = np.arange(0, 60_000, 3)
    lines = pd.DataFrame({"sales_order_id": np.concatenate([first, first, first[::2]]),
                          "product_id": np.concatenate([first + 2, first, first[::2] + 1])})
    counts = _block_cooccurrence(lines)
    expected = {(p, p + 2) for p in first} | {(p, p + 1) for p in first[::2]} | {(p + 1, p + 2) for p in first[::2]}
    assert set(zip(counts["product_a"], counts["product_b"])) == expected
    assert len(counts) == len(expected) and set(counts["n"]) == {1}


def test_product_groups_compute_their_lines_once(spark):
    """Invented orders whose products pass through a function that counts its calls."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        calls.add(1)
        return n

    lines = spark.range(60).select((F.col("id") / 2).cast("long").alias("sales_order_id"), counted(F.col("id") % 2).alias("product_id"))
    assert [tuple(r) for r in copurchase_product_groups(lines, 20).orderBy("product_id").collect()] == [(0, 0, 2, 1), (1, 0, 2, 1)]
    assert calls.value <= 2 * 60  # once for the filter on NULL, once for the value


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (11, 12), (12, 10), (20, 21), (5, 3)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_distinct_counts_exact_when_small(spark):
    rows = [("small", i % 37) for i in range(500)] + [("big", i) for i in range(5000)]
    rows += [("small", None)]
    df = spark.createDataFrame(rows, "g string, x long")
    got = {r["g"]: r["n"] for r in approx_distinct_exact_small(df, ["g"], "x", "n").collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 5000) <= 500


def test_latest_versions_and_merge_laws(spark):
    rows = [(1, dt.datetime(2020, 1, 1), "a"), (1, dt.datetime(2020, 2, 1), "b"),
            (1, dt.datetime(2020, 2, 1), "b"), (2, dt.datetime(2020, 1, 5), "c"),
            (None, dt.datetime(2020, 1, 1), "z")]
    df = spark.createDataFrame(rows, "k long, m timestamp_ntz, v string")
    full = collect(latest_versions(df, "k", "m", ["v"], count_col="n"), "k", "v", "n")
    assert full == [(1, "b", 2), (2, "c", 1)]
    empty = spark.createDataFrame([], "k long, m timestamp_ntz, v string")
    first, second = df.where("v != 'b'"), df.where("v = 'b'")
    state = merge_latest(merge_latest(empty, second, "k", "m"), first, "k", "m")
    again = merge_latest(state, first, "k", "m")
    assert collect(state, "k", "v") == collect(again, "k", "v") == [(1, "b"), (2, "c")]


def test_planted_faults_are_found(spark):
    df = spark.createDataFrame([
        (1, "a", 5.0, 50.0), (1, "", 0.0, -0.01), (None, None, -1.0, 100.01),
        (3, "x", None, None), (4, "y", 0.0001, 0.0), (5, "z", 2.0, 100.0), (None, "w", 1.0, 1.0)],
        "k long, s string, amount double, pct double")
    report = {(r["check_name"], r["column_name"]): (r["failures"], r["failed_rows"])
              for r in ck.not_null_summary(df, ["k", "s"]).collect()}
    assert report[("not_null", "k")] == (2, 2) and report[("not_null", "s")] == (1, 1)
    unique = ck.summarize(ck.unique_violations(df, "k"), "unique", "k").first()
    assert (unique["failures"], unique["failed_rows"]) == (1, 2)
    positive = ck.summarize(ck.positive_violations(df, "amount"), "positive", "amount").first()
    assert (positive["failures"], positive["failed_rows"]) == (3, 3)
    pct = ck.summarize(ck.percentage_violations(df, "pct"), "percentage", "pct").first()
    assert (pct["failures"], pct["failed_rows"]) == (3, 3)
    parent = spark.createDataFrame([(1,), (3,), (9,)], "k long")
    rel = ck.summarize(ck.relationship_violations(df, "k", parent, "k"), "relationships", "k").first()
    assert (rel["failures"], rel["failed_rows"]) == (2, 2)


def test_date_checks_compare_with_midnight(spark):
    as_of = dt.datetime(2023, 7, 15, 9, 0)
    df = spark.createDataFrame([
        (dt.datetime(2023, 7, 15, 0, 0),), (dt.datetime(2023, 7, 15, 9, 0),),
        (dt.datetime(2023, 7, 16),), (None,)], "t timestamp_ntz")
    future = {r["t"] for r in ck.future_date_violations(df, "t", as_of).collect()}
    assert future == {dt.datetime(2023, 7, 15, 9, 0), dt.datetime(2023, 7, 16)}
    rng = ck.date_range_violations(df, "t", dt.date(2023, 7, 15), dt.date(2023, 7, 15))
    assert {r["t"] for r in rng.collect()} == future


def test_table_utilities(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, 7)], "id long, extra int")
    u = union_relations({"a": a, "b": b})
    assert collect(u, "source_relation", "id", "name", "extra") == [
        ("a", 1, "x", None), ("b", 2, None, 7)]
    bounds = spark.createDataFrame([(dt.date(2020, 2, 27), dt.date(2020, 3, 1))], "lo date, hi date")
    assert date_spine(bounds, "lo", "hi", "d").count() == 4
    diff = check_equality(spark.createDataFrame([(1,), (2,), (None,)], "k long"),
                          spark.createDataFrame([(2,), (3,), (None,)], "k long"), ["k"])
    assert collect(diff, "k", "side") == [(1, "only_in_a"), (3, "only_in_b")]


def test_scalar_helpers(spark):
    row = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1), None, "")],
                                "a date, b date, n string, e string").select(
        month_diff("a", "b").alias("m"), surrogate_key("n").alias("kn"),
        surrogate_key("e").alias("ke")).first()
    assert row["m"] == 1 and row["kn"] != row["ke"]


def test_long_chain_is_one_component(spark):
    from ledgerline.operators.components import connected_components as components
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    assert {r["component"] for r in components(chain).collect()} == {0}
