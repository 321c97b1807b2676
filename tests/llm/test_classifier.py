"""Quality scores: held-out accuracy, odd rows, and the pairwise terms.  All texts are made up."""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm.classifier import featured, held_out_scores, quality_scores, train_classifier

SCHEMA = "doc_id long, text string, n_chars long, score string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose, and three kinds of junk in turn: capitals, symbols, and one word over and over."""
    rng, rows = np.random.default_rng(4), []
    for i in range(450):
        words = ["".join(rng.choice(["ta", "ri", "mon", "ke", "lu"], rng.integers(1, 5))) for _ in range(rng.integers(30, 200))]
        junk = [" ".join(words).upper(), " ".join(f"{w}&&&" for w in words), " ".join(words[:1] * len(words))]
        text = junk[i // 3 % 3] if i % 3 == 0 else " ".join(words) + "."
        rows.append((i, text, len(text), "x"))
    return rows


def test_scores_of_held_out_documents(spark, rows):
    odd = [(1000, None, None, None), (1001, "", 0, ""), (1002, "word " * 50_000, 250_000, "x"), rows[0]]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, *_ in rows] + [(5000, 1), (1, None)], "doc_id long, quality int")
    found = held_out_scores(spark.createDataFrame(rows + odd, SCHEMA), labels).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    held_out = [r.predicted == (r.doc_id % 3 > 0) for r in found if r.held_out and r.doc_id < 1000]
    assert len(held_out) > 50 and sum(held_out) >= 0.95 * len(held_out)


def test_score_is_the_sum_over_all_pairs(spark, rows):
    """The library scores in linear time; here every pair of features is added up."""
    docs = spark.createDataFrame(rows[:60], SCHEMA)
    model = train_classifier(docs.selectExpr("text", "doc_id % 3 > 0 AS good"), "good")
    scores = {r.doc_id: r.score for r in quality_scores(docs.select("doc_id", "text"), model).collect()}
    machine = model.stages[-1]
    linear, factors = machine.linear.toArray(), machine.factors.toArray()
    for r in model.transform(featured(docs.select("doc_id", "text")).limit(5)).collect():
        x = dict(zip(r["_features"].indices.tolist(), r["_features"].values.tolist()))
        total = machine.intercept + sum(linear[i] * v for i, v in x.items())
        total += sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(x, 2))
        assert scores[r.doc_id] == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-6)


def test_no_documents_or_no_labels(spark, rows):
    docs, none = spark.createDataFrame(rows[:3], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in held_out_scores(docs, none).collect()} == {0.5}
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert held_out_scores(spark.createDataFrame([], SCHEMA), labels).count() == 0
