"""Importance resampling against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import importance
from ledgerline.llm.importance import feature_buckets, importance_draw

SCHEMA = "doc_id long, text string, rank string, weight int"


def features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [zlib.crc32(x.encode()) % buckets for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs: list[tuple], target: list[str | None], buckets: int) -> dict[int, tuple]:
    hashed = {i: features(text, buckets) for i, text, *_ in docs}
    s = Counter(b for i, *_ in docs for b in hashed[i][1])
    t = Counter(b for text in target for b in features(text, buckets)[1])
    gain = [math.floor(1000 * math.log((t[i] + 1) * (s.total() + buckets) / ((s[i] + 1) * (t.total() + buckets)))) for i in range(buckets)]
    rows = {}
    for i, (_, found) in hashed.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    order = sorted((i for i in rows if hashed[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n for n, i in enumerate(order[:25 * len(order) // 100], start=1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = np.random.default_rng(2)
    words = ["Ärger", "the", "THE", "O'Neil", "x1", "日本", "a\x00b", "end.", "--", "new\nline", "É"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 200))) for _ in range(80)]
    return [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", " .,; ", "the " * 5000, "one", "one", "w" * 9000])]


def test_long_texts_are_cut_between_words(docs, monkeypatch):
    whole = [feature_buckets(t or "", 2, 500)[1].tolist() for _, t, *_ in docs]
    monkeypatch.setattr(importance, "PART", 50)
    assert [feature_buckets(t or "", 2, 500)[1].tolist() for _, t, *_ in docs] == whole


def test_draw_matches_plain_version(spark, docs):
    target = ["Ärger with the new line", None, "x1 x1 x1"]
    rows = importance_draw(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), buckets=500)
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows.collect()}
    assert found == expected(docs, target, 500)


def test_repeated_rows_and_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_draw(none, none).count() == 0
    twice = importance_draw(spark.createDataFrame(docs * 2, SCHEMA), none).collect()
    assert len(twice) == 2 * len(docs)
    ranks = sorted(r["rank"] for r in twice if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) > 20
