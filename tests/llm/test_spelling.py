"""Spelling variants against a brute-force comparison of all words.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import SuffixIndex, corpus_words, spelling_variants

SCHEMA = "doc_id long, text string, root string"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    found = {}
    for w, n in words.items():
        others = [v for v in words if near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        found[w] = (best if best and words[best] >= 5 * n else None, len(others))
    rows = {}
    for w, n in words.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        form, others = found[w]
        rows[w] = (form, root, n, others, words.get(form))
    return rows


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Few letters, so that many words are near, and a third of all words share their ends."""
    rng = random.Random(3)
    words = ["tio" + "".join(rng.choices("abÉ×", k=rng.randint(1, 3))) + "ion" if i % 3 == 0 else
             "".join(rng.choices("ab", k=rng.randint(5, 8))) for i in range(250)]
    rows: list[str | None] = [" ".join(rng.choices(words, [1 / (1 + i) for i in range(250)], k=400)) for _ in range(40)]
    return [*rows, None, "", "short ab", "X" * 5000, *["x" * 5000] * 5, "stop.Tioab-ion", *["aaaaaa aaaaaaa"] * 6, "aaaaaa " * 40]


@pytest.mark.parametrize("block", [25_000, 30])
def test_variants_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(i, t, "a column named like a result") for i, t in enumerate(texts)], SCHEMA)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(corpus_words(docs)).collect()}
    assert rows == expected(counts)
    assert sum(r[0] is not None for r in rows.values()) > 20


def test_no_words_give_no_rows(spark):
    assert spelling_variants(corpus_words(spark.createDataFrame([], SCHEMA))).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,)] * 9, "word string")).count() == 0


def test_index_finds_errors_before_the_exact_part():
    words = sorted(["abcdef", "abxdef", "bcdef", "aabcdef", "abcdeg", "zabcdef"])
    _, found = SuffixIndex(words).near(["abcdef"], np.array([3]))
    assert [words[i] for i in found] == ["aabcdef", "abxdef", "bcdef", "zabcdef"]
