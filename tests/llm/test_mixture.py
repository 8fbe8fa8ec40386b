"""Source targets, and how much of each document they take, on small made-up tables."""

from __future__ import annotations

import re

import pytest

from quoteflow.llm import mixture

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes: dict, weights: dict, most: float) -> dict:
    """Water-filling by hand: give every open source its share, clamp those above their cap, and start over."""
    total, clamped = sum(sizes.values()), {}
    while True:
        left, weight = total - sum(clamped.values()), sum(weights[s] for s in sizes if s not in clamped)
        shares = {s: left * weights[s] / weight for s in sizes if s not in clamped}
        over = {s: most * sizes[s] for s in shares if shares[s] > most * sizes[s]}
        if not over:
            return clamped | shares
        clamped |= over


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one large source, small ones that reach their cap, a null source, texts without words."""
    rows = [(k, "big", f"w{k} " * (k % 50 + 1), "x") for k in range(3000)]
    rows += [(5000 + k, s, "one two three four " * n, "x") for s, n in (("a", 4), ("b", 30), ("é", 1), (None, 9)) for k in range(20 + n)]
    rows += [(9000, "a", None, "x"), (9001, "a", " \n ", "x"), (9002, "none", "", "x"), (None, "b", "no id", "x"), (5000, "a", "same id", "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(5)


def test_sources_come_near_their_targets(docs):
    weights = mixture.repeated_weights(docs, [5, 2, 1])
    given = {r.source: r.weight for r in weights.collect()}
    assert given == {"a": 5, "b": 2, "big": 1, "none": 5, "é": 2, None: 1}
    rows = mixture.mix(docs, weights).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    expected = targets(sizes, given, 3)
    assert expected["a"] == 3 * sizes["a"] and expected["big"] < 3 * sizes["big"]
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 10 for s in sizes)
    again = mixture.mix(docs.repartition(3), weights).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.taken) for r in again) == sorted((r.doc_id or 0, r.text or "", r.taken) for r in rows)


def test_texts_of_the_mix(docs):
    mixed = mixture.mix(docs, mixture.repeated_weights(docs, [5, 2, 1]))
    words = sum(len(WORD.findall(r.text)) for r in mixture.mixed_texts(mixed).select("text").collect())
    assert words == sum(r.taken for r in mixed.select("taken").collect())


def test_no_documents_and_no_weights(spark, docs):
    none = docs.limit(0)
    assert mixture.mix(none, mixture.repeated_weights(none, [1])).collect() == []
    nothing = spark.createDataFrame([("big", None), ("a", -1.0)], "source string, weight double")
    assert {(r.target, r.taken) for r in mixture.mix(docs, nothing).collect()} == {(0.0, 0)}
