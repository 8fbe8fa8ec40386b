"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm import hard_negatives


def all_pairs(rows, is_anchor) -> set:
    usable = {}
    for i, v, label in sorted((r[:3] for r in rows if None not in r[:3]), key=lambda r: (r[0], r[2])):
        if all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, (label, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]))
    out = set()
    for i, (label, v) in usable.items():
        if is_anchor(i):
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in usable.items() if j != i)
            for score, j, _ in [x for x in ranked if x[2] == label][:5]:
                fits = [x for x in ranked if x[2] != label and -80 * score <= -100 * x[0] <= -100 * score][:5]
                out |= {(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fits, 1)}
    return out


def test_equal_to_all_pairs(spark):
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(12, 8))
    vectors = centres[dice.integers(0, 12, 900)] + dice.normal(size=(900, 8)) * 0.3
    rows = [(k, (v / np.linalg.norm(v)).tolist(), int(dice.integers(0, 4)), "x") for k, v in enumerate(vectors)]
    # Made-up odd rows: ties, a repeated row and id, nulls, components that aren't finite, other lengths.
    rows += [(1000 + k, rows[10][1], k % 2, "x") for k in range(12)] + [rows[3], (10, rows[11][1], 9, "x")]
    rows += [(None, rows[1][1], 1, "x"), (2000, None, 1, "x"), (2001, rows[1][1], None, "x"), (2010, [0.5, None], 1, "x"), (2020, [float("nan")] * 8, 1, "x")]
    rows += [(2030, [float("inf")] * 8, 1, "x"), (2040, [], 1, "x"), (2050, [0.9, 0.1], 1, "x"), (2060, [0.1] * 11, 7, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, tile string").repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    expected = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_neighbours_on_the_curve_are_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=2)))
    keys = hard_negatives.hilbert_keys(cells, 3)
    order = sorted(range(64), key=lambda k: keys[k].tobytes())
    assert len({x.tobytes() for x in keys}) == 64
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_bounds_leave_distant_blocks_out():
    low = hard_negatives._packed(np.array([100, 0]))
    far = hard_negatives._packed(np.array([-100, 0]))
    high, far_high = hard_negatives._packed(np.array([120, 5])), hard_negatives._packed(np.array([-90, 5]))
    zones = [{"block": 1, "least": 0, "most": 3, "low": low, "high": high}, {"block": 2, "least": 0, "most": 3, "low": far, "high": far_high}]
    anchor = {"tile": 7, "dims": 2, "windows": 1, "ids": np.array([7]).tobytes(), "labels": hard_negatives._packed(np.array([1])), "vectors": hard_negatives._packed(np.array([50, 1]))}
    anchor |= {"floors": np.array([4000]).tobytes(), "tops": np.array([6000]).tobytes(), "zones": zones}

    class Batch:
        def to_pylist(self):
            return [dict(anchor)]

    chosen = [r for b in hard_negatives.choose_blocks(True)([Batch()]) for r in b.to_pylist()]
    assert [r["block"] for r in chosen] == [1]
