"""Periodic runs against a search of all periods, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from quoteflow.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words with those each period on."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = None
        for k in range(n - period + 1):
            if k < n - period and words[k] == words[k + period]:
                start = k if start is None else start
            elif start is not None:
                length = k - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words: list[str], runs) -> str:
    gone = {k for s, length, p in runs for k in range(s + p, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def made_up():
    """Few distinct words give many runs; loops of every length; odd rows."""
    dice = random.Random(3)
    rows = [(k, " ".join(dice.choice("ab" if k % 2 else "abc") for _ in range(dice.randrange(4, 90)))) for k in range(60)]
    for k in range(60, 100):
        loop = [f"w{dice.randrange(40)}" for _ in range(dice.randrange(1, 60))]
        head = [f"h{j}" for j in range(dice.randrange(30))]
        rows.append((k, " \n".join(head + (loop * 9)[: dice.randrange(12, 9 * len(loop) + 12)] + head)))
    return rows + [(100, None), (101, ""), (102, " \t\n"), (103, "x " * 700), (104, "word"), (None, "é " * 20), (5, "same id " * 9), (103, "x " * 700)]


@pytest.mark.parametrize("tile", [1 << 16, 64])
def test_runs_equal_a_search_of_all_periods(spark, made_up, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in made_up], "doc_id long, text string, runs string, h string").repartition(4)
    if tile < 1 << 16:  # workers import the module anew, so the tiles are cut here
        tiles = [(n, list(periodic_runs.spans(n))) for n in (11, 12, 64, 65, 700)]
        for n, spans in tiles:
            covered = {k for first, end, _, _ in spans for k in range(first, end)}
            assert covered == (set(range(n)) if n >= 12 else set())
        column = docs.toArrow()["text"].combine_chunks()
        cut = periodic_runs.tiles(column)
        solved = periodic_runs.solve(cut.flatten())
        offsets = cut.offsets.to_pylist()
        for row, text in enumerate(column.to_pylist()):
            pieces = sorted((x["period"], x["start"], x["stop"]) for t in solved[offsets[row] : offsets[row + 1]] for x in t.as_py())
            whole = []
            for period, start, stop in pieces:
                if whole and whole[-1][0] == period and start <= whole[-1][2]:
                    whole[-1][2] = max(whole[-1][2], stop)
                else:
                    whole.append([period, start, stop])
            smallest = {}
            for period, start, stop in whole:
                smallest.setdefault((start, stop + period - start), period)
            assert sorted((s, n, p) for (s, n), p in smallest.items()) == all_runs((text or "").split())
        return
    got = periodic_runs.collapse_runs(docs).collect()
    found = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs], r.h) for r in got), key=str)
    expected = []
    for i, text in made_up:
        runs = all_runs((text or "").split())
        expected.append((i, None if text is None else collapsed(text.split(), runs), runs, "y"))
    assert found == sorted(expected, key=str)


def test_digests_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 10 + "c"), (2, None)], "doc_id long, text string")
    one, two = sorted(periodic_runs.run_digests(docs).collect())
    assert tuple(one)[1:6] == (1, 0, 20, 2, 10000)
    assert tuple(two)[1:6] == (0, None, None, None, None) and two.runs_sha256 == two.collapsed_sha256
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
