"""Benchmark passages against a search for every window, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from quoteflow.llm import decontamination, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hits_equal_a_search_for_every_window(spark):
    """Few distinct words, so that windows overlap and items share them; odd rows among both tables."""
    dice = random.Random(2)
    made = lambda n: "".join(dice.choice(["Ab", "b", "é", "12", "日本"]) + dice.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(f"i{k}", made(dice.choice([3, 9, 10, 11, 14]))) for k in range(30)] + [("none", None), ("empty", " - "), (None, made(10)), ("i1", made(12))]
    docs = [(k, made(dice.randrange(60)) + dice.choice(items[:30])[1] * (k % 2) + made(5)) for k in range(80)] + [(80, None), (81, ""), (3, items[0][1])]
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id string, text string"))
    expected = []
    for i, text in docs:
        own, hit, named = words(text), set(), set()
        for item, passage in items:
            asked = words(passage)
            for k in range(max(1, len(asked) - 9) if asked else 0):
                window = asked[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named |= {item} - {None}
        expected.append((i, len(own), len(hit), len(named), bool(hit)))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found.collect()) == sorted(expected)
    assert sum(x[2] > 0 for x in expected) > 30


def test_short_items_are_found_beside_long_ones(spark):
    """Made-up texts: items of one and two words, at the edges of texts and next to each other."""
    items = [("one", "solo"), ("two", "left right"), ("ten", "a b c d e f g h i j"), ("again", "SOLO")]
    docs = [(1, "solo"), (2, "right left"), (3, "left right solo"), (4, "x left"), (5, "right x"), (6, "a b c d e f g h i solo j"), (7, "a b c d e f g h i"), (8, "j a b c d e f g h i j a")]
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_hit, r.n_items) for r in found.collect()} == {1: (1, 2), 2: (0, 0), 3: (3, 3), 4: (0, 0), 5: (0, 0), 6: (1, 2), 7: (0, 0), 8: (10, 1)}


def test_only_runs_that_can_hold_a_passage_are_searched():
    """Made-up texts of an item's words: in another order, too few of them, across two texts, and a whole passage."""
    words, _ = decontamination.item_windows([("i", "a b c d e f g h i j k"), ("short", "y z")])
    column = pa.array(["k j i h g f e d c b a", "a b c d e", "f g h i j k", None, "x a b c d e f g h i j x", "y", "z y z"])
    hashed, _, _, first = decontamination.word_hashes(*texts.flat(column))
    numbers = np.where(np.isin(hashed, words.known), np.searchsorted(words.known, hashed) + 1, 0)
    starts, ends = words.stretches(numbers, first)
    assert [*zip(starts - first[[4, 6]], ends - first[[4, 6]], strict=True)] == [(1, 11), (1, 3)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r)[:4] for r in decontamination.contamination(docs, items).collect()] == [(1, 2, 0, 0)]
    assert decontamination.contamination(docs.limit(0), items).collect() == []
