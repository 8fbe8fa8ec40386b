"""Benchmark decontamination: find benchmark passages in documents with one automaton."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts

WINDOW = 10
#: Benchmark characters that go into one automaton; a larger benchmark takes several scans.
BLOCK_CHARS = 4_000_000

_WORD = texts.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

SPANS = "array<struct<item_id: string, first_word: int, last_word: int, start: int, end: int>>"


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, its start and end, and each text's first word."""
    starts, ends, first = texts.runs(_WORD[data], at)
    return texts.hashes(data, starts, ends, texts.FOLDED), starts, ends, first


Window = tuple[int, ...]


def _places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, from 1, or 0 if it is not there."""
    if not len(among):
        return np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[place] == values, place + 1, 0)


class Words(NamedTuple):
    """The words of all benchmark items, which tell where a text can hold a passage at all."""

    #: The words' hashes, in order.
    known: np.ndarray
    #: Which words follow each other in an item: ``number * len(shortest) + next number``, in order.
    pairs: np.ndarray
    #: By a word's number, the length of the shortest window with this word.
    shortest: np.ndarray

    def stretches(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of words that can hold a window; ``first`` is each text's first word.

        Words of a run follow each other in the items as well, and the run is no shorter
        than the shortest window with one of its words.
        """
        apart = np.ones(len(numbers), bool)
        both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        apart[both + 1] = _places(numbers[both] * len(self.shortest) + numbers[both + 1], self.pairs) == 0
        starts, ends, _ = texts.runs(numbers > 0, first, apart)
        if not len(starts):
            return starts, ends
        enough = np.minimum.reduceat(self.shortest[numbers], starts) <= ends - starts
        return starts[enough], ends[enough]


def item_windows(items: list[tuple[str | None, str]], size: int = WINDOW) -> tuple[Words, dict[Window, list[str | None]]]:
    """The items' words, and each window of ``size`` words (all words of a shorter item) with its items.

    A window holds the words' numbers: their places among the hashes, from 1.
    """
    hashed, _, _, first = word_hashes(*texts.flat(pa.array([text for _, text in items], pa.string())))
    known, number = np.unique(hashed, return_inverse=True)
    number, owner = number + 1, texts.owners(first)
    shortest = np.full(len(known) + 1, np.iinfo(np.int64).max)
    np.minimum.at(shortest, number, np.minimum(np.diff(first)[owner], size))
    pairs = np.unique((number[:-1] * len(shortest) + number[1:])[owner[:-1] == owner[1:]])
    found: dict[Window, list[str | None]] = {}
    for (item, _), a, b in zip(items, first[:-1].tolist(), first[1:].tolist(), strict=True):
        words = tuple(number[a:b].tolist())
        for k in range(max(1, len(words) - size + 1) if words else 0):
            owners = found.setdefault(words[k : k + size], [])
            if item not in owners:
                owners.append(item)
    return Words(known, pairs, shortest), found


@lru_cache(maxsize=1)
def _automaton(windows: tuple[Window, ...]) -> ahocorasick.Automaton:
    """One automaton over word numbers, so that a window takes a node for each word at most."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for k, window in enumerate(windows):
        automaton.add_word(window, k)
    automaton.make_automaton()
    return automaton


def _scanner(documents: DataFrame, items: list[tuple[str | None, str]], size: int):
    words, windows = item_windows(items, size)
    shared = documents.sparkSession.sparkContext.broadcast((words, tuple(windows), list(windows.values())))

    def scan(column: pa.Array) -> pa.Array:
        words, windows, owners = shared.value
        automaton = _automaton(windows) if windows else None
        counts, spans = [], []
        for data, at in texts.slices(column):
            hashed, starts, ends, first = word_hashes(data, at)
            counts.append(np.diff(first))
            numbers = _places(hashed, words.known)
            # The automaton takes time for every word, so it only gets the runs that can hold a window.
            found = [
                (a + last, window)
                for a, b in zip(*(x.tolist() for x in words.stretches(numbers, first)), strict=True)
                for last, window in automaton.iter(tuple(numbers[a:b].tolist()))
            ]
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if found else None
            by_text = defaultdict(list)
            texts_hit = np.searchsorted(first, [last for last, _ in found], "right") - 1
            for (last, window), k in zip(found, texts_hit.tolist(), strict=True):
                begin = last - len(windows[window]) + 1
                where = (begin - first[k], last - first[k], points[starts[begin]] - points[at[k]], points[ends[last]] - points[at[k]])
                by_text[k] += [dict(zip(("item_id", "first_word", "last_word", "start", "end"), (name, *where), strict=True)) for name in owners[window]]
            spans += [by_text.get(k, []) for k in range(len(at) - 1)]
        kind = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int32()) for n in ("first_word", "last_word", "start", "end"))]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(spans, kind)], names=["n_words", "spans"])

    return F.arrow_udf(scan, f"n_words long, spans {SPANS}")


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, column: str = "passages") -> DataFrame:
    """Add ``column`` to the documents: their words' number and all benchmark windows in them.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    lower-cased. Each span names the item, the first and last word, and the characters
    of the original text (end exclusive). Benchmark rows without text are ignored; an
    item without an id is found too, under a null id. A null text has no words.
    """
    usable = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for k in range(blocks):
        items = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        found.append(_scanner(documents, [tuple(x) for x in items], size)("text"))
    if blocks == 1:
        return documents.withColumn(column, found[0])
    parts = [f"{column}_{k}" for k in range(blocks)]
    scanned = documents.select("*", *(x.alias(p) for x, p in zip(found, parts, strict=True)))
    whole = F.struct(F.col(parts[0])["n_words"].alias("n_words"), F.concat(*(F.col(p)["spans"] for p in parts)).alias("spans"))
    return scanned.withColumn(column, whole).drop(*parts)


def hit_words(spans: Column) -> Column:
    """The number of words inside any span."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["first_word"], x["last_word"])))
    return F.aggregate(
        ordered, start,
        lambda seen, x: F.struct(
            F.greatest(seen["last"], x["last_word"]).alias("last"),
            (seen["n"] + F.greatest(x["last_word"] - F.greatest(x["first_word"] - 1, seen["last"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document's words inside benchmark passages, and the items they belong to."""
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    spans = F.col("passages")["spans"]
    items = F.array_sort(F.array_compact(F.array_distinct(spans["item_id"])))
    return found.select(
        "doc_id", F.col("passages")["n_words"].alias("n_words"), hit_words(spans).alias("n_hit"), items.alias("items")
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
