"""Periodic runs: stretches of words that repeat the same few words over and over.

A text is cut into overlapping tiles for each octave of periods (1, 2-3, 4-7, ...), which are
solved on their own. In a tile, boundaries stand so close that every run holds one, and
the boundary's Z-values (how far the words after and before it equal those one period on)
give the run. Runs that reach beyond a tile are stitched from their pieces, by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.session import broadcast_within, new_work_dir

#: A run has so many words at least, and twice its period.
LEAST_WORDS = 12
#: Words of a tile; a text with no more is one tile for all its octaves.
TILE_WORDS = 1 << 16
#: Words of the tiles that are solved together.
BATCH_WORDS = 1 << 18

TILE = "struct<first: long, low: int, high: int, words: binary>"
PIECE = "struct<period: long, start: long, stop: long>"
RUN = "struct<start: long, length: long, period: long>"


def spans(n: int) -> Iterator[tuple[int, int, int, int]]:
    """The tiles of ``n`` words: first word, end, and the octaves ``low`` to ``high`` (not included).

    Neighbours overlap by four periods: two for the words compared, two so that a piece of a
    run cut off at one tile's end is found in one of the two.
    """
    if n < LEAST_WORDS:
        return
    top = (n // 2).bit_length()
    shared = top if n <= TILE_WORDS else TILE_WORDS.bit_length() - 4
    for core, low, high in [(TILE_WORDS, 0, shared)] + [(8 << k, k, k + 1) for k in range(shared, top)]:
        for first in range(0, n, core):
            end = min(n, first + core + (2 << high))
            yield first, end, low, high
            if end == n:
                break


def tiles(column: pa.Array) -> pa.Array:
    """The tiles of each text, with an 8-byte hash of every word."""
    count, rows = [], []
    for data, at in texts.slices(column):
        starts, ends, first = texts.runs(~texts.BLANK[data], at)
        hashed = texts.hashes(data, starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            found = [(k, low, high, hashed[a + k : a + end].tobytes()) for k, end, low, high in spans(b - a)]
            count.append(len(found))
            rows += found
    names = ["first", "low", "high", "words"]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    fields = pa.StructArray.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], names=names)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), fields)


def needed(period: int) -> int:
    """How many words of a run equal the word one period on, at least."""
    return max(period, LEAST_WORDS - period)


class Sums:
    """Hashes of any stretch of words, from prefix sums."""

    def __init__(self, words: np.ndarray):
        factor = int(texts.EXACT[0]) | 1
        steps = np.ones((2, len(words) + 1), np.uint64)
        steps[0, 1:], steps[1, 1:] = factor, pow(factor, -1, 1 << 64)
        self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[:-1], dtype=np.uint64)])

    def windows(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each place on."""
        return (self.sums[n:] - self.sums[:-n]) * self.down[: len(self.sums) - n]

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` on equal those from ``b`` on."""
        return (self.sums[a + n] - self.sums[a]) * self.down[a] == (self.sums[b + n] - self.sums[b]) * self.down[b]

    def reach(self, at: np.ndarray, period: np.ndarray, back: bool) -> np.ndarray:
        """The Z-values of the boundaries ``at``: how many words from there on (or ``back``) equal those one period on."""
        low = np.zeros(len(at), np.int64)
        high = at.copy() if back else len(self.sums) - 1 - at - period
        while (low < high).any():
            middle = (low + high + 1) // 2
            first = at - middle if back else at
            same = self.same(first, first + period, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def repetitions(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Rows ``period, start, stop``: maximal stretches whose words equal those one period on.

    Of periods that repeat the same words (2 and 4, say) only the smallest stays.
    """
    found, sums = [np.zeros((0, 3), np.int64)], Sums(words)
    for octave in range(low, high):
        least = 1 << octave
        need = min(map(needed, range(least, 2 * least))) if least < LEAST_WORDS else least
        step = (need + 1) // 2
        length = need - step + 1
        if least + length > len(words):
            break
        hashed = sums.windows(length)
        heads = hashed[: len(hashed) - least : step]
        ahead = sliding_window_view(np.concatenate([hashed, np.zeros(least, np.uint64)]), least)[least::step][: len(heads)]
        equal = ahead == heads[:, None]
        equal[1:] &= ~equal[:-1].copy()  # boundaries that follow each other lie in one stretch
        row, offset = np.nonzero(equal)
        at, period = row * step, least + offset
        valid = at + period + length <= len(words)
        at, period = at[valid], period[valid]
        start, stop = at - sums.reach(at, period, True), at + sums.reach(at, period, False)
        kept = stop - start >= np.maximum(period, LEAST_WORDS - period)
        found.append(np.stack([period, start, stop], 1)[kept])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 0], rows[:, 2] + rows[:, 0], rows[:, 1]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, 1] != rows[:-1, 1]) | (rows[1:, [0, 2]].sum(1) != rows[:-1, [0, 2]].sum(1))
    return rows[new]


def solve(column: pa.Array) -> pa.Array:
    """The repetitions within each tile, in words of its text.

    Tiles of the same octaves stand behind each other with a word of its own after each, so
    that NumPy works on many at once and no repetition leaves its tile.
    """
    fields = [x.to_numpy(zero_copy_only=False) for x in column.flatten()[:3]]
    words = [np.frombuffer(x, np.uint64) for x in column.field("words").to_pylist()]
    size = np.array([len(x) + 1 for x in words], np.int64)
    order = np.lexsort((size, fields[2], fields[1]))
    parts, k = [np.zeros((0, 4), np.int64)], 0
    while k < len(order):
        last, total = k, 0
        while last < len(order) and (last == k or total + size[order[last]] <= BATCH_WORDS) and fields[1][order[last]] == fields[1][order[k]]:
            total += size[order[last]]
            last += 1
        mine = order[k:last]
        ends = np.cumsum(size[mine])
        flat = np.zeros(ends[-1], np.uint64)
        flat[ends - 1] = texts.mix(np.arange(1, len(mine) + 1, dtype=np.uint64) << np.uint64(32))
        for row, end in zip(mine.tolist(), ends.tolist(), strict=True):
            flat[end - size[row] : end - 1] = words[row]
        rows = repetitions(flat, int(fields[1][mine[0]]), int(fields[2][mine].max()))
        tile = np.searchsorted(ends, rows[:, 1], "right")
        shift = (fields[0][mine] - (ends - size[mine]))[tile]
        parts.append(np.stack([mine[tile], rows[:, 0], rows[:, 1] + shift, rows[:, 2] + shift], 1))
        k = last
    rows = np.concatenate(parts)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    pieces = pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in (1, 2, 3)], names=["period", "start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(len(column) + 1)), pa.int32()), pieces)


def collapse(column: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text's words joined by one blank, without those after the first period of a run."""
    out = []
    for text, found in zip(column, runs, strict=True):
        if not text.is_valid:
            out.append(None)
            continue
        words = text.as_py().encode().split()
        if found.is_valid:
            kept = np.ones(len(words), bool)
            for run in found.as_py():
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, h, runs`` of the documents that have runs (``h``: a hash of the text), by start and period.

    A run is a stretch of words with one smallest period that no neighbouring word extends,
    of twice the period and ``LEAST_WORDS`` words at least.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("h"), F.explode(F.arrow_udf(tiles, f"array<{TILE}>")("text")).alias("tile"))
    pieces = keyed.select("doc_id", "h", F.explode(F.arrow_udf(solve, f"array<{PIECE}>")("tile")).alias("x")).select("doc_id", "h", "x.*")
    along = Window.partitionBy("doc_id", "h", "period").orderBy("start", "stop")
    apart = F.coalesce(F.col("start") > F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stitched = (
        pieces.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
        .groupBy("doc_id", "h", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("end"))
    )
    smallest = stitched.groupBy("doc_id", "h", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", run.alias("run"))))
    return smallest.groupBy("doc_id", "h").agg(by_start["run"].alias("runs"))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """All documents with their ``runs`` (``start, length, period`` in words), and each run cut to its first period in ``text``.

    Every text comes out as words joined by one blank. A null text stays null and has no
    runs. Every input row stays; rows that share an id have the runs of their own text. An
    input column named ``runs`` is replaced.
    """
    spark = documents.sparkSession
    kept = new_work_dir(spark, "periodic-runs")
    find_runs(documents).write.parquet(kept)
    found = spark.read.schema(f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, h long, runs array<{RUN}>").parquet(kept)
    n_runs = found.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("own"))
    joined = rows.join(broadcast_within(found, n_runs), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("h")), "left")
    text = F.arrow_udf(collapse, "string")(F.col("row").getField("text"), F.col("runs"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns if c != "runs"]
    return joined.select(*columns, F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -longest["order"]
    return collapse_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), length.alias("length"), longest["period"].alias("period"),
        F.floor(length * 1000 / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
