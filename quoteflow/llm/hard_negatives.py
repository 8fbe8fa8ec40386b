"""Hard negatives: for each anchor and positive, the best rows of another label that score almost as high.

All vectors lie in Parquet blocks along a Hilbert curve, so that a block holds close ones.
Each block carries a zone map: the least and greatest value of every dimension. Interval
arithmetic on it bounds the scores that an anchor can reach in the block, and only blocks
whose bounds meet one of the anchor's windows of scores are compared with it. Anchors
travel in tiles, and zone maps in pages, so no step holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import materialize, new_work_dir

#: A component counts as ``floor(SCALE * x)``, so that scores are exact integers.
SCALE = 256
#: Larger components count as this, which keeps scores within the integers that a double holds.
LARGEST = 1 << 23
BLOCK_ROWS = 8192
#: Blocks of one partition, and partitions whose zone maps form one page.
BLOCKS, PAGE = 8, 512
#: Anchors of one tile.
TILE = 1024
#: Anchors compared with a block at once.
STEP = 128

BLOCK = "block long, page long, n int, dims int, least int, most int, low binary, high binary, ids binary, labels binary, anchors binary, vectors binary"
ANCHORS = "tile long, dims int, windows int, ids binary, labels binary, vectors binary, floors binary, tops binary"
FOUND = "tile long, at int, window int, id long, score long"
NO_FLOOR, NO_TOP = -(1 << 62), 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (values below ``2 ** bits``) on a Hilbert curve, as big-endian bytes."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(len(x)):
            inverted = (x[k] >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(inverted, below, swapped)
            x[k] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = [(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors as one array; shorter ones end in zeros."""
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(column), dims))
    row = np.repeat(np.arange(len(column)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<i4").tobytes()


def _ints(data: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").reshape(shape)


def _longs(data: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(shape)


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the curve's order (``part, dims, vec_id, label, anchor, vector``) as blocks with zone maps."""

    def block(table: pa.Table, number: int) -> dict:
        part, dims = table["part"][0].as_py(), table["dims"][0].as_py()
        table = table.sort_by("vec_id").combine_chunks()
        vectors = np.clip(np.floor(matrix(table["vector"].chunk(0), dims) * SCALE), -LARGEST, LARGEST).astype(np.int64)
        labels = table["label"].to_numpy()
        return {
            "block": (part << 32) + number, "page": part // PAGE, "n": len(table), "dims": dims, "least": int(labels.min()), "most": int(labels.max()),
            "low": _packed(vectors.min(0)), "high": _packed(vectors.max(0)), "ids": table["vec_id"].to_numpy().astype("<i8").tobytes(), "labels": _packed(labels),
            "anchors": table["anchor"].to_numpy().astype(np.uint8).tobytes(), "vectors": _packed(vectors),
        }

    held, number = None, 0
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        while len(held) >= BLOCK_ROWS:
            yield _rows([block(held.slice(0, BLOCK_ROWS), number)], BLOCK)
            held, number = held.slice(BLOCK_ROWS), number + 1
    if held:
        yield _rows([block(held, number)], BLOCK)


_KINDS = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, _KINDS[kind]) for name, kind in fields]))


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores; of equal ones the first."""
    if len(scores) > 4 * n:
        likely = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return likely[np.argsort(-scores[likely], kind="stable")[:n]]
    return np.argsort(-scores, kind="stable")[:n]


def anchor_tiles(n_positives: int):
    """A function that gathers the blocks' anchors into tiles, each with one window of scores.

    The window starts at the score that an anchor's last positive has at least: that of the
    same rank within the anchor's own block.
    """

    def tile(found: list[tuple], dims: int) -> pa.RecordBatch:
        ids, labels, vectors, floors = (np.concatenate(x) for x in zip(*found, strict=True))
        row = {"tile": int(ids[0]), "dims": dims, "windows": 1, "ids": ids.astype("<i8").tobytes(), "labels": _packed(labels), "vectors": _packed(vectors)}
        return _rows([row | {"floors": floors.astype("<i8").tobytes(), "tops": np.full(len(ids), NO_TOP).tobytes()}], ANCHORS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count, dims = [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                dims, n = row["dims"], row["n"]
                ids, labels, vectors = _longs(row["ids"], n), _ints(row["labels"], n), _ints(row["vectors"], n, dims)
                chosen = np.flatnonzero(np.frombuffer(row["anchors"], np.uint8))
                for k in range(0, len(chosen), STEP):
                    mine = chosen[k : k + STEP]
                    scores = vectors.astype(float) @ vectors[mine].T.astype(float)
                    floors = np.full(len(mine), NO_FLOOR)
                    for j, at in enumerate(mine.tolist()):
                        others = scores[(labels == labels[at]) & (ids != ids[at]), j]
                        if len(others) >= n_positives > 0:
                            floors[j] = int(np.partition(others, len(others) - n_positives)[len(others) - n_positives])
                    found.append((ids[mine], labels[mine], vectors[mine], floors))
                    count += len(mine)
                    if count >= TILE:
                        yield tile(found, dims)
                        found, count = [], 0
        if count:
            yield tile(found, dims)

    return gather


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    n, dims, windows = len(row["ids"]) // 8, row["dims"], row["windows"]
    return _longs(row["ids"], n), _ints(row["labels"], n), _ints(row["vectors"], n, dims), _longs(row["floors"], n, windows), _longs(row["tops"], n, windows)


def choose_blocks(same_label: bool):
    """A function that gives, for a tile of anchors and a page of zone maps, each block with the anchors that must read it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors, floors, tops = _unpacked(row)
                zones = row["zones"]
                low, high = (np.stack([_ints(z[side], row["dims"]) for z in zones]).astype(float) for side in ("low", "high"))
                above, below = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
                most, least = above @ high.T + below @ low.T, above @ low.T + below @ high.T
                first, last = (np.array([z[side] for z in zones]) for side in ("least", "most"))
                if same_label:
                    wanted = (labels[:, None] >= first) & (labels[:, None] <= last)
                else:
                    wanted = (labels[:, None] != first) | (labels[:, None] != last)
                meets = np.zeros_like(wanted)
                for k in range(row["windows"]):
                    meets |= (floors[:, k, None] <= most) & (tops[:, k, None] >= least)
                for k in np.flatnonzero((wanted & meets).any(0)).tolist():
                    at = np.flatnonzero(wanted[:, k] & meets[:, k])
                    yield _rows([{"block": zones[k]["block"], "tile": row["tile"], "at": _packed(at)}], "block long, tile long, at binary")

    return choose


def search_blocks(same_label: bool, n_best: int):
    """A function that compares a block's rows with the anchors that must read it, and gives the best of each window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, labels, vectors, floors, tops = _unpacked(row)
                n, asked = row["n"], _ints(row["at"], len(row["at"]) // 4)
                others, their_labels = _longs(row["block_ids"], n), _ints(row["block_labels"], n)
                theirs = _ints(row["block_vectors"], n, row["dims"]).astype(float)
                found = []
                for first in range(0, len(asked), STEP):
                    mine = asked[first : first + STEP]
                    scores = (vectors[mine].astype(float) @ theirs.T).astype(np.int64)
                    for at, score in zip(mine.tolist(), scores, strict=True):
                        fits = (their_labels == labels[at]) == same_label
                        fits &= others != ids[at]
                        for window in range(row["windows"]):
                            inside = np.flatnonzero(fits & (score >= floors[at, window]) & (score <= tops[at, window]))
                            top = inside[best(score[inside], n_best)]
                            found.append((np.full(len(top), at), np.full(len(top), window), others[top], score[top]))
                if found:
                    at, window, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
                    columns = [pa.array(np.full(len(at), row["tile"])), pa.array(at, pa.int32()), pa.array(window, pa.int32()), pa.array(other), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, ["tile", "at", "window", "id", "score"])

    return search


def add_windows(least_percent: int):
    """A function that gives each anchor of a tile one window for each of its positives."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, found = len(row["ids"]) // 8, row.pop("positives")
                windows = max(x["rank"] for x in found)
                floors, tops = np.full((n, windows), 1), np.zeros((n, windows), np.int64)  # no score is in a window that isn't set
                for x in found:
                    floors[x["at"], x["rank"] - 1] = -(-least_percent * x["score"] // 100)
                    tops[x["at"], x["rank"] - 1] = x["score"]
                yield _rows([row | {"windows": windows, "floors": floors.tobytes(), "tops": tops.tobytes()}], ANCHORS)

    return add


def lay_out(vectors: DataFrame, anchors: Column) -> DataFrame:
    """All usable rows of ``vectors`` as blocks along the curve, written to the shared work folder."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    row = F.min(F.struct(F.col("label").cast("int").alias("label"), F.col("embedding").alias("vector"), anchors.alias("anchor")))
    rows = materialize(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("x")).select("vec_id", "x.*"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x).cast("double")) / F.greatest(F.size("vector"), F.lit(1))
    n, dims, spread = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.avg(size), F.lit(0.0))).first()
    dims, width = max(dims, 1), spread or 1.0

    def keys(column: pa.Array) -> pa.Array:
        # Two bits for each dimension: the sign, and whether it is more than usual.
        cells = np.clip(np.floor(matrix(column, dims) / width) + 2, 0, 3)
        return pa.array([x.tobytes() for x in hilbert_keys(cells, 2)], pa.binary())

    parts = max(spark.sparkContext.defaultParallelism, -(-n // (BLOCKS * BLOCK_ROWS)))
    placed = rows.withColumn("key", F.arrow_udf(keys, "binary")("vector")).repartitionByRange(parts, "key", "vec_id").sortWithinPartitions("key", "vec_id")
    folder = new_work_dir(spark, "vector-blocks")
    columns = [F.spark_partition_id().cast("long").alias("part"), F.lit(dims).alias("dims"), "vec_id", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"), "vector"]
    placed.select(*columns).mapInArrow(pack_blocks, BLOCK).write.parquet(folder)
    return spark.read.schema(BLOCK).parquet(folder)


def _search(tiles: DataFrame, blocks: DataFrame, same_label: bool, n_best: int) -> DataFrame:
    """The best ``n_best`` rows in each window of the tiles' anchors: ``tile, at, window, id, score, rank``."""
    zones = blocks.groupBy("page").agg(F.collect_list(F.struct("block", "least", "most", "low", "high")).alias("zones"))
    pages = blocks.select("page").distinct().agg(F.collect_set("page").alias("pages"))
    met = tiles.withColumn("page", F.explode(pages.scalar())).join(zones, "page")
    chosen = met.mapInArrow(choose_blocks(same_label), "block long, tile long, at binary")
    read = chosen.join(tiles, "tile").join(
        blocks.select("block", "n", F.col("ids").alias("block_ids"), F.col("labels").alias("block_labels"), F.col("vectors").alias("block_vectors")), "block"
    )
    found = read.mapInArrow(search_blocks(same_label, n_best), FOUND)
    order = Window.partitionBy("tile", "at", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_best)


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score ``least_percent`` to 100 percent of the positive.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is true for the anchors' rows. A
    score is the inner product of components rounded down to 1/``SCALE``. An anchor's
    positives are the ``n_positives`` other rows of its label that score highest. Equal
    scores are ranked by ``vec_id``. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part. Rows that repeat an id count as one, with the smallest
    label and vector. Vectors of different lengths compare as if the shorter ended in zeros.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark, blocks = vectors.sparkSession, lay_out(vectors, anchors)
    folder = new_work_dir(spark, "anchor-tiles")
    blocks.select("n", "dims", "ids", "labels", "anchors", "vectors").mapInArrow(anchor_tiles(n_positives), ANCHORS).write.parquet(folder)
    tiles = spark.read.schema(ANCHORS).parquet(folder)
    positives = materialize(_search(tiles, blocks, True, n_positives))
    listed = positives.groupBy("tile").agg(F.collect_list(F.struct("at", "rank", "score")).alias("positives"))
    folder = new_work_dir(spark, "anchor-windows")
    tiles.join(listed, "tile").mapInArrow(add_windows(least_percent), ANCHORS).write.parquet(folder)
    windows = spark.read.schema(ANCHORS).parquet(folder)
    negatives = _search(windows, blocks, False, n_negatives).select("tile", "at", (F.col("window") + 1).alias("of"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = F.arrow_udf(lambda ids: pa.array([np.frombuffer(x, "<i8").tolist() for x in ids.to_pylist()], pa.list_(pa.int64())), "array<long>")("ids")
    anchor_ids = tiles.select("tile", F.posexplode(named).alias("at", "anchor_id"))
    pairs = positives.select("tile", "at", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(anchor_ids, ["tile", "at"])
    return pairs.join(negatives, ["tile", "at", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
