"""Near duplicates: documents joined on the Jaccard similarity of their word 5-grams."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.llm.components import components
from quoteflow.session import new_work_dir

WORDS = 5
#: Least similarity of a link, in percent.
PERCENT = 80
#: A pair at the least similarity shares all ``ROWS`` minima of some of the ``BANDS``
#: bands but once in 20 million pairs: (1 - 0.8 ** 4) ** 32. Closer pairs miss less.
BANDS, ROWS = 32, 4
#: Shingles that one task compares; a larger tile is cut into blocks that meet in pairs.
BLOCK_SHINGLES = 2_000_000
#: Sizes of one band differ by less than this factor, so that links reach one band at most.
_BAND = 1.2501

_SEEDS = texts.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and each text's first.

    Words stand between ASCII white space, A-Z lower-cased. A text with fewer than
    ``WORDS`` words has one shingle of all; one without words has none.
    """
    starts, ends, first = texts.runs(~texts.BLANK[data], at)
    words, owner, count = texts.hashes(data, starts, ends, texts.FOLDED), texts.owners(first), np.diff(first)
    place, hashed = texts.windows(words, owner, WORDS)
    owners = [owner[place]]
    values = [hashed]
    for n in range(1, WORDS):
        place, hashed = texts.windows(words, owner, n)
        whole = count[owner[place]] == n
        owners.append(owner[place[whole]])
        values.append(texts.mix(hashed[whole] + np.uint64(n)))
    owner, values = np.concatenate(owners), np.concatenate(values)
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(at) < 1 << 16 else np.int64), kind="stable")]
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(at)))


def set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's set of shingles; equal sets have equal hashes."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(texts.mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return texts.mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def band_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each set that is not empty; similar sets share some of them."""
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    for k in range(0, len(first) - 1, 256):
        ends = first[k : k + 257]
        part, heads = values[ends[0] : ends[-1]], ends[:-1] - ends[0]
        full = np.diff(ends) > 0
        if full.any():
            least = [np.minimum.reduceat(part * seed, heads[full]) for seed in _SEEDS]
            for band in range(BANDS):
                key = np.full(int(full.sum()), band + 1, np.uint64)
                for row in least[band * ROWS : (band + 1) * ROWS]:
                    key = texts.mix(key + row)
                keys[k : k + 256][full, band] = key
    return keys.view(np.int64)


SIGNATURE = "n_shingles long, node long, keys array<long>"


def signature(column: pa.Array) -> pa.Array:
    """Each text's set size, set hash and band keys."""
    sizes, nodes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.int64)]
    for data, at in texts.slices(column):
        values, first = shingles(data, at)
        sizes.append(np.diff(first))
        nodes.append(set_hashes(values, first))
        keys.append(band_keys(values, first))
    flat = np.concatenate(keys)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * BANDS), pa.array(flat.ravel()))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes)), lists], names=["n_shingles", "node", "keys"])


def bitmaps(values: np.ndarray, first: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap for each set: whether an odd number of its shingles fall on each bit.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    width = bits // 64
    place = (values >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    cell = np.repeat(np.arange(len(first) - 1), np.diff(first)) * width + place // 64
    out = np.zeros((len(first) - 1) * width, np.uint64)
    if len(values):
        heads = np.flatnonzero(np.diff(cell, prepend=-1))
        out[cell[heads]] = np.bitwise_xor.reduceat(np.uint64(1) << (place % 64).astype(np.uint64), heads)
    return out.reshape(-1, width)


def tile_links(values: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; a pair already connected is left out.

    Sets are taken by size. The bitmaps bound each pair's overlap from above; pairs that
    may reach the similarity are decided by intersecting their sorted shingles.
    """
    size = np.diff(first)
    order = np.argsort(size, kind="stable")
    ranked = size[order]
    maps = bitmaps(values, first, 64 << max(0, int(ranked[-1] - 1).bit_length() - 6))[order] if len(order) else None
    label, links = np.arange(len(order)), []
    for i in range(len(order)):
        if not ranked[i]:
            continue
        last = int(np.searchsorted(ranked, ranked[i] * 100 // PERCENT, "right"))
        near = i + 1 + np.flatnonzero(label[i + 1 : last] != label[i])
        if not len(near):
            continue
        both = ranked[near] + ranked[i]
        apart = np.bitwise_count(maps[near] ^ maps[i]).sum(1, dtype=np.int64)
        near = near[(100 + PERCENT) * (both - apart) >= 2 * PERCENT * both]
        own = values[first[order[i]] : first[order[i] + 1]]
        for j in near.tolist():
            if label[j] == label[i]:
                continue
            other = values[first[order[j]] : first[order[j] + 1]]
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            shared = int((own[at] == other).sum())
            if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                links.append((int(order[i]), int(order[j])))
                label[label == label[j]] = label[i]
    return links


def compare(tile: pa.Table) -> pa.Table:
    """The links between the texts of one tile, as pairs of set hashes."""
    parts, sizes = [], [0]
    for chunk in tile["text"].chunks:
        for data, at in texts.slices(chunk):
            values, first = shingles(data, at)
            parts.append(values)
            sizes += np.diff(first).tolist()
    values, first = np.concatenate(parts), np.cumsum(sizes)
    nodes = set_hashes(values, first)
    links = np.array(tile_links(values, first), np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})


def similar(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """Links that connect all similar sets of different shingles (``a``, ``b``: set hashes)."""
    sets = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = keyed.join(shared.select("key", "least"), "key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = components(candidates)

    band = F.floor(F.log("n") / float(np.log(_BAND)))
    members = sets.select("node", "doc_id", "n").join(groups, "node").withColumn("own", band)
    members = members.withColumn("band", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    tiles = (
        members.groupBy("root", "band").agg(F.count("*").alias("sets"), F.max(F.col("own") == F.col("band")).alias("home"), F.sum("n").alias("total"))
        .where("sets > 1 AND home").select("root", "band", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks"))
    )
    placed = members.join(tiles, ["root", "band"]).withColumn("own_block", F.pmod("node", "blocks"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("doc_id", "root", "band", F.least("own_block", "block").alias("i"), F.greatest("own_block", "block").alias("j"))
    tiled = documents.select("doc_id", "text").join(placed, "doc_id")
    return tiled.groupBy("root", "band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles and the smallest ``doc_id`` it is linked to.

    Two documents are linked when their sets of ``WORDS``-word shingles have a Jaccard
    similarity of ``PERCENT`` or more; links chain. Equal sets are one node from the
    start, so copies cost nothing further. Minima of hashed shingles propose groups. A
    group's sets meet in tiles of one band of sizes and the next smaller one, where
    bitmaps and exact intersections decide. One row comes out per input row. A document
    without words is linked with nothing; rows without an id link others, but name none.
    """
    kept = new_work_dir(documents.sparkSession, "shingles")
    documents.select("doc_id", F.arrow_udf(signature, SIGNATURE)("text").alias("x")).select("doc_id", "x.*").write.parquet(kept)
    signed = documents.sparkSession.read.schema(f"doc_id long, {SIGNATURE}").parquet(kept)
    roots = components(similar(documents, signed))
    placed = signed.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = placed.where("n_shingles > 0").join(names, "root").select("doc_id", "n_shingles", "component_id")
    return linked.union(placed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those linked to one of a smaller id."""
    copies = near_duplicates(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
