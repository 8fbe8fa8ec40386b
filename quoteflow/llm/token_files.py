"""Token-id files: whole documents as Huffman-coded ids, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm import huffman, texts
from quoteflow.llm.chunks import encoder, read_tokenizer
from quoteflow.session import new_work_dir

END_ID = 1
#: Documents packed together, and blocks decoded together.
_PACKED, _DECODED = 200, 2000


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, np.concatenate([[0], np.cumsum(np.diff(column.offsets.to_numpy()))])


def _binary(raw: bytes, first: np.ndarray) -> list[bytes]:
    return [raw[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def encode_ids(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and its end id, as little-endian unsigned 16-bit (``wide``: 32-bit) integers."""
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(column: pa.Array) -> pa.Array:
        out, wide = [], []
        for data, at in texts.slices(column):
            ids, first = encoder(shared.value).encode(data, at)
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            large = bool(len(ids)) and int(ids.max()) > 0xFFFF
            kind = np.dtype("<u4" if large else "<u2")
            out += _binary(ids.astype(kind).tobytes(), first * kind.itemsize)
            wide += [large] * (len(at) - 1)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(wide, pa.bool_())], names=["ids", "wide"])

    return documents.select("doc_id", F.arrow_udf(run, "ids binary, wide boolean")("text").alias("x")).select("doc_id", "x.*")


def _flat_ids(ids: pa.Array, wide: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x, "<u4" if w else "<u2") for x, w in zip(ids.to_pylist(), wide.to_pylist(), strict=True)]
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.uint32), first


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents. The result is as large as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(_flat_ids(batch["ids"], batch["wide"])[0])
            short, total = sorted((total, found), key=len)
            total = total.copy()
            total[: len(short)] += short
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(rows["id"].to_numpy(), default=-1)) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Encode all documents and write their ids to ``folder`` in ascending ``doc_id`` order.

    The format has two tables. ``codes`` holds the bits of each id's canonical code,
    which grow shorter with the id's count over all documents. ``blocks`` holds one
    independent block for each document: its coded bits, its number of ids, and the bit
    offset of every 256th id, from which decoding can start. ``place`` grows with
    ``doc_id`` over all files (null ids first). A null text has the end id alone.
    """
    spark = documents.sparkSession
    kept = new_work_dir(spark, "token-ids")
    encode_ids(documents, tokenizer_path, end_id).write.option("compression", "zstd").parquet(kept)
    encoded = spark.read.parquet(kept)
    lengths = huffman.code_lengths(id_counts(encoded))
    code = spark.sparkContext.broadcast(huffman.Code.of(lengths))

    def pack(ids: pa.Array, wide: pa.Array) -> pa.Array:
        parts = []
        for k in range(0, len(ids), _PACKED):
            values, first = _flat_ids(ids.slice(k, _PACKED), wide.slice(k, _PACKED))
            data, start, offsets, marks = code.value.encode(values, first)
            lists = pa.ListArray.from_arrays(pa.array(marks, pa.int32()), pa.array(offsets))
            parts.append(pa.StructArray.from_arrays([pa.array(_binary(data.tobytes(), start), pa.binary()), pa.array(np.diff(first)), lists], names=["bits", "n_tokens", "offsets"]))
        return pa.concat_arrays(parts)

    packed = encoded.select("doc_id", F.arrow_udf(pack, "bits binary, n_tokens long, offsets array<long>")("ids", "wide").alias("x"))
    ordered = packed.select("doc_id", "x.*").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    used = np.flatnonzero(lengths)
    codes = pa.table({"id": used, "bits": lengths[used].astype(np.int32)})
    spark.createDataFrame(codes).coalesce(1).write.parquet(f"{folder}/codes")


def read_code(spark: SparkSession, folder: str) -> Broadcast:
    """The code of a folder of token files; as large as the vocabulary."""
    rows = spark.read.schema("id long, bits int").parquet(f"{folder}/codes").toArrow()
    lengths = np.zeros(int(max(rows["id"].to_numpy(), default=-1)) + 1, np.uint8)
    lengths[rows["id"].to_numpy()] = rows["bits"].to_numpy()
    return spark.sparkContext.broadcast(huffman.Code.of(lengths))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``place`` and ``ids``, little-endian unsigned 32-bit integers."""
    code = read_code(spark, folder)

    def unpack(bits: pa.Array, count: pa.Array, offsets: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(bits), _DECODED):
            data, start = texts.flat(bits.slice(k, _DECODED))
            at, marks = _lists(offsets.slice(k, _DECODED))
            n = count.slice(k, _DECODED).to_numpy()
            ids = code.value.decode(data, start, at, marks, n)
            out += _binary(ids.astype("<u4").tobytes(), 4 * np.concatenate([[0], np.cumsum(n)]))
        return pa.array(out, pa.binary())

    blocks = spark.read.schema("doc_id long, bits binary, n_tokens long, offsets array<long>, place long").parquet(f"{folder}/blocks")
    return blocks.select("doc_id", "place", F.arrow_udf(unpack, "binary")("bits", "n_tokens", "offsets").alias("ids"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids start in the whole sequence, with their number and checksum."""
    read = read_token_files(spark, folder).select(
        "doc_id", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    file = F.shiftrightunsigned("place", 33)
    blocks = spark.read.schema("n_tokens long, place long").parquet(f"{folder}/blocks")
    totals = blocks.groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("n")).orderBy("file").toArrow()
    before = np.cumsum(totals["n"].to_numpy()) - totals["n"].to_numpy()
    files = spark.createDataFrame(pa.table({"file": totals["file"], "before": pa.array(before, pa.int64())}))
    earlier = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    return (
        read.withColumn("file", file).join(F.broadcast(files), "file")
        .select("doc_id", (F.col("before") + F.coalesce(earlier, F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
    )
