"""BPE encoding and decoding of whole documents with a byte-level tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.llm.chunks import TokenizerFile, encoder, read_tokenizer


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class Decoder:
    """Every id's bytes: one array of them, and each id's start and length."""

    pool: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @staticmethod
    def of(file: TokenizerFile) -> Decoder:
        """The decoder of a byte-level vocabulary and its added tokens."""
        content, to_byte = json.loads(file.content), byte_characters()
        vocabulary = {i: bytes(to_byte[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
        vocabulary |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}
        pieces = [vocabulary.get(i, b"") for i in range(max(vocabulary, default=-1) + 1)]
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return Decoder(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(length) - length, length)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts' ids, and each text's first byte."""
        count = self.length[ids]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.pool[np.repeat(self.start[ids] - total[:-1], count) + np.arange(total[-1])], total[first]


def encode_decode(documents: DataFrame, tokenizer_path: str, with_text: bool = False) -> DataFrame:
    """Encode each document's whole text, decode the ids again, and keep both.

    Adds to ``doc_id`` the ``ids`` (binary, little-endian unsigned 32-bit integers) and
    the ``decoded`` text, and the ``text`` itself if asked. A null text counts as empty, and has no ids. One row comes out
    per input row, repeated rows and null ids included; other columns are not read.
    """
    file = read_tokenizer(tokenizer_path)
    shared = documents.sparkSession.sparkContext.broadcast((file, Decoder.of(file)))

    own = ["doc_id", *["text"] * with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, decoder = shared.value
        for batch in batches:
            row = 0
            for data, at in texts.slices(batch["text"]):
                ids, first = encoder(tokenizer).encode(data, at)
                columns = [batch[c].slice(row, len(at) - 1) for c in own]
                columns += [texts.pack(ids.astype("<u4"), first, pa.binary()), texts.pack(*decoder.decode(ids, first), pa.string())]
                row += len(at) - 1
                yield pa.RecordBatch.from_arrays(columns, names=[*own, "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, {'text string, ' * with_text}ids binary, decoded string")


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The number of ids and the SHA-256 of ids and decoded text for each document."""
    return encode_decode(documents, tokenizer_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
