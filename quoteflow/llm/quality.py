"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts

BUCKETS = 1 << 18
#: Most labelled documents used for training; the sample has the lowest id hashes.
TRAINING_ROWS = 5000

_TWICE = texts.mix(np.array([1], np.uint64))[0]
_WORD = texts.LETTER | texts.byte_set((0x30, 0x39), (0x80, 0xFF))


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts, one after the other, and each text's first one.

    Words are runs of letters, digits and non-ASCII characters; a run of other visible
    characters is a word of its own. Each word gives itself and the pair it ends; all
    pairs of equal words share one bucket, so that stuttering shows in unseen words too.
    """
    kind = _WORD[data]
    cuts = np.zeros(len(data), bool)
    cuts[1:] = kind[1:] != kind[:-1]
    starts, ends, first = texts.runs(~texts.BLANK[data], at, cuts)
    words = texts.hashes(data, starts, ends)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    heads = first[:-1][np.diff(first) > 0]
    before[heads] = 0
    pairs = np.where(words == before, _TWICE, texts.mix(words + texts.mix(before + np.uint64(1))))
    both = np.stack([words, pairs], 1).ravel() >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return both.astype(np.int32), 2 * first


def feature_lists(column: pa.Array) -> pa.Array:
    """The feature buckets of each text, repeats included."""
    parts = [features(data, at) for data, at in texts.slices(column)]
    counts = np.concatenate([[0], *(np.diff(first) for _, first in parts)])
    values = np.concatenate([np.zeros(0, np.int32), *(x for x, _ in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(values))


@dataclass(frozen=True)
class Model:
    """Weights by feature bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        index, first = features(data, at)
        dots = texts.sums(self.weights[index].astype(np.float64), first)
        return 1 / (1 + np.exp(-(self.bias + dots / np.sqrt(np.maximum(np.diff(first), 1)))))


def train(rows: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> Model:
    """Follow the regularised leader, one example at a time.

    A feature that occurs k times among a text's n has the value k / sqrt(n). The bias is
    one more feature of value 1. Without examples every score is 0.5.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        part = z[at]
        return np.where(np.abs(part) <= l1, 0, -(part - np.sign(part) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    examples = []
    for buckets, label in rows:
        index, counts = np.unique(buckets, return_counts=True)
        examples.append((np.append(index, BUCKETS), np.append(counts / np.sqrt(max(len(buckets), 1)), 1.0), label))
    random = np.random.default_rng(7)
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            index, value, label = examples[k]
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            squared = gradient * gradient
            z[index] += gradient - (np.sqrt(n[index] + squared) - np.sqrt(n[index])) / alpha * w
            n[index] += squared
    final = weights(np.arange(BUCKETS + 1))
    return Model(final[:-1].astype(np.float32), float(final[-1]))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on at most ``rows`` labelled documents outside the held-out quarter.

    Labels other than 0 and 1 are ignored. The ids are chosen from the label table alone;
    only their feature buckets reach the driver.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.arrow_udf(feature_lists, "array<int>")("text").alias("f"))
    table = found.toArrow().sort_by("doc_id")
    lists = table["f"].combine_chunks()
    model = train([(lists[k].values.to_numpy(), label) for k, label in enumerate(table["label"].to_pylist())])
    del found, table, lists
    texts.release()  # the driver lives on, and needs the examples no more
    return model


def scorer(model: Broadcast):
    """A column function that gives each text's probability of label 1."""

    def score(column: pa.Array) -> pa.Array:
        parts = [model.value.scores(data, at) for data, at in texts.slices(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document's whole text for quality.

    Only the text enters a score. An empty or null text gets the bias's score. One row
    comes out per input row; a null id counts as not held out.
    """
    score = scorer(documents.sparkSession.sparkContext.broadcast(fit(documents, labels)))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
