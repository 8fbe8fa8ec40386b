"""Repetition rules: how much of a text lies inside duplicated n-grams and lines."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts

#: Largest share of a text's word characters that may lie in duplicated n-grams, by n. Of
#: texts without many repeated 3-word windows, 99 in 100 stay below 0.11 for 5 words and
#: below 0.10 for 9; the limits lie just above, so that only the outliers go.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that equal an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, dup_line_share double, dup_ngram_shares array<double>, kept boolean"
)


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting positions of ``keys``, and whether each sorted key equals the one before."""
    order = np.argsort(keys)
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _keyed(hashed: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return texts.mix(hashed + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def covered(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Whether each word lies in an ``n``-word window that occurs twice or more in its text."""
    at, hashed = texts.windows(words, owner, n)
    order, same = _order(_keyed(hashed, owner[at]))
    again = same.copy()
    again[:-1] |= same[1:]
    edge = np.zeros(len(words) + n + 1, np.int64)
    found = at[order[again]]
    edge[found] += 1
    edge[found + n] -= 1
    return np.cumsum(edge)[: len(words)] > 0


def measure(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """All measures of one slice of texts."""
    starts, ends, first = texts.runs(~texts.BLANK[data], at)
    owner, hashed = texts.owners(first), texts.hashes(data, starts, ends)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    n_words, word_chars = np.diff(first), texts.sums(chars, first)

    line_starts, line_ends, line_first = texts.runs(data != 0x0A, at)
    from_word, to_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    line_owner = texts.owners(line_first)
    order, same = _order(_keyed(texts.hashes(data, line_starts, line_ends), line_owner))
    again = np.zeros(len(order), bool)
    again[order[same]] = True
    again &= to_word > from_word
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = np.where(again, char_sums[to_word] - char_sums[from_word], 0)

    whole = np.maximum(word_chars, 1)
    shares = np.stack([texts.sums(np.where(covered(hashed, owner, n), chars, 0), first) / whole for n in NGRAM_LIMITS], 1)
    n_repeat = texts.sums(covered(hashed, owner, 3), first)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    line_share = texts.sums(line_chars, line_first) / whole
    kept = ~failed & (line_share <= LINE_LIMIT) & (shares <= np.array(list(NGRAM_LIMITS.values()))).all(1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": texts.sums(_SYMBOLS[data], at),
        "n_dup_lines": texts.sums(again, line_first), "n_repeat_words": n_repeat, "base_failed": failed,
        "dup_line_share": line_share, "dup_ngram_shares": shares, "kept": kept,
    }


def repetition(column: pa.Array) -> pa.Array:
    """The repetition measures and verdict of each text."""
    found = defaultdict(list)
    for data, at in texts.slices(column):
        for name, values in measure(data, at).items():
            found[name].append(values)
    shares = np.concatenate(found.pop("dup_ngram_shares") or [np.zeros((0, len(NGRAM_LIMITS)))])
    plain = texts.struct(found)
    offsets = pa.array(np.arange(len(shares) + 1, dtype=np.int32) * len(NGRAM_LIMITS))
    lists = pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.StructArray.from_arrays([lists if x == "dup_ngram_shares" else plain.field(x) for x in names], names=names)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measure each document's repetition and decide whether to keep it.

    Words are runs without ASCII white space. A text fails at once with fewer than
    ``MIN_WORDS`` words, or when over half of its words lie in repeated 3-word windows.
    Else it is kept unless the characters inside duplicated n-grams (5 to 10 words) or
    repeated lines exceed their limits. One row comes out per input row, repeated rows
    and null ids included; a null or empty text has no words and fails. Other columns
    are not read.
    """
    return documents.select("doc_id", F.arrow_udf(repetition, SCHEMA)("text").alias("m")).select("doc_id", "m.*")
