"""Line de-duplication: copies of an earlier line go, and long lines within a few words of one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import near_duplicates, texts
from quoteflow.session import broadcast_within, new_work_dir

#: Lines with fewer words go only as exact copies: a word more or less makes another line of them.
MIN_WORDS = 10
#: Two lines are near each other when they differ by one word for each so many words of the
#: shorter one, or by one word in all.
WORDS_PER_EDIT = 16
#: Lines with a pair of words in common that are compared together.
BLOCK_LINES = 1000
#: Largest bitmap of a line's words.
MOST_BITS = 4096

_UP = texts.mix(np.array([3], np.uint64))[0] | np.uint64(1)
_DOWN = np.uint64(pow(int(_UP), -1, 1 << 64))


class Lines:
    """The lines of a slice of texts with the hashes of their words."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.starts, self.ends, first = texts.runs(data != 0x0A, at)
        self.text = texts.owners(first)
        breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
        self.number = breaks[self.starts] - breaks[at[self.text]]
        words, ends, _ = texts.runs(~texts.BLANK[data], at)
        self.from_word, self.to_word = np.searchsorted(words, self.starts), np.searchsorted(words, self.ends)
        self.words, self.size = texts.hashes(data, words, ends), ends - words
        self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _UP)]), dtype=np.uint64)
        self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _DOWN)]), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * self.up[:-1], dtype=np.uint64)])

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of the words from ``first`` up to ``last`` (not included), wherever they stand."""
        return (self.sums[last] - self.sums[first]) * self.down[first]

    def without(self, first: np.ndarray, last: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """As ``part``, without the word ``gone``."""
        return self.part(first, gone) + self.part(gone + 1, last) * self.up[gone - first]


def _named(hashed: np.ndarray, *numbers: np.ndarray | int) -> np.ndarray:
    for number in numbers:
        hashed = texts.mix(hashed + np.asarray(number).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    return hashed


def rare_pairs(lines: Lines, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that lines within two edits or more have in common, with the place in ``kept`` of each key's line.

    An edit changes two pairs of neighbouring words at most. So when the pairs of all lines
    are put in one order, near lines share one of their first ``2 * edits + 1``. The order
    starts with the longest pairs, as these are the rarest.
    """
    count = lines.to_word[kept] - lines.from_word[kept]
    edits = count // WORDS_PER_EDIT
    count = np.where(edits > 1, count - 1, 0)
    line = np.repeat(np.arange(len(kept)), count)
    first = lines.from_word[kept][line] + np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    key = texts.mix(lines.words[first] * np.uint64(3) + texts.mix(lines.words[first + 1])) | np.uint64(1)
    # One number to sort by: the line, then the longest pairs, then as much of the hash as fits.
    below = 64 - max(1, len(kept)).bit_length()
    short = np.maximum(4095 - lines.size[first] - lines.size[first + 1], 0).astype(np.uint64)
    order = np.argsort((line.astype(np.uint64) << np.uint64(below)) | (short << np.uint64(below - 12)) | (key >> np.uint64(76 - below)))
    line, key = line[order], key[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (key[1:] != key[:-1])
    line, key = line[new], key[new]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    chosen = rank <= 2 * edits[line]
    return key[chosen], line[chosen]


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def signatures(lines: Lines, kept: np.ndarray) -> np.ndarray:
    """64 bits for each line: whether an odd number of its words fall on each. An edit changes two bits at most."""
    if not len(kept):
        return np.zeros(0, np.uint64)
    return np.bitwise_xor.reduceat(np.uint64(1) << (lines.words >> np.uint64(58)), lines.from_word[kept])


LINE = "struct<line: int, h: long, n: int, bits: long, halves: array<long>>"


def hashed_lines(column: pa.Array) -> pa.Array:
    """Each text's lines that have words: number, hash, words, signature, and halves (even) with rare pairs (odd).

    Lines of fewer than ``MIN_WORDS`` words have neither, and lines that may differ in
    several words need no halves but to meet one with a single edit. Of two lines that differ in one word, the first or the second half of the shorter one
    stands unchanged in the other, at its start or end. So each line names its own halves
    and those of a line with one word less.
    """
    parts = []
    for data, at in texts.slices(column):
        lines = Lines(data, at)
        kept = np.flatnonzero(lines.to_word > lines.from_word)
        first, last = lines.from_word[kept], lines.to_word[kept]
        halves = []
        for n in (last - first, last - first - 1):
            halves += [_named(lines.part(first, first + n // 2), n, 1), _named(lines.part(last - (n - n // 2), last), n, 2)]
        hashed = _named(lines.part(first, last), last - first)
        long = (last - first >= MIN_WORDS) & (last - first <= 2 * WORDS_PER_EDIT)
        keys, owner = rare_pairs(lines, kept)
        keys = np.concatenate([np.stack(halves, 1)[long].ravel() & ~np.uint64(1), keys])
        owner = np.concatenate([np.repeat(np.flatnonzero(long), 4), owner])
        order = np.argsort(owner, kind="stable")
        lists = _lists(keys[order], owner[order], len(kept))
        columns = [pa.array(lines.number[kept], pa.int32()), pa.array(hashed.view(np.int64)), pa.array(last - first, pa.int32()), pa.array(signatures(lines, kept).view(np.int64)), lists]
        rows = pa.StructArray.from_arrays(columns, names=["line", "h", "n", "bits", "halves"])
        offsets = np.searchsorted(lines.text[kept], np.arange(len(at)))
        parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows))
    return pa.concat_arrays(parts)


WHOLE_LINE = "struct<line: int, h: long, pairs: array<long>, words: binary>"


def line_words(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """Each text's ``wanted`` lines (lists of line hashes): number, hash, rare pairs and a 4-byte code of each word."""
    parts, row = [], 0
    lists = wanted.to_pylist()
    for data, at in texts.slices(column):
        lines = Lines(data, at)
        mine = lists[row : row + len(at) - 1]
        row += len(at) - 1
        hashed = _named(lines.part(lines.from_word, lines.to_word), lines.to_word - lines.from_word)
        asked = np.array(list(chain.from_iterable(x or [] for x in mine)), np.int64).view(np.uint64)
        at_text = np.repeat(np.arange(len(mine)), [len(x or []) for x in mine])
        kept = np.flatnonzero(np.isin(_named(hashed, lines.text), _named(asked, at_text)))
        codes = (lines.words >> np.uint64(32)).astype(np.uint32)
        words = pa.array([codes[a:b].tobytes() for a, b in zip(lines.from_word[kept], lines.to_word[kept], strict=True)], pa.binary())
        columns = [pa.array(lines.number[kept], pa.int32()), pa.array(hashed[kept].view(np.int64)), _lists(*rare_pairs(lines, kept), len(kept)), words]
        rows = pa.StructArray.from_arrays(columns, names=["line", "h", "pairs", "words"])
        parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(lines.text[kept], np.arange(len(at))), pa.int32()), rows))
    return pa.concat_arrays(parts)


def within(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether at most ``edits`` inserted, deleted or replaced words lead from ``a`` to ``b``.

    A column of the edit table is kept as the bits of two long integers, which tell where it
    rises and falls by one, so each word of ``b`` takes a few operations however long ``a`` is.
    """
    if len(a) == len(b) and np.count_nonzero(a != b) <= edits:
        return True
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    start = int(differ.argmax()) if differ.any() else n
    differ = a[len(a) - n + start :][::-1] != b[len(b) - n + start :][::-1]
    same = int(differ.argmax()) if differ.any() else n - start
    a, b = a[start : len(a) - same].tolist(), b[start : len(b) - same].tolist()
    if not a or not b:
        return max(len(a), len(b)) <= edits
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full, last, distance, left = (1 << len(a)) - 1, len(a) - 1, len(a), len(b)
    rises, falls = full, 0
    for word in b:
        equal = places.get(word, 0)
        steady = equal | falls
        diagonal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += (up >> last & 1) - (down >> last & 1)
        left -= 1
        if distance - left > edits:
            return False
        up, down = up << 1 | 1, down << 1
        rises, falls = full & (down | ~(steady | up)), full & up & steady
    return distance <= edits


def near_earlier(words: list[np.ndarray], heads: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of the ``asked`` lines are near an earlier one of their group, which starts at ``heads``.

    All groups meet their first line, then their second, and so on, until a line is found
    near. Bitmaps of the lines' words rule most pairs out.
    """
    size = np.array([len(x) for x in words])
    first = np.concatenate([[0], np.cumsum(size)])
    line = np.repeat(np.arange(len(words)), size)
    values = np.concatenate(words)
    values = values[np.lexsort((values, line))].astype(np.uint64) << np.uint64(32)
    maps = near_duplicates.bitmaps(values, first, min(MOST_BITS, max(256, 64 << max(0, int(size.max() - 1).bit_length() - 6))))
    left, found, rank = asked, [], 0
    while len(left := left[heads[left] + rank < left]):
        other = heads[left] + rank
        edits = np.maximum(np.minimum(size[other], size[left]) // WORDS_PER_EDIT, 1)
        likely = np.flatnonzero(np.abs(size[other] - size[left]) <= edits)
        apart = np.bitwise_count(maps[other[likely]] ^ maps[left[likely]]).sum(1, dtype=np.int64)
        likely = likely[apart <= 2 * edits[likely]]
        near = [k for k in likely.tolist() if within(words[other[k]], words[left[k]], int(edits[k]))]
        found.append(left[near])
        left, rank = np.delete(left, near), rank + 1
    return np.concatenate([np.zeros(0, np.int64), *found])


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``columns`` in tables that hold whole groups of them, with the start of each group and the end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        group = np.stack([held[c].to_numpy() for c in columns])
        heads = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(0)])) if len(held) else np.zeros(1, np.int64)
        if len(heads) > 1:
            yield held.slice(0, heads[-1]), heads
            held = held.slice(heads[-1])
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines near an earlier one of their group, from rows sorted by group (``key``, ``i``, ``j``) and place."""
    for table, heads in whole_groups(batches, ["key", "i", "j"]):
        words = [np.frombuffer(x, np.uint32) for x in table["words"].to_pylist()]
        found = near_earlier(words, np.repeat(heads[:-1], np.diff(heads)), np.flatnonzero(table["open"].to_numpy()))
        yield from table.select(["doc_id", "line", "h"]).take(pa.array(found, pa.int64())).to_batches()


def with_likely_partner(size: np.ndarray, bits: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Whether each line may be near another of its group, by their numbers of words and signatures.

    Each line meets the next one of its group, then the one after, and so on. A group is
    done when all its lines have a partner, so thousands of near copies take few steps.
    """
    group = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    end = heads[1:][group]
    found, left, ahead = np.zeros(len(size), bool), np.flatnonzero(end - heads[:-1][group] > 1), 1
    while len(left := left[left + ahead < end[left]]):
        other = left + ahead
        edits = np.maximum(np.minimum(size[left], size[other]) // WORDS_PER_EDIT, 1)
        likely = (np.abs(size[left] - size[other]) <= edits) & (np.bitwise_count(bits[left] ^ bits[other]) <= 2 * edits)
        found[left[likely]] = found[other[likely]] = True
        if ahead & (ahead - 1) == 0:
            alone = np.bincount(group[~found], minlength=len(heads) - 1)
            left = left[alone[group[left]] > 0]
        ahead += 1
    return found


def likely_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``half``, the lines that may be near another with the same half or pair."""
    for table, heads in whole_groups(batches, ["half"]):
        found = with_likely_partner(table["n"].to_numpy().astype(np.int64), table["bits"].to_numpy().view(np.uint64), heads)
        chosen = table.filter(pa.array(found))
        pair = pa.array(chosen["half"].to_numpy() % 2 != 0)
        yield from pa.table({"doc_id": chosen["doc_id"], "h": chosen["h"], "pair": pair}).to_batches()


VARIANT = "struct<key: long, role: int, line: int, h: long>"
WHOLE, SHORTER, REPLACED = 0, 1, 2


def variants(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """The deletion neighbourhood of each text's ``wanted`` lines (lists of line hashes).

    A line gives itself (``WHOLE``), and for each of its words the line without that word
    twice: as it is (``SHORTER``), and with the word's place (``REPLACED``). Lines with an
    equal replaced variant differ in that one word; a shorter variant that equals a whole
    line has one word more. So an equal key proves that the edit distance is one.
    """
    parts, row = [], 0
    lists = wanted.to_pylist()
    for data, at in texts.slices(column):
        lines = Lines(data, at)
        mine = lists[row : row + len(at) - 1]
        row += len(at) - 1
        n = lines.to_word - lines.from_word
        hashed = _named(lines.part(lines.from_word, lines.to_word), n)
        asked = np.array(list(chain.from_iterable(x or [] for x in mine)), np.int64).view(np.uint64)
        at_text = np.repeat(np.arange(len(mine)), [len(x or []) for x in mine])
        kept = np.flatnonzero(np.isin(_named(hashed, lines.text), _named(asked, at_text)) & (n >= MIN_WORDS))
        count = n[kept]
        line = np.repeat(kept, count)
        place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
        first = lines.from_word[line]
        short = lines.without(first, lines.to_word[line], first + place)
        keys = np.concatenate([hashed[kept], _named(short, n[line] - 1), _named(short, n[line] - 1, place + 3)])
        role = np.repeat([WHOLE, SHORTER, REPLACED], [len(kept), len(line), len(line)])
        owner = np.concatenate([kept, line, line])
        order = np.argsort(lines.text[owner], kind="stable")
        owner = owner[order]
        rows = pa.StructArray.from_arrays(
            [pa.array(keys[order].view(np.int64)), pa.array(role[order], pa.int32()), pa.array(lines.number[owner], pa.int32()), pa.array(hashed[owner].view(np.int64))],
            names=["key", "role", "line", "h"],
        )
        parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(lines.text[owner], np.arange(len(at))), pa.int32()), rows))
    return pa.concat_arrays(parts)


def line_hashes(column: pa.Array) -> np.ndarray:
    """The hash of each text of one line; 0 if it has no words."""
    out = [np.zeros(0, np.int64)]
    for data, at in texts.slices(column):
        lines = Lines(data, at)
        found = np.zeros(len(at) - 1, np.int64)
        found[lines.text] = _named(lines.part(lines.from_word, lines.to_word), lines.to_word - lines.from_word).view(np.int64)
        out.append(found)
    return np.concatenate(out)


def without_lines(column: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines listed in ``gone`` (number and hash); null where none are listed."""
    out: list[str | None] = [None] * len(column)
    listed = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False) & column.is_valid().to_numpy(zero_copy_only=False))
    for first in range(0, len(listed), 500):
        rows = listed[first : first + 500].tolist()
        lines = {row: column[row].as_py().split("\n") for row in rows}
        asked = [(row, x["line"], x["h"]) for row in rows for x in gone[row].as_py() if x["line"] < len(lines[row])]
        hashed = line_hashes(pa.array([lines[row][k] for row, k, _ in asked], pa.string())).tolist()
        drop = {(row, k) for (row, k, h), own in zip(asked, hashed, strict=True) if h == own}
        for row in rows:
            out[row] = "\n".join(x for k, x in enumerate(lines[row]) if (row, k) not in drop)
    return pa.array(out, pa.string())


def near_lines(lines: DataFrame, gone: DataFrame) -> DataFrame:
    """Those of the ``lines`` that are near an earlier one, without asking for lines already ``gone``.

    Lines meet by each rare pair of words that they share. Near copies share many pairs, and
    mostly those of the earliest copy, so all pairs with one earliest line make one group, in which
    each line stands once. Large groups meet in blocks, so that no task gets them whole.
    """
    place = F.struct("doc_id", "line")
    known = gone.select("h").distinct().withColumn("gone", F.lit(True))
    members = lines.select("doc_id", "line", "h", F.explode("pairs").alias("pair")).join(known, "h", "left").withColumn("open", F.col("gone").isNull()).drop("gone")
    pairs = members.groupBy("pair").agg(F.min(place).alias("first"), F.max(F.when(F.col("open"), place)).alias("last")).where("first < last")
    met = members.join(pairs, "pair").where(place <= F.col("last")).select(F.xxhash64("first").alias("key"), "doc_id", "line", "h", "open").distinct()
    met = _stored(met, "line-groups")
    blocks = met.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_LINES).alias("blocks"))
    met = met.join(blocks, "key").withColumn("own", F.pmod("h", "blocks")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("key", F.least("own", "block").alias("i"), F.greatest("own", "block").alias("j"), "doc_id", "line", "h", "open")
    full = met.join(lines.select("doc_id", "line", "h", "words"), ["doc_id", "line", "h"]).select("key", "i", "j", "doc_id", "line", "h", "open", "words")
    return full.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "doc_id", "line").mapInArrow(compare, "doc_id long, line int, h long")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read from there."""
    folder = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines to remove: ``doc_id``, line number from 0 and line hash.

    A line goes when an earlier one, by ``doc_id`` and line, has the same words, however
    few. Of lines of ``MIN_WORDS`` words or more, one also goes when an earlier one is
    within one inserted, deleted or replaced word, or within one for each
    ``WORDS_PER_EDIT`` words of the shorter line. White space between words does not
    matter, and lines without words stay. Rows that share an id count as one document;
    lines of rows without an id come first and always stay.
    """
    lines = _stored(documents.select("doc_id", F.explode(F.arrow_udf(hashed_lines, f"array<{LINE}>")("text")).alias("x")).select("doc_id", "x.*"), "lines")
    place = F.struct("doc_id", "line")
    distinct = lines.groupBy("h").agg(F.min(place).alias("place"), F.first(F.struct("n", "bits", "halves")).alias("x"))
    repeats = lines.join(distinct.select("h", "place"), "h").where(place > F.col("place")).select("doc_id", "line", "h")

    halves = distinct.select(F.explode("x.halves").alias("half"), "h", F.col("place.doc_id").alias("doc_id"), "x.n", "x.bits")
    likely = halves.repartition("half").sortWithinPartitions("half").mapInArrow(likely_lines, "doc_id long, h long, pair boolean")
    likely = _stored(likely.distinct(), "likely-lines")
    wanted = likely.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("pair"), F.col("h"))).alias("wanted"), F.collect_list(F.when(F.col("pair"), F.col("h"))).alias("whole"))
    variant = F.arrow_udf(variants, f"array<{VARIANT}>")("text", "wanted").alias("variants")
    whole = F.arrow_udf(line_words, f"array<{WHOLE_LINE}>")("text", "whole").alias("lines")
    asked = documents.select("doc_id", "text").join(broadcast_within(wanted, likely.count()), "doc_id")
    stored = _stored(asked.select("doc_id", variant, whole), "line-variants")
    found = stored.select("doc_id", F.explode("variants").alias("v")).select("doc_id", "v.*")

    def first(role: int):
        return F.min(F.when(F.col("role") == role, place)).alias(f"first_{role}")

    met = found.groupBy("key").agg(first(WHOLE), first(SHORTER), first(REPLACED), F.min("h").alias("low"), F.max("h").alias("high")).where("low < high")
    earlier = F.when(F.col("role") == WHOLE, F.col(f"first_{SHORTER}")).when(F.col("role") == SHORTER, F.col(f"first_{WHOLE}")).otherwise(F.col(f"first_{REPLACED}"))
    close = _stored(found.join(met, "key").where(earlier < place).select("doc_id", "line", "h").distinct(), "close-lines")
    return repeats.union(close).union(near_lines(stored.select("doc_id", F.explode("lines").alias("x")).select("doc_id", "x.*"), close)).where("doc_id IS NOT NULL").distinct()


def dedupe_lines(documents: DataFrame) -> DataFrame:
    """All documents with their repeated lines taken out of ``text``.

    Adds ``n_removed_lines``, in place of an input column of that name. Every input row stays, a null text stays null, and the
    other columns are kept as they are.
    """
    gone = _stored(repeated_lines(documents), "repeated-lines")
    listed = gone.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("line", "h")).alias("gone"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    joined = rows.join(broadcast_within(listed, gone.count()), F.col("id") == F.col("of"), "left")
    before = F.col("row").getField("text")
    # Else Spark would cut the lines again, in a second Python worker, for each later filter on the text.
    once = F.arrow_udf(without_lines, "string").asNondeterministic()
    text = F.when(F.col("gone").isNull(), before).otherwise(once(before, "gone"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns if c != "n_removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed_lines"))
