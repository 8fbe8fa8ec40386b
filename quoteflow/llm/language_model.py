"""Language-model scores: prediction by partial matching, from the word before down to single bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.session import new_work_dir

#: Longest context, from the start of a word, in bytes.
PREFIX = 24
#: Longest context that may start within a word. Every task holds these contexts with their
#: next symbols: three bytes, so 17 million entries at most, whatever the corpus.
ORDER = 2
#: The most frequent words, which every task holds; rarer ones are looked up by a join.
SHARED_WORDS = 1 << 20
#: Pairs of neighbouring words that share a group when they are counted.
SHARED_PAIRS = 1 << 20
#: Tokens of the texts that are scored together.
BLOCK_TOKENS = 1 << 20
#: Bytes of distinct words that are scored together.
BLOCK_BYTES = 1 << 20
#: Weight of an escape for each kind of symbol seen after a word's first letters.
_ESCAPE = 0.25
#: Weight of an escape from the word before, seen n times: the first times n to the second.
_NEW_WORD, _NEW_WORD_GROWTH = 3.0, 0.8
#: Distinct words that a counting task holds before it passes them on.
_HELD_WORDS = 1_500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: The token after the last word of each text. No word holds a line break or a blank.
TEXT_END = b"\n"
_BLANK = 0x20


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learnt from: a seventh, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _hash(word: bytes) -> np.uint64:
    return texts.hashes(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0]


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = texts.runs(~texts.BLANK[data], at)
    return starts, ends, first, texts.hashes(data, starts, ends, texts.FOLDED)


COUNTED = "h long, word binary, n long, m long"


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a task's texts, lower-cased, with its hash and two counts.

    ``n`` counts it in the texts to ``learn`` from, ``m`` in all texts.
    """
    names = ["h", "word", "n", "m"]

    def flush() -> pa.RecordBatch:
        order = np.argsort(known.numbers)
        return pa.RecordBatch.from_arrays([pa.array(known.hashes[order].view(np.int64)), pa.concat_arrays(words), *map(pa.array, counts)], names=names)

    known, words, counts, ends = texts.Known(), [], np.zeros((2, 0), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        learn, row = batch["learn"].to_numpy(zero_copy_only=False), 0
        ends += [learn.sum(), len(learn)]
        for data, at in texts.slices(batch["text"]):
            starts, stops, first, hashed = _words(data, at)
            learnt = learn[row : row + len(at) - 1][texts.owners(first)]
            row += len(at) - 1
            found, sample, rank = texts.distinct(hashed)
            new = known.find(found) < 0
            words.append(texts.cut(_LOWER[data], starts[sample[new]], stops[sample[new]]))
            known.add(found[new])
            counts = np.concatenate([counts, np.zeros((2, int(new.sum())), np.int64)], 1)
            counts[:, known.find(found)] += [np.bincount(rank[learnt], minlength=len(found)), np.bincount(rank, minlength=len(found))]
            if len(known) > _HELD_WORDS:
                yield flush()
                known, words, counts = texts.Known(), [], np.zeros((2, 0), np.int64)
    if len(known):
        yield flush()
    if ends[1]:
        yield pa.RecordBatch.from_arrays([pa.array([_hash(TEXT_END).view(np.int64)]), pa.array([TEXT_END]), *(pa.array([k]) for k in ends)], names=names)


def _spelt(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words with a blank on both sides: the symbols, and of each symbol to predict
    its place, its distance from the blank before its word, and its word."""
    data, at = texts.flat(words)
    length = np.diff(at)
    out = np.full(len(data) + len(length) + 1, _BLANK, np.uint8)
    word = np.repeat(np.arange(len(length)), length)
    out[np.arange(len(data)) + word + 1] = data
    owner = np.repeat(np.arange(len(length)), length + 1)
    place = np.arange(1, len(out))
    return out.astype(np.uint64), place, place - (at[:-1] + np.arange(len(length)))[owner], owner


def _key(symbols: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    """The trie key of each symbol after ``order`` others: the order, then the bytes, oldest first."""
    key = np.full(len(place), order << 56, np.uint64)
    for back in range(order + 1):
        key |= symbols[place - back] << np.uint64(8 * back)
    return key


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each symbol follows each context of up to ``ORDER`` symbols of its word."""
    for batch in batches:
        symbols, place, depth, owner = _spelt(batch["word"])
        weight = batch["n"].to_numpy()[owner]
        for order in range(ORDER + 1):
            deep = depth >= order
            found, _, rank = texts.distinct(_key(symbols, place[deep], order))
            n = np.bincount(rank, weight[deep], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])


def _least_shared(counted: DataFrame, most: int) -> int:
    """The count ``m`` from which on rows are shared: ``most`` of them at most, and ties all or none."""
    total, least = 0, (1 << 63) - 1
    for m, rows in counted.groupBy("m").count().orderBy(F.desc("m")).limit(most).collect():
        total += rows
        if total > most:
            break
        least = m
    return least


@dataclass(frozen=True)
class Trie:
    """Log10 probabilities of a context trie with escapes and symbol exclusion.

    ``keys`` holds each context with a symbol, in order, and ``found`` the symbol's
    log-probability where the context is the longest one known. ``contexts`` holds the
    contexts alone. When a symbol is new there, coding escapes to the context without
    its oldest byte. The symbols of the longer context are excluded there: ``rest`` is
    the logarithm of what remains to share, ``count`` that of each entry's count.
    """

    keys: np.ndarray
    found: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray
    rest: np.ndarray
    escape_again: np.ndarray
    unseen: float

    @staticmethod
    def of(keys: np.ndarray, n: np.ndarray) -> Trie:
        """Build the trie from counts in which every entry's shorter contexts occur too."""
        order = np.argsort(keys)
        keys, n = keys[order], n[order].astype(np.float64)
        context = _context(keys)
        heads = np.flatnonzero(np.diff(context, prepend=~context[:1]) != 0)
        contexts, owner = context[heads], np.repeat(np.arange(len(heads)), np.diff(heads, append=len(keys)))
        kinds = np.diff(heads, append=len(keys))
        total = np.add.reduceat(n, heads) if len(heads) else n
        escaping = _escape_mass(keys, n, contexts, heads, total, kinds)
        whole = total + escaping
        up = np.minimum(np.searchsorted(keys, _shorter(keys)), max(len(keys) - 1, 0))
        deep = keys >> np.uint64(56) > 0
        excluded = np.bincount(owner, np.where(deep, n[up], 0), len(heads))
        parent = np.zeros(len(heads), np.int64)
        parent[owner] = owner[up]
        rest = np.log10(np.maximum(whole[parent] - excluded, escaping[parent]))
        return Trie(
            keys, np.log10(n) - np.log10(whole)[owner], np.log10(n), contexts, np.log10(escaping) - np.log10(whole),
            rest, np.log10(escaping[parent]) - rest, -float(np.log10(max(256 - (kinds[0] if len(kinds) else 0), 1))),
        )

    def score(self, symbols: np.ndarray, place: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol at ``place``, ``depth`` after the blank before its word."""
        total = np.zeros(len(place))
        state = np.full(len(place), -1)  # the context last escaped from
        left = np.arange(len(place))
        for order in range(ORDER, -1, -1):
            if not len(left):
                break
            asked = left[depth[left] >= order]
            key = _key(symbols, place[asked], order)
            entry, known = _find(self.keys, key)
            before = state[asked]
            fresh = before < 0
            hit = asked[known]
            total[hit] += np.where(fresh[known], self.found[entry[known]], self.count[entry[known]] - self.rest[before[known]])
            missed, before, fresh = asked[~known], before[~known], fresh[~known]
            at, exists = _find(self.contexts, _context(key[~known]))
            total[missed] += np.where(exists, np.where(fresh, self.escape[at], self.escape_again[before]), 0)
            state[missed] = np.where(exists, at, before)
            done = np.zeros(len(place), bool)
            done[hit] = True
            left = left[~done[left]]
        total[left] += self.unseen
        return total


def _escape_mass(keys: np.ndarray, n: np.ndarray, contexts: np.ndarray, heads: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """What escapes count for in each context, in units of its symbols' counts.

    How often a context with ``total`` symbols of ``kinds`` kinds meets a new one is
    estimated from all contexts of its order with one symbol more, by leaving each of
    their symbols out in turn: only those that occur once leave a kind less behind.
    """
    order = (contexts >> np.uint64(56)).astype(np.int64)
    if not len(heads):
        return np.zeros(0)
    single = np.add.reduceat((n == 1).astype(np.float64), heads)
    few = (total <= 255) & (kinds <= 255)
    cell = np.where(few, (order << 16) + (total.astype(np.int64) << 8) + kinds, 0)
    share = np.where(few, single / total, 0)
    size = (ORDER + 2) << 16
    new = np.bincount(np.where(few, np.maximum(cell - 257, 0), 0), share, size)
    old = np.bincount(np.where(few, np.maximum(cell - 256, 0), 0), few - share, size)
    chance = np.where(few, (new[cell] + 0.5 * kinds / (total + kinds)) / (new[cell] + old[cell] + 0.5), single / total)
    chance = np.clip(chance, 0.1 / (total + 1), 0.95)
    return total * chance / (1 - chance)


def _context(keys: np.ndarray) -> np.ndarray:
    """Keys without the symbol itself, in the same order as the keys."""
    return keys & ~np.uint64(0xFF)


def _shorter(keys: np.ndarray) -> np.ndarray:
    """Keys whose context lacks its oldest byte."""
    order = keys >> np.uint64(56)
    less = np.maximum(order, np.uint64(1)) - np.uint64(1)
    kept = (np.uint64(1) << (np.uint64(8) * (less + np.uint64(1)))) - np.uint64(1)
    return np.where(order > 0, less << np.uint64(56) | keys & kept, keys)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class Paths:
    """The paths of a block's words through the trie of all words.

    A node is what a word starts with, up to ``PREFIX`` bytes. An edge is a node with the
    symbol after it: ``count`` says how often it was learnt, ``short`` how likely the short
    contexts hold the symbol. ``edges`` and ``nodes`` are their hashes in order.
    """

    def __init__(self, model: Trie, words: pa.Array, n: np.ndarray):
        data, at = texts.flat(words)
        symbols, place, depth, self.owner = _spelt(words)
        short = model.score(symbols, place, depth)
        node = texts.hashes(data, at[self.owner], at[self.owner] + depth - 1)
        edge = np.append(node[1:], np.uint64(0))
        last = np.append(self.owner[1:] != self.owner[:-1], True)[: len(node)]
        edge = np.where(last, texts.mix(node + np.uint64(1)), edge[: len(node)])
        self.near = depth <= PREFIX + 1
        self.beyond = np.bincount(self.owner, np.where(self.near, 0, short), len(words))
        self.owner = self.owner[self.near]
        self.edges, sample, self.rank = texts.distinct(edge[self.near])
        self.count = np.bincount(self.rank, n[self.owner], len(self.edges))
        self.short = short[self.near][sample]
        self.nodes, _, self.node = texts.distinct(node[self.near][sample])

    def stats(self) -> list[np.ndarray]:
        """Of each node: how often it was learnt, with how many symbols, and their share in short contexts."""
        seen = self.count > 0
        return [np.bincount(self.node, x, len(self.nodes)) for x in (self.count, seen, np.where(seen, 10.0**self.short, 0))]


def shared_edges(model: Broadcast):
    """A group function: the edges of a block of words at nodes that other blocks may have too.

    Blocks are ranges of sorted words, so these nodes start a block's first or last word.
    """

    def run(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks()
        paths = Paths(model.value, words, table["n"].to_numpy())
        ends = pc.min_max(words).as_py()
        ends = Paths(model.value, pa.array([ends["min"], ends["max"]], words.type), np.zeros(2))
        kept = np.flatnonzero(np.isin(paths.nodes, ends.nodes)[paths.node])
        columns = [paths.nodes[paths.node[kept]].view(np.int64), paths.edges[kept].view(np.int64), paths.count[kept].astype(np.int64), paths.short[kept]]
        return pa.table([pa.repeat(table["block"][0], len(kept)), *map(pa.array, columns)], names=["block", "node", "edge", "n", "short"])

    return run


def word_scorer(model: Broadcast):
    """A group function: the log10 probability of each word of a block and the blank after it.

    Coding goes from the start of a word along known edges. At a new symbol it escapes to
    the short contexts, where the symbols known at the node are excluded, and stays there.
    The second table has the counts of edges and nodes that lie in several blocks.
    """

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        paths = Paths(model.value, table["word"].combine_chunks(), table["n"].to_numpy())
        total, kinds, share = paths.stats()
        edge = np.searchsorted(paths.edges, shared["edge"].to_numpy().view(np.uint64))
        paths.count[edge] = shared["n"].to_numpy()
        for values, name in ((total, "total"), (kinds, "kinds"), (share, "share")):
            values[paths.node[edge]] = shared[name].to_numpy()
        escape = np.maximum(kinds * _ESCAPE, 1e-9)
        whole, new = np.log10(total + escape), np.log10(escape) - np.log10(np.maximum(1 - share, 1e-9))
        known = np.log10(np.maximum(paths.count, 1)) - whole[paths.node]
        escaped = np.where(total > 0, new - whole, 0)[paths.node] + paths.short
        score = paths.beyond + np.bincount(paths.owner, np.where(paths.count > 0, known, escaped)[paths.rank], len(table))
        return pa.table([table["h"], table["n"], table["m"], pa.array(score)], names=["h", "n", "m", "score"])

    return run


def score_words(words: DataFrame) -> DataFrame:
    """The log10 probability of every distinct word, under a trie of all those with a count ``n``."""
    spark = words.sparkSession
    contexts = words.where("n > 0").select("word", "n").mapInArrow(count_contexts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    model = spark.sparkContext.broadcast(Trie.of(contexts["key"].to_numpy().view(np.uint64), contexts["n"].to_numpy()))

    size = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    stored = new_work_dir(spark, "word-blocks")
    words.repartitionByRange(int(size // BLOCK_BYTES) + 1, "word").withColumn("block", F.spark_partition_id()).write.parquet(stored)
    blocks = spark.read.schema(f"{COUNTED}, block int").parquet(stored)
    parts = new_work_dir(spark, "shared-edges")
    columns = "block int, node long, edge long, n long, short double"
    blocks.select("block", "word", "n").groupBy("block").applyInArrow(shared_edges(model), columns).write.parquet(parts)
    parts = spark.read.schema(columns).parquet(parts)

    edges = parts.groupBy("node", "edge").agg(F.sum("n").alias("n"), F.max("short").alias("short"))
    seen = F.col("n") > 0
    nodes = edges.groupBy("node").agg(F.sum("n").alias("total"), F.count_if(seen).alias("kinds"), F.sum(F.when(seen, F.pow(F.lit(10.0), "short")).otherwise(0.0)).alias("share"))
    shared = parts.select("block", "node", "edge").join(edges.select("edge", "n"), "edge").join(nodes, "node")
    scored = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(word_scorer(model), "h long, n long, m long, score double")
    kept = new_work_dir(spark, "word-scores")
    scored.write.parquet(kept)
    return spark.read.schema("h long, n long, m long, score double").parquet(kept)


def _neighbours(hashed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's hash with that of the token before it; a text follows the end of another."""
    end = _hash(TEXT_END)
    tokens = np.full(len(hashed) + len(first) - 1, end, np.uint64)
    tokens[np.arange(len(hashed)) + texts.owners(first)] = hashed
    return np.append(end, tokens)[: len(tokens)], tokens


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << np.uint64(17) | before >> np.uint64(47)) ^ word


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's hash with that of the token before it, and each text's first token plus the end."""
    before, word, size = [], [], [np.zeros(1, np.int64)]
    for chunk in column.chunks:
        for data, at in texts.slices(chunk):
            _, _, first, hashed = _words(data, at)
            for known, new in zip((before, word), _neighbours(hashed, first)):
                known.append(new)
            size.append(np.diff(first) + 1)
    return np.concatenate(before), np.concatenate(word), np.cumsum(np.concatenate(size))


def _part(hashed: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each hash falls into."""
    return (hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and each list's first one plus the end."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))


def _narrow(counts: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Lists of counts in a byte each, as most are small, and lists of those from 255 on."""
    high = counts >= 255
    return texts.pack(np.where(high, 255, counts).astype(np.uint8), first, pa.binary()), _lists(counts[high], np.append(0, np.cumsum(high))[first])


def _wide(low: pa.ChunkedArray, high: pa.ChunkedArray) -> np.ndarray:
    """All counts of ``_narrow`` lists."""
    counts = texts.flat(low.combine_chunks())[0].astype(np.int64)
    counts[counts == 255] = _flat(high)[0]
    return counts


ASKED = "block long, part long, pairs array<long>, low binary, high array<long>, words array<long>"
ANSWERED = "block long, part long, low binary, high array<long>, n array<long>, alone array<double>"


def pair_counter(common: Broadcast, parts: int):
    """A group function: a block's distinct pairs with their learnt counts, and its words that are not ``common``.

    They are in the order of their hashes, with a row for each range of these.
    """

    def run(table: pa.Table) -> pa.Table:
        before, word, first = _tokens(table["text"])
        learnt = np.repeat(table["learn"].to_numpy(), np.diff(first))
        pairs, _, rank = texts.distinct(_pair(before, word))
        n = np.bincount(rank[learnt], minlength=len(pairs))
        words = texts.distinct(word)[0]
        words = words[~_find(common.value[0], words)[1]]
        part = np.union1d(_part(pairs, parts), _part(words, parts))
        of_pairs, of_words = (np.append(np.searchsorted(_part(x, parts), part), len(x)) for x in (pairs, words))
        columns = pa.array(part.view(np.int64)), _lists(pairs.view(np.int64), of_pairs), *_narrow(n, of_pairs), _lists(words.view(np.int64), of_words)
        return pa.table([pa.repeat(table["block"][0], len(part)), *columns], names=["block", "part", "pairs", "low", "high", "words"])

    return run


def answer_blocks(asked: pa.Table, words: pa.Table) -> pa.Table:
    """The counts of all blocks' pairs in one range of hashes, and what is known of their rarer words."""
    (pairs, of_pairs), (wanted, of_words) = (_flat(asked[c]) for c in ("pairs", "words"))
    found, _, rank = texts.distinct(pairs)
    m = np.bincount(rank, _wide(asked["low"], asked["high"]), len(found)).astype(np.int64)[rank]
    order = np.argsort(words["h"].to_numpy())
    at = order[np.searchsorted(words["h"].to_numpy(), wanted, sorter=order)]
    columns = *_narrow(m, of_pairs), *(_lists(words[c].to_numpy()[at], of_words) for c in ("n", "score"))
    return pa.table([asked["block"], asked["part"], *columns], names=["block", "part", "low", "high", "n", "alone"])


SCORES = "n_tokens long, n_known long, logs double, score double"


def text_scorer(common: Broadcast):
    """A group function: the scores of a block's texts, from ``common`` words and the answers for the others and all pairs.

    After a word seen T times, a word that followed it m times has the probability
    (m + E * p) / (T + E), where p is its own and E the weight of an escape.
    """

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        before, word, first = _tokens(table["text"])
        _, sample, pair = texts.distinct(_pair(before, word))
        words, _, token = texts.distinct(word)
        answers = answers.sort_by("part")
        place, shared = _find(common.value[0], words)
        n, alone = np.zeros(len(words)), np.zeros(len(words))
        for values, known, name in ((n, common.value[1], "n"), (alone, common.value[2], "alone")):
            values[shared] = known[place[shared]]
            values[~shared] = _flat(answers[name])[0]
        escape = _NEW_WORD * np.maximum(n, 1) ** _NEW_WORD_GROWTH
        last, new = np.searchsorted(words, before[sample]), token[sample]
        m = _wide(answers["low"], answers["high"])
        followed = np.log(np.maximum(m, 1))
        escaped = np.log(escape[last]) + alone[new] * np.log(10)
        score = np.where(m > 0, np.logaddexp(followed, escaped), escaped) - np.log(n + escape)[last]
        columns = np.diff(first), texts.sums((n > 0)[token], first), texts.sums(np.log10(n + 1)[token], first), texts.sums(score[pair] / np.log(10), first)
        return pa.table([table["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_tokens", "n_known", "logs", "score"])

    return run


def _shared_words(common: pa.Table) -> Broadcast:
    """The hashes of ``common`` words in order, with their counts and scores alone."""
    order = np.argsort(common["h"].to_numpy().view(np.uint64))
    hashes, n, alone = (common[c].to_numpy()[order] for c in ("h", "n", "score"))
    return SparkSession.active().sparkContext.broadcast((hashes.view(np.uint64), n, alone))


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Score every document's whole text, learning from all that are not held out.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and one end.
    ``score`` is the log10 probability of the text. A word's first context is the word before
    it; an escape leads to a byte-context trie of all words learnt. There a symbol's context is
    what its word starts with; escapes lead to the last two bytes, then to fewer, and symbols
    already ruled out are excluded. ``base_score`` is
    that of single tokens with add-one smoothing. A null text is empty: it has the end
    alone. One row comes out per input row; a row without an id is learnt from.
    """
    spark = documents.sparkSession
    learn = ~held_out(F.col("doc_id"))
    counted = documents.select("text", learn.alias("learn")).mapInArrow(count_words, COUNTED)
    kept = new_work_dir(spark, "words")
    counted.groupBy("h").agg(F.first("word").alias("word"), F.sum("n").alias("n"), F.sum("m").alias("m")).write.parquet(kept)
    words = score_words(spark.read.schema(COUNTED).parquet(kept))
    total, distinct, tokens = words.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count_if(F.col("n") > 0), F.sum("m")))).first()
    least = _least_shared(words, SHARED_WORDS)
    common = _shared_words(words.where(F.col("m") >= least).toArrow())

    # Texts meet the counts of their pairs by blocks: a block asks once for each pair, and gets its answers in the same order.
    parts = tokens // max(SHARED_PAIRS, 1) + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(tokens // BLOCK_TOKENS + 1).cast("long"))
    blocks = documents.select("doc_id", "text", learn.alias("learn"), block.alias("block"))
    part = F.shiftrightunsigned(F.shiftrightunsigned("h", 32) * F.lit(parts).cast("long"), 32)
    rare = words.where(F.col("m") < least).select("h", "n", "score", part.alias("part"))
    asked = blocks.groupBy("block").applyInArrow(pair_counter(common, parts), ASKED)
    answers = asked.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(answer_blocks, ANSWERED)
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(text_scorer(common), f"doc_id {kind}, {SCORES}")
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
