"""Token counts: greedy longest-match word pieces counted in one pass, without building them."""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.llm.bpe import byte_characters
from quoteflow.llm.chunks import read_tokenizer

#: The symbol after each word's last byte, and the number of symbols.
WORD_END, SYMBOLS = 256, 257
#: When no more words than these are left to read, they are read one by one.
_FEW_WORDS = 100


@dataclass(frozen=True)
class Automaton:
    """A vocabulary trie with failure links.

    ``edges`` holds each edge as ``node * SYMBOLS + symbol`` in ascending order, and
    ``targets`` the node it leads to. When a node has no edge for the next symbol, the
    longest pieces that it has surely read are popped: ``popped`` of them, after which
    reading goes on at node ``link``. The root (0) has no link (-1).
    """

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray

    @staticmethod
    def of(pieces: list[tuple[int, ...]]) -> Automaton:
        """Build the automaton of a vocabulary of symbol sequences."""
        children: list[dict[int, int]] = [{}]
        final = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                node = children[node][symbol]
            final[node] = True
        link, popped = np.full(len(children), -1), np.zeros(len(children), np.int64)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in children[parent].items():
                queue.append(node)
                if final.get(node):
                    link[node], popped[node] = 0, 1
                    continue
                back, count = link[parent], popped[parent]
                while back >= 0 and symbol not in children[back]:
                    back, count = link[back], count + popped[back]
                if back >= 0:
                    link[node], popped[node] = children[back][symbol], count
        edges = [(node * SYMBOLS + symbol, to) for node, out in enumerate(children) for symbol, to in out.items()]
        table = np.array(sorted(edges), np.int64).reshape(-1, 2)
        return Automaton(table[:, 0], table[:, 1], link, popped)

    def _next(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        if not len(self.edges):
            return np.full(len(node), -1)
        wanted = node * SYMBOLS + symbol
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[at] == wanted, self.targets[at], -1)

    @cached_property
    def _lookups(self) -> tuple[dict[int, int], list[int], list[int]]:
        return dict(zip(self.edges.tolist(), self.targets.tolist())), self.link.tolist(), self.popped.tolist()

    def _finish(self, rest: bytes, node: int, total: int) -> int:
        """The pieces of one word whose first bytes led to ``node`` with ``total`` pieces popped."""
        edges, link, popped = self._lookups
        for symbol in chain(rest, (WORD_END,)):
            while (to := edges.get(node * SYMBOLS + symbol)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = to
        while node > 0:
            total += popped[node]
            node = link[node]
        return total if node == 0 else 1

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The pieces of each word; a word that pieces cannot cover counts as one.

        All words advance together, one symbol at a time, until only the longest are left.
        """
        total, node = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        live, length = np.arange(len(starts)), ends - starts
        for step in range(int(length.max(initial=-1)) + 1):
            live = live[length[live] >= step]
            if len(live) <= _FEW_WORDS:
                for word in live:
                    total[word] = self._finish(data[starts[word] + step : ends[word]].tobytes(), int(node[word]), int(total[word]))
                node[live] = 0
                break
            at = starts[live] + step
            last = length[live] == step
            symbol = np.where(last, np.int64(WORD_END), data[np.minimum(at, len(data) - 1)])
            to = self._next(node[live], symbol)
            stuck = np.flatnonzero(to < 0)
            while len(stuck):
                words = live[stuck]
                total[words] += self.popped[node[words]]
                node[words] = self.link[node[words]]
                lost = node[words] < 0
                total[words[lost]], length[words[lost]] = 1, -1
                stuck = stuck[~lost]
                to[stuck] = self._next(node[live[stuck]], symbol[stuck])
                stuck = stuck[to[stuck] < 0]
            going = length[live] >= 0
            live, to = live[going], to[going]
            node[live] = to
        rest = np.flatnonzero((length >= 0) & (node > 0))
        while len(rest):
            total[rest] += self.popped[node[rest]]
            node[rest] = self.link[node[rest]]
            lost = node[rest] < 0
            total[rest[lost]] = 1
            rest = rest[node[rest] > 0]
        return total


def word_pieces(tokenizer: str, end: str = "</w>") -> list[tuple[int, ...]]:
    """A byte-level vocabulary as symbol sequences; ``end`` marks pieces that end a word."""
    to_byte = byte_characters()
    pieces = []
    for piece in json.loads(tokenizer)["model"]["vocab"]:
        inner = piece.removesuffix(end) if piece != end else piece
        if inner and all(c in to_byte for c in inner):
            pieces.append((*(to_byte[c] for c in inner), *[WORD_END] * (inner != piece)))
    return pieces


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_SOLID = texts.LETTER | texts.byte_set((0x30, 0x39), (0x80, 0xFF))


def piece_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the greedy longest-match word pieces of each document's whole text.

    The text is lower-cased (A-Z). Words are runs of letters, digits and non-ASCII
    characters, or runs of other visible characters. Returns ``doc_id``, ``n_words`` and
    ``n_pieces``, one row per input row; a null or empty text has none of either.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Automaton.of(word_pieces(read_tokenizer(tokenizer_path).content)))

    def run(column: pa.Array) -> pa.Array:
        out: dict[str, list[np.ndarray]] = {"n_words": [], "n_pieces": []}
        for data, at in texts.slices(column):
            solid = _SOLID[data]
            cuts = np.zeros(len(data), bool)
            cuts[1:] = solid[1:] != solid[:-1]
            starts, ends, first = texts.runs(~texts.BLANK[data], at, cuts)
            _, sample, rank = texts.distinct(texts.hashes(data, starts, ends, texts.FOLDED))
            pieces = shared.value.count(_LOWER[data], starts[sample], ends[sample])[rank]
            out["n_words"].append(np.diff(first))
            out["n_pieces"].append(texts.sums(pieces, first))
        return texts.struct(out, {"n_words": pa.int64(), "n_pieces": pa.int64()})

    return documents.select("doc_id", F.arrow_udf(run, "n_words long, n_pieces long")("text").alias("x")).select("doc_id", "x.*")
