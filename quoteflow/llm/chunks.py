"""Tokenizer ids by content-defined chunks: every distinct chunk is encoded once."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from quoteflow.llm import texts

#: Chunks that one Python worker remembers; beyond it, it starts afresh.
CAPACITY = 1_000_000
#: Chunks that the tokenizer gets at a time. Its results are some hundred times as large as their ids.
_TOGETHER = 2000


def _after_unicode_blank(data: np.ndarray) -> np.ndarray:
    """Whether the character before each byte may be white space outside ASCII.

    Those are U+0085 and U+00A0 (lead byte C2) and some that begin with E1 to E3.
    """
    found = np.zeros(len(data), bool)
    found[2:] = (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
    found[3:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    return found


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON text, and what chunking has to know of it.

    ``special`` are the strings of its added tokens. ``keeps_blanks`` is false if white
    space only separates words, ``lower_case`` true if letters are lower-cased.
    """

    content: str
    special: tuple[bytes, ...]
    keeps_blanks: bool
    lower_case: bool


class ChunkEncoder:
    """Encodes texts as the tokenizer does, from the ids of chunks it has met before.

    A chunk starts where white space follows other characters, or where a letter meets
    ASCII punctuation: places found from the bytes around them alone, so that equal
    passages fall into equal chunks in all documents. A rolling hash names each chunk.
    Tokens never span such a join, so ids can be put side by side. Two kinds of joins
    are not proven and are repaired by encoding both sides as one chunk: those after
    white space outside ASCII, and all in a text that holds a special token's string.
    """

    def __init__(self, file: TokenizerFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(file.content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special, self.keeps_blanks = file.special, file.keeps_blanks
        self.table = texts.FOLDED if file.lower_case else texts.EXACT
        self._forget()

    def _forget(self) -> None:
        self.known = texts.Known()
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _chunks(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each chunk's start, end and hash, and each text's first chunk."""
        blank, letter, mark = texts.BLANK[data], texts.LETTER[data], texts.PUNCTUATION[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
        inside = ~blank
        if self.keeps_blanks:
            cuts[1:] |= blank[1:] & ~blank[:-1]
            cuts &= ~_after_unicode_blank(data)
            inside = np.ones(len(data), bool)
        raw, whole = data.tobytes(), []
        for content in self.special:
            found = raw.find(content)
            while found >= 0:
                text = int(np.searchsorted(at, found, "right"))
                inside[at[text - 1] : at[text]] = True
                cuts[at[text - 1] : at[text]] = False
                whole.append(at[text - 1])
                found = raw.find(content, int(at[text]))
        starts, ends, first = texts.runs(inside, at, cuts)
        hashed = texts.hashes(data, starts, ends, self.table)
        if whole:  # special tokens are spelt exactly
            own = np.isin(starts, whole)
            hashed[own] = texts.mix(texts.hashes(data, starts[own], ends[own]))
        return starts, ends, hashed, first

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashed: np.ndarray) -> None:
        raw, count, ids = data.tobytes(), [], [self.ids]
        for k in range(0, len(hashed), _TOGETHER):
            places = zip(starts[k : k + _TOGETHER].tolist(), ends[k : k + _TOGETHER].tolist(), strict=True)
            lists = [x.ids for x in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in places], add_special_tokens=False)]
            count += map(len, lists)
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        count = np.array(count, np.int64)
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate(ids)
        self.start, self.count = np.concatenate([self.start, start]), np.concatenate([self.count, count])
        self.known.add(hashed)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after the other, and each text's first one."""
        starts, ends, hashed, first = self._chunks(data, at)
        distinct, sample, rank = texts.distinct(hashed)
        if len(self.known) > CAPACITY:
            self._forget()
        if (missing := self.known.find(distinct) < 0).any():
            at_new = sample[missing]
            self._learn(data, starts[at_new], ends[at_new], distinct[missing])
        entry = self.known.find(distinct)[rank]
        count = self.count[entry]
        total = np.concatenate([[0], np.cumsum(count)])
        from_pool = np.repeat(self.start[entry] - total[:-1], count) + np.arange(total[-1])
        return self.ids[from_pool], total[first]


@lru_cache(maxsize=1)
def encoder(file: TokenizerFile) -> ChunkEncoder:
    """The encoder of a tokenizer, one for each Python worker."""
    return ChunkEncoder(file)


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a tokenizer file. Tasks get its text, never the path."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    parsed = json.loads(content)
    normalizer = json.dumps(parsed.get("normalizer"))
    special = tuple(x["content"].encode() for x in parsed.get("added_tokens", []))
    return TokenizerFile(content, special, '"Replace"' not in normalizer, '"Lowercase"' in normalizer)
