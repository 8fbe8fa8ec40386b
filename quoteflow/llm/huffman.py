"""Canonical length-limited Huffman codes over token ids, on whole NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code in bits; enough for 262,144 distinct ids.
MAX_BITS = 18
#: Ids between two bit-offset checkpoints.
STEP = 256


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """The bits of each id's code by package-merge; 0 for ids that never occur.

    No prefix code with codes of at most ``most`` bits has a smaller total.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} distinct ids need codes of more than {most} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(most):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        merged = both[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:taken].sum())
        lengths[used[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


@dataclass(frozen=True)
class Code:
    """Codes by id, and the decoding table: by the next ``MAX_BITS`` bits, the id."""

    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray

    @staticmethod
    def of(lengths: np.ndarray) -> Code:
        """The canonical code: shorter codes first, then smaller ids."""
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        room = np.int64(1) << (MAX_BITS - lengths[used].astype(np.int64))
        codes = np.zeros(len(lengths), np.uint32)
        codes[used] = (np.cumsum(room) - room) >> (MAX_BITS - lengths[used].astype(np.int64))
        table = np.zeros(1 << MAX_BITS, np.uint32)
        table[: room.sum()] = np.repeat(used, room)
        return Code(lengths, codes, table)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of bits, one for each text and each beginning with a byte of its own.

        Returns the bytes, each block's first byte, the bit offset within its block of
        every ``STEP``-th id, and each block's first such offset.
        """
        bits = self.lengths[ids].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(bits)])
        start = np.concatenate([[0], np.cumsum((np.diff(total[first]) + 7) // 8)])
        count = np.diff(first)
        within = total[:-1] - np.repeat(total[first[:-1]], count)
        place = within + 8 * np.repeat(start[:-1], count)
        # All bits that begin in one 32-bit word, as a sum of 64-bit values, reach into the next at most.
        value = self.codes[ids].astype(np.uint64) << (64 - bits - (place & 31)).astype(np.uint64)
        word = place >> 5
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        joined = np.add.reduceat(value, heads) if len(heads) else value
        out = np.zeros(start[-1] // 4 + 2, np.uint64)
        out[word[heads]] = joined >> np.uint64(32)
        out[word[heads] + 1] += joined & np.uint64(0xFFFFFFFF)
        marked = (np.arange(len(ids)) - np.repeat(first[:-1], count)) % STEP == 0
        marks = np.concatenate([[0], np.cumsum((count + STEP - 1) // STEP)])
        return out.astype(">u4").view(np.uint8)[: start[-1]], start, within[marked], marks

    def decode(self, data: np.ndarray, start: np.ndarray, offsets: np.ndarray, marks: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The ids of all blocks. All checkpoints advance together, one id at a time."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        place = offsets + 8 * np.repeat(start[:-1], np.diff(marks))
        order = np.arange(len(offsets)) - np.repeat(marks[:-1], np.diff(marks))
        left = np.minimum(np.repeat(count, np.diff(marks)) - order * STEP, STEP)
        to = np.cumsum(left) - left
        ids = np.zeros(int(left.sum()), np.uint32)
        for k in range(STEP):
            if not (live := left > k).all():
                place, to, left = place[live], to[live], left[live]
            if not len(place):
                break
            found = self.table[(ahead[place >> 3] << (place & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
            ids[to + k] = found
            place = place + self.lengths[found]
        return ids
