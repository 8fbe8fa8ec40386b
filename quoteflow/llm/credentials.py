"""Secret scans: spans that known patterns find, and spans whose format a learnt automaton knows."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import texts
from quoteflow.session import materialize

#: Kinds of the known patterns in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex")
_WORDS = ("password", "passwd", "secret", "token", "api_?key")
_ANY_CASE = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in _WORDS)
_ASSIGN = re.compile(rf"""({_ANY_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""".encode())
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HINTS = (b"passw", b"secret", b"token", b"api")
_HEX = texts.byte_set((0x30, 0x39), (0x61, 0x66))
_CREDENTIAL = texts.LETTER | texts.byte_set((0x30, 0x39)) | np.isin(np.arange(256), list(b"+/_=-"))

#: Labelled credentials of each kind that are learnt from: those with the lowest hashes.
TRAINING_VALUES = 1500
#: Shortest run of credential characters that is scored.
MIN_CHARS = 16
#: Characters of credentials that also stand between a credential and a name or path.
_SEPARATORS = frozenset(b"+/_=-")


def _classes() -> np.ndarray:
    """Each character's class in formats: digits, a-f, g-z, A-F, G-Z, or itself."""
    kind = np.arange(256)
    for first, last in (("0", "9"), ("a", "f"), ("g", "z"), ("A", "F"), ("G", "Z")):
        kind[ord(first) : ord(last) + 1] = ord(first)
    return kind


CLASS = _classes()
CLASS_SIZE = np.bincount(CLASS, minlength=256)
END = -1


@dataclass
class Format:
    """A probabilistic automaton over character classes, and the least score of its kind."""

    steps: list[dict[int, tuple[int, float]]]
    least: float = -math.inf

    def score(self, value: bytes) -> float:
        """The mean natural log-probability of a value's characters and end."""
        state, total = 0, 0.0
        for byte in value:
            kind = int(CLASS[byte])
            if kind not in self.steps[state]:
                return -math.inf
            state, log_p = self.steps[state][kind]
            total += log_p - math.log(CLASS_SIZE[kind])
        return (total + self.steps[state].get(END, (0, -10.0))[1]) / (len(value) + 1)

    def parts(self, value: bytes, free: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The parts of ``value`` between separators that reach the least score, by how much, with start and end.

        A part has ``MIN_CHARS`` characters or more, letters and digits among them, and only
        ``free`` ones. All starts are followed at once. Of those that are in one state, with
        the same still to come, the best goes on, so the time grows with the length only.
        """
        alive: dict[tuple[int, int, bool, bool], tuple[float, int]] = {}
        for place in range(len(value) + 1):
            if place == len(value) or value[place] in _SEPARATORS:
                for (state, length, digit, letter), (gain, first) in alive.items():
                    gain += self.steps[state].get(END, (0, -10.0))[1] - self.least
                    if length == MIN_CHARS and digit and letter and gain >= 0:
                        yield gain / (place - first + 1), first, place
            if place == len(value):
                break
            if not free[place]:
                alive = {}
                continue
            if place == 0 or value[place - 1] in _SEPARATORS:
                alive[0, 0, False, False] = (0.0, place)
            kind, moved = int(CLASS[value[place]]), {}
            is_digit, is_letter = kind == 0x30, bool(texts.LETTER[kind])
            for (state, length, digit, letter), (gain, first) in alive.items():
                if kind in self.steps[state]:
                    then, log_p = self.steps[state][kind]
                    key = (then, min(length + 1, MIN_CHARS), digit or is_digit, letter or is_letter)
                    moved[key] = max(moved.get(key, (-math.inf, 0)), (gain + log_p - math.log(CLASS_SIZE[kind]) - self.least, first))
            alive = moved


def infer(values: list[bytes], alpha: float = 0.01) -> Format:
    """Merge the compatible states of the values' prefix tree (state merging by frequency).

    Two states are compatible when, by Hoeffding's bound at ``alpha``, the shares of each
    next class and of the end may be equal, and so for all states that they lead to.
    """
    edges: list[dict[int, int]] = [{}]
    visits, ends = [0], [0]
    for value in values:
        node = 0
        visits[0] += 1
        for kind in CLASS[np.frombuffer(value, np.uint8)].tolist():
            if kind not in edges[node]:
                edges[node][kind] = len(edges)
                edges.append({})
                visits.append(0)
                ends.append(0)
            node = edges[node][kind]
            visits[node] += 1
        ends[node] += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if differ(ends[a], visits[a], ends[b], visits[b]):
                return False
            for kind in edges[a].keys() | edges[b].keys():
                x, y = edges[a].get(kind), edges[b].get(kind)
                if differ(visits[x] if x is not None else 0, visits[a], visits[y] if y is not None else 0, visits[b]):
                    return False
                if x is not None and y is not None and x != y:
                    todo.append((x, y))
        return True

    def fold(a: int, b: int) -> None:
        """Add the subtree of ``b`` to state ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            visits[a] += visits[b]
            ends[a] += ends[b]
            for kind, y in edges[b].items():
                if kind in edges[a]:
                    todo.append((edges[a][kind], y))
                else:
                    edges[a][kind] = y

    kept, frontier = [0], [(0, kind) for kind in sorted(edges[0])]
    while frontier:
        frontier.sort(key=lambda x: -visits[edges[x[0]][x[1]]])
        parent, kind = frontier.pop(0)
        node = edges[parent][kind]
        if node in kept:
            continue
        match = next((state for state in kept if compatible(state, node)), None)
        if match is None:
            kept.append(node)
        else:
            edges[parent][kind] = match
            fold(match, node)
        known = set(kept)
        frontier = [(state, k) for state in kept for k in sorted(edges[state]) if edges[state][k] not in known]
    number = {state: k for k, state in enumerate(kept)}
    passed: list[dict[int, int]] = [defaultdict(int) for _ in kept]
    for value in values:
        state = 0
        for kind in CLASS[np.frombuffer(value, np.uint8)].tolist():
            passed[number[state]][kind] += 1
            state = edges[state][kind]
        passed[number[state]][END] += 1
    steps = []
    for state, out in zip(kept, passed, strict=True):
        total = sum(out.values())
        steps.append({k: (number[edges[state][k]] if k != END else 0, math.log(n / total)) for k, n in out.items()})
    learnt = Format(steps)
    scores = sorted(learnt.score(v) for v in values)
    learnt.least = scores[len(scores) // 100] if scores else math.inf
    return learnt


def known_spans(data: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int, bytes]]:
    """The known patterns' matches in a slice: text, start, end (bytes in the slice), kind, credential.

    An assignment needs a value of 6 characters or more, an access key 20 in all, and a
    run of lower-case hexadecimal digits 24.
    """
    raw, found = data.tobytes(), []
    starts, ends, _ = texts.runs(_HEX[data], at)
    long = np.flatnonzero(ends - starts >= 24)
    owner = np.searchsorted(at, starts[long], "right") - 1
    found += [(k, a, b, 2, raw[a:b]) for k, a, b in zip(owner.tolist(), starts[long].tolist(), ends[long].tolist(), strict=True)]
    for pattern, kind, hints, text in ((_ASSIGN, 0, _HINTS, raw.lower()), (_ACCESS, 1, (b"AKIA",), raw)):
        hit = set()
        for hint in hints:
            place = text.find(hint)
            while place >= 0:
                hit.add(k := int(np.searchsorted(at, place, "right")) - 1)
                place = text.find(hint, int(at[k + 1]))
        for k in hit:
            for match in pattern.finditer(raw, int(at[k]), int(at[k + 1])):
                value = match[2] if kind == 0 else match[0]
                if len(value) >= (20 if kind else 6):
                    found.append((k, match.start(), match.end(), kind, value))
    return found


def learnt_spans(data: np.ndarray, at: np.ndarray, known: list, formats: dict[str, Format]) -> list[tuple[int, int, int, int, bytes]]:
    """Further runs of credential characters, or parts of them, whose score reaches that of some kind.

    A run has ``MIN_CHARS`` characters or more, with letters and digits among them, and
    touches no known span. Where the whole run is none, its parts between separators are
    tried, as in ``NAME=VALUE`` and ``/path/VALUE``; of parts that overlap, the best counts.
    The kind is ``len(KINDS)`` plus the place of the best format.
    """
    starts, ends, _ = texts.runs(_CREDENTIAL[data], at)
    long = np.flatnonzero(ends - starts >= MIN_CHARS)
    if not len(long) or not formats:
        return []
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    letters = np.concatenate([[0], np.cumsum(texts.LETTER[data])])
    taken = np.zeros(len(data) + 1, np.int64)
    for _, a, b, _, _ in known:
        taken[a] += 1
        taken[b] -= 1
    free = np.cumsum(taken)[:-1] == 0
    inside = np.concatenate([[0], np.cumsum(~free)])
    a, b = starts[long], ends[long]
    mixed = (digits[b] > digits[a]) & (letters[b] > letters[a])
    raw, found = data.tobytes(), []
    for first, last in zip(a[mixed].tolist(), b[mixed].tolist(), strict=True):
        value, hits = raw[first:last], []
        if inside[last] == inside[first]:
            hits = [(score, 0, len(value), kind) for kind, f in formats.items() if (score := f.score(value) - f.least) >= 0]
        if not hits and not _SEPARATORS.isdisjoint(value):
            hits = [(*part, kind) for kind, f in formats.items() for part in f.parts(value, free[first:last])]
        owner, used = int(np.searchsorted(at, first, "right")) - 1, []
        for _, start, end, kind in sorted(hits, key=lambda x: -x[0]):
            if all(end <= x or y <= start for x, y in used):
                used.append((start, end))
                found.append((owner, first + start, first + end, len(KINDS) + KINDS.index(kind), value[start:end]))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def _scanner(formats: Broadcast | None):
    """A column function: all spans of each text, in characters, by start and kind."""

    def scan(column: pa.Array) -> pa.Array:
        names = [*KINDS, *(f"{k}-like" for k in KINDS)]
        out = []
        for data, at in texts.slices(column):
            spans = known_spans(data, at)
            if formats is not None:
                spans += learnt_spans(data, at, spans, formats.value)
            by_text = defaultdict(list)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if spans else None
            for k, a, b, kind, value in sorted(spans, key=lambda x: (x[0], x[1], x[3])):
                base = points[at[k]]
                by_text[k].append({"kind": names[kind], "start": int(points[a] - base), "end": int(points[b] - base), "value": value.decode()})
            out += [by_text.get(k, []) for k in range(len(at) - 1)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        return pa.array(out, kind)

    return F.arrow_udf(scan, SPANS)


def learn_formats(documents: DataFrame, values: int = TRAINING_VALUES) -> dict[str, Format]:
    """Infer a format for each kind from at most ``values`` distinct credentials in the documents.

    The known patterns label them. Copies count once, and the sample does not depend on
    the order of rows. A kind with fewer than 20 credentials gets no format.
    """
    found = materialize(documents.select(F.explode(_scanner(None)("text")).alias("s")).select("s.kind", "s.value").distinct())
    formats = {}
    for kind in KINDS:
        chosen = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(values).collect()
        if len(chosen) >= 20:
            formats[kind] = infer(sorted(row["value"].encode() for row in chosen))
    return formats


def find_secrets(documents: DataFrame) -> DataFrame:
    """All secrets in each document's whole text, as ``spans`` with kind, characters and value.

    The kinds ``assign``, ``access`` and ``hex`` come from known patterns, the kinds that
    end with ``-like`` from the formats learnt. One row comes out per input row, repeated
    rows and null ids included; a null text has no spans. Other columns are not read.
    """
    formats = documents.sparkSession.sparkContext.broadcast(learn_formats(documents))
    return documents.select("doc_id", _scanner(formats)("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_digests(documents: DataFrame) -> DataFrame:
    """The number of known secrets of each kind, their checksum, and all spans as text."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    counts = [_number(spans, kind).alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(documents).select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(spans).alias("spans"))
