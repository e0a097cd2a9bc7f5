"""Secrets in texts: fixed patterns, and formats learned from the credentials that the corpus itself labels.

Values that stand behind words such as ``password:`` and keys of known forms are labelled
credentials.  From each label's values a probabilistic automaton is inferred: the values
form a prefix tree with counts, and states whose continuations don't differ by more than
chance are merged.  Other long tokens give one more automaton, for everything else.  A
candidate anywhere in a text is a secret if a credential format explains it far better.
"""

from __future__ import annotations

import heapq
import math
import re
import string
import zlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns in the order of their kinds: kind, pattern, group that holds the value, its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "format"  # kind of the spans that only a learned format finds
KINDS = (*(kind for kind, *_ in PATTERNS), LEARNED)

SAMPLE_VALUES = 2000  # values per label that its format is learned from, at most: those with the smallest hashes
MIN_CHARS = 16  # of a candidate
MIN_RATIO = 3.0  # natural logarithm of how much better a credential format must explain a candidate than the rest does

_ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_.=-"
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, *"+/_.=-")
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_CHARS},}}")
_OTHER = "other"
_LABELS = "label string, hash long, value string"
_PARTS = 64

# How state merging tells chance from difference.
_CONFIDENCE = math.sqrt(0.5 * math.log(2 / 0.001))
_FEW = 12  # a state seen fewer times says nothing against a merge


def _matches(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of the patterns' matches; those of one kind don't overlap."""
    for kind, pattern, group, least in PATTERNS:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield match.start(), match.end(), kind, match[group]


def _candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Long tokens, without full stops around them, that touch none of the spans ``taken`` (sorted by start)."""
    k, reach = 0, 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while text[start] == "." and start < end - 1:
            start += 1
        while text[end - 1] == "." and start < end - 1:
            end -= 1
        while k < len(taken) and taken[k][0] < end:
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= start and end - start >= MIN_CHARS:
            yield start, end


class Automaton:
    """States with the probabilities of each next character and of the end, inferred from sample values."""

    def __init__(self, values: list[str]):
        self.seen, self.ends, self.flow, self.next = [0], [0], [{}], [{}]
        for value in values:
            self._add(value)
        self._merge()

    def _add(self, value: str) -> None:
        state = 0
        for char in value:
            self.seen[state] += 1
            self.flow[state][char] = self.flow[state].get(char, 0) + 1
            if char not in self.next[state]:
                self.next[state][char] = len(self.seen)
                for column, empty in ((self.seen, 0), (self.ends, 0), (self.flow, {}), (self.next, {})):
                    column.append(empty)
            state = self.next[state][char]
        self.seen[state] += 1
        self.ends[state] += 1

    def _alike(self, known: int, new: int) -> bool:
        """Whether two states, and the states after them, differ by no more than chance."""
        pairs = [(known, new)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            if min(n, m) < _FEW:
                continue
            bound = _CONFIDENCE * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for char in self.flow[a].keys() | self.flow[b].keys():
                if abs(self.flow[a].get(char, 0) / n - self.flow[b].get(char, 0) / m) > bound:
                    return False
                if char in self.next[a] and char in self.next[b]:
                    pairs.append((self.next[a][char], self.next[b][char]))
        return True

    def _fold(self, known: int, new: int) -> list[tuple[int, str]]:
        """Add a tree of states to another state; returns the places where branches of the tree were hung in whole."""
        grown, pairs = [], [(known, new)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for char, child in self.next[b].items():
                self.flow[a][char] = self.flow[a].get(char, 0) + self.flow[b][char]
                if char in self.next[a]:
                    pairs.append((self.next[a][char], child))
                else:
                    self.next[a][char] = child
                    grown.append((a, char))
        return grown

    def _merge(self) -> None:
        """Settle states from the root on: each new one joins the first that it is like (its parent first), or stays."""
        settled = {0: None}
        edges = deque((0, char) for char in sorted(self.next[0]))
        while edges:
            parent, char = edges.popleft()
            state = self.next[parent][char]
            if state in settled:
                continue
            for known in (parent, *reversed(settled)):
                if self._alike(known, state):
                    self.next[parent][char] = known
                    edges.extend(edge for edge in self._fold(known, state) if edge[0] in settled)
                    break
            else:
                settled[state] = None
                edges.extend((state, c) for c in sorted(self.next[state]))
        self.states = list(settled)

    def table(self) -> list[tuple[list[float], list[int], float]]:
        """Per state: log-probability and next state for each character of the alphabet, and log-probability of the end.

        Characters that a state hasn't seen get a share of what it saw of their class, and lead where the most frequent one does."""
        number = {state: k for k, state in enumerate(self.states)}
        rows = []
        for state in self.states:
            flow, after, n = self.flow[state], self.next[state], self.seen[state]
            usual = number[after[max(flow, key=lambda c: (flow[c], c))]] if flow else number[state]
            logs, targets = [0.0] * len(_ALPHABET), [usual] * len(_ALPHABET)
            for chars in _CLASSES:
                inside = {c: flow[c] for c in chars if c in flow}
                share = (sum(inside.values()) + 0.1) / (n + 1) / len(chars)
                lead = number[after[max(inside, key=lambda c: (inside[c], c))]] if inside else usual
                for c in chars:
                    k = _ALPHABET.index(c)
                    logs[k] = math.log((flow.get(c, 0) + share) / (n + 1))
                    targets[k] = number[after[c]] if c in after else lead
            rows.append((logs, targets, math.log((self.ends[state] + 0.1) / (n + 1))))
        return rows


def log_likelihood(value: str, table: list[tuple[list[float], list[int], float]]) -> float:
    total, row = 0.0, table[0]
    for k in map(_ALPHABET.index, value):
        total += row[0][k]
        row = table[row[1][k]]
    return total + row[2]


def _smallest(rows: set[tuple[int, str]]) -> list[tuple[int, str]]:
    return heapq.nsmallest(SAMPLE_VALUES, rows)


def _hash(value: str) -> int:
    return zlib.crc32(value.encode()) << 31 | zlib.crc32(value[::-1].encode()) >> 1


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's share of the sample: per label, the values with the smallest hashes."""
    found: dict[str, set[tuple[int, str]]] = {}
    for batch in batches:
        for text in batch.column(0):
            text, taken = text.as_py() or "", []
            for start, end, kind, value in _matches(text):
                taken.append((start, end))
                if len(value) >= MIN_CHARS and _CANDIDATE.fullmatch(value):
                    found.setdefault(kind, set()).add((_hash(value), value))
            for start, end in _candidates(text, sorted(taken)):
                found.setdefault(_OTHER, set()).add((_hash(text[start:end]), text[start:end]))
            for label, values in found.items():
                if len(values) > 4 * SAMPLE_VALUES:
                    found[label] = set(_smallest(values))
    rows = [(label, *row) for label, values in found.items() for row in _smallest(values)]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.string()))],
                                     names=["label", "hash", "value"])


def _thin(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.drop_duplicates("value").nsmallest(SAMPLE_VALUES, ["hash"])


def _infer(rows: pd.DataFrame) -> pd.DataFrame:
    table = Automaton(_thin(rows).sort_values(["hash", "value"])["value"].tolist()).table()
    return pd.DataFrame({"label": rows["label"].iloc[0], "state": range(len(table)), "logs": [r[0] for r in table],
                         "targets": [r[1] for r in table], "end": [r[2] for r in table]})


Formats = dict[str, list[tuple[list[float], list[int], float]]]


def learn_formats(docs: DataFrame, examples: DataFrame | None = None) -> Formats:
    """The automaton of each label's credentials and of all other long tokens, from the column ``text`` of all documents.

    ``examples`` may add known credentials (``label``, ``value``); values shorter than ``MIN_CHARS`` or with characters
    that no candidate has are left out.  An automaton comes from at most ``SAMPLE_VALUES`` different values, so the result is small.
    """
    values = docs.select(F.col("text").cast("string")).mapInArrow(_sample, _LABELS)
    if examples is not None:
        sound = F.col("value").rlike(f"^{_CANDIDATE.pattern}$")
        values = values.unionByName(examples.filter(sound).select(F.col("label").cast("string"), F.crc32("value").alias("hash"), "value"))
    thinned = values.groupBy("label", (F.col("hash") % _PARTS).alias("part")).applyInPandas(lambda rows: _thin(rows)[["label", "hash", "value"]], _LABELS)
    states = thinned.groupBy("label").applyInPandas(_infer, "label string, state int, logs array<double>, targets array<int>, end double")
    formats: Formats = {}
    for row in sorted(states.collect(), key=lambda r: (r["label"], r["state"])):
        formats.setdefault(row["label"], []).append((row["logs"], row["targets"], row["end"]))
    return formats


def find_secrets(text: str | Column, formats: Formats) -> Column:
    """Spans of a whole text by start, then kind as in ``KINDS``: ``kind``, ``start``, ``end`` (code points, end exclusive), ``score``.

    Matches of ``PATTERNS`` are always found, with a null score.  Other candidates are ``format`` spans, scored by the logarithm
    of how much better the best credential format explains them than the automaton of other tokens; they never overlap a match.
    Null and empty texts have no spans.  Without a learned credential format there are matches only.
    """
    usual = formats.get(_OTHER) or Automaton([]).table()
    credentials = [table for label, table in formats.items() if label != _OTHER]

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            found = [(start, end, KINDS.index(kind), None) for start, end, kind, _ in _matches(text)]
            if credentials:
                for start, end in _candidates(text, sorted(span[:2] for span in found)):
                    value = text[start:end]
                    score = max(log_likelihood(value, table) for table in credentials) - log_likelihood(value, usual)
                    if score >= MIN_RATIO:
                        found.append((start, end, len(KINDS) - 1, score))
            found.sort(key=lambda span: (span[0], span[2]))
            out.append([{"kind": KINDS[kind], "start": start, "end": end, "score": score} for start, end, kind, score in found])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))

    return spans((F.col(text) if isinstance(text, str) else text).cast("string"))
