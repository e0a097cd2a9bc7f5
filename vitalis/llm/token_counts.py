"""Token counts of whole texts under a sentence-piece BPE vocabulary, merged on ragged arrays.

A text is cut before each run of spaces, where no piece of the vocabulary can reach
across.  The cut parts that a worker hasn't met yet are held end to end in one array of
symbols, and in every round each part merges its lowest-ranked pair, all parts at once.
Only the number of symbols that survive is kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY_FILE = "piece_bpe_32k.model"

_NO_PAIR = np.iinfo(np.int32).max
_SPACE_MARK = "▁"  # stands for a space in the pieces
_KNOWN_CHARS = 40_000_000  # size of what a worker remembers of parts, at 100 characters each besides their own
_SLICE_CHARS = 2 << 20


def resolve(path: str | None, name: str) -> str:
    """A vocabulary file: the path as given, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceCounter:
    """Counts tokens as the sentencepiece library's BPE does, without special tokens."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.vocab_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in usable}
        inner = [p for p in pieces if _SPACE_MARK in p.lstrip(_SPACE_MARK)]
        if inner:
            raise ValueError(f"pieces that hold a space after other characters aren't supported: {inner[:3]}")
        order = sorted(usable, key=lambda i: -model.get_score(i))
        rank = np.full(model.vocab_size(), _NO_PAIR, np.int32)
        rank[order] = np.arange(len(order))
        self._base = model.vocab_size() + 1
        self._unknown = model.vocab_size()
        pairs = sorted((pieces[p[:k]] * self._base + pieces[p[k:]], i) for p, i in pieces.items()
                       for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces)
        self._pairs = np.array([key for key, _ in pairs], np.int64)
        self._made = np.array([i for _, i in pairs], np.int32)
        self._rank = rank[self._made]
        # A piece may form a pair that ranks before the piece itself; then its other places must wait a round.
        self._waits = np.zeros(self._base, bool)
        for side in (self._pairs // self._base, self._pairs % self._base):
            self._waits[side[self._rank <= rank[side]]] = True
        self._symbol = np.full(0x110000, self._unknown, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        self._known: dict[str, int] = {}
        self._room = _KNOWN_CHARS

    def forget(self) -> None:
        """Give back the memory of what was counted."""
        self._known, self._room = {}, _KNOWN_CHARS

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; _NO_PAIR where they don't merge."""
        key = left.astype(np.int64) * self._base + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        found = self._pairs[at] == key
        return np.where(found, self._rank[at], _NO_PAIR), self._made[at]

    def merge(self, parts: list[str]) -> np.ndarray:
        """Numbers of tokens of the given parts, none of them empty."""
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        owner = np.repeat(np.arange(len(parts)), sizes)
        symbol = self._symbol[points]
        odd = np.flatnonzero(symbol == self._unknown)  # such a character becomes one token for each byte
        extra = np.bincount(owner[odd], np.digitize(points[odd], (0x80, 0x800, 0x10000)), len(parts))
        counts = extra.astype(np.int64)
        ranks = np.full(len(symbol), _NO_PAIR, np.int32)
        made = np.zeros(len(symbol), np.int32)
        changed = np.arange(len(symbol) - 1)
        while len(symbol):
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed], made[changed] = self._pair(symbol[changed], symbol[changed + 1])
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(ranks, starts)
            done = best == _NO_PAIR
            if done.any():
                counts[owner[starts[done]]] += lengths[done]
                keep = np.repeat(~done, lengths)
                symbol, owner, ranks, made = symbol[keep], owner[keep], ranks[keep], made[keep]
                best, lengths = best[~done], lengths[~done]
                if not len(symbol):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, lengths))
            # Of overlapping places the first, third, ... merge.
            fresh = np.concatenate([[True], np.diff(hits) > 1])
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            first = np.concatenate([[True], owner[hits[1:]] != owner[hits[:-1]]])
            hits = hits[first | ~self._waits[made[hits]]]
            symbol[hits] = made[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            hits = hits - np.arange(len(hits))  # their places once the right halves are gone
            symbol, owner, ranks, made = symbol[keep], owner[keep], ranks[keep], made[keep]
            ranks[hits] = _NO_PAIR
            changed = np.union1d(hits, hits - 1)
            changed = changed[(changed >= 0) & (changed < len(symbol) - 1)]
        return counts

    @staticmethod
    def parts(text: str) -> list[str]:
        """The text's parts, each without the one space that leads it."""
        if not text:
            return []
        text = text.replace(_SPACE_MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [part[1:] for part in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        if self._room < 0:
            self._known.clear()
            self._room = _KNOWN_CHARS
        known, parts = self._known, [self.parts(text) for text in texts]
        if fresh := list(set().union(*parts).difference(known)):
            marked = [_SPACE_MARK + part.replace(" ", _SPACE_MARK) for part in fresh]
            known.update(zip(fresh, self.merge(marked).tolist()))
            self._room -= 100 * len(fresh) + sum(map(len, fresh))
        return [sum(map(known.__getitem__, words)) for words in parts]


@cache
def _counter(path: str) -> PieceCounter:
    """One counter per worker and file."""
    return PieceCounter(path)


def count_tokens(text: str | Column, vocabulary: str | None = None) -> Column:
    """Number of tokens (long) of a whole text, without begin, end or other added tokens.

    ``vocabulary`` is the path of a sentencepiece BPE model that every executor can open.
    Strings such as ``</s>`` inside a text are ordinary text.  A null or empty text has 0.
    """
    path = resolve(vocabulary, VOCABULARY_FILE)

    def count(texts: pa.Array, counter: PieceCounter) -> pa.Array:
        out, held, size = [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > _SLICE_CHARS:
                out += counter.count(held)
                held, size = [], 0
        return pa.array(out + counter.count(held), pa.int64())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(path)
        try:
            for texts in batches:
                yield count(texts, counter)
        finally:
            counter.forget()  # the worker lives on and may do other work next

    return counted(F.col(text) if isinstance(text, str) else text)
