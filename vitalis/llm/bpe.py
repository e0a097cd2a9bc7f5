"""BPE encoding and decoding by dynamic programming over prefixes.

The tokens of a prefix are fixed by its last token alone: there is exactly one token
that ends the prefix and stays apart from the last token of what precedes it.  An
automaton of all tokens names the tokens that end at each character, a test of the
two neighbours picks the one that holds, and the back-pointers give the ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalis.llm.token_counts import resolve
from vitalis.llm.worker_memory import releasing

VOCABULARY_FILE = "word_bpe_49k.json"

_END = "\ue000"  # ends a word inside the automaton, in place of the vocabulary's suffix
_NEVER = float("inf")
# What a worker remembers of words, at 100 characters each besides their own, before it drops those not met since
# the last time that much came together; and how many tested pairs of neighbours.
_KNOWN_CHARS = 40_000_000
_KNOWN_PAIRS = 1_000_000


class PrefixEncoder:
    """Encodes as the tokenizers library does with the same file, without added special tokens."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)  # its normalizer and word splitter are used as they are
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        # Runs of common letters are one word; what becomes of each letter needs to be asked only once.
        self._letters = {k: "".join(word for word, _ in self._split(self._normalize(chr(k))))
                         for k in range(256) if chr(k).isalpha()}
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        model, added = description["model"], description["added_tokens"]
        if model["type"] != "BPE" or model.get("byte_fallback"):
            raise ValueError("only BPE vocabularies without byte fallback are supported")
        self._special = {t["content"]: t["id"] for t in added}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
                               if self._special else r"(?!)")
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            halves = ids[left], ids[right]
            self._rank[halves] = rank
            self._halves.setdefault(ids[left + right], halves)
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._room = _KNOWN_CHARS
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if self._is_made(i):
                text = token.removesuffix(suffix) + _END if suffix and token.endswith(suffix) else token
                if text != _END:
                    self._automaton.add_word(text, (i, len(text)))
        self._automaton.make_automaton()
        self._end = _END if suffix else ""

    def forget(self) -> None:
        """Give back the memory of what was encoded."""
        self._known, self._older, self._apart, self._room = {}, {}, {}, _KNOWN_CHARS

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one edge (0 left, 1 right) of a token while it is merged, each with the rank
        of the merge that takes it up."""
        edge = [(token, _NEVER)]
        while token in self._halves:
            rank = self._rank[self._halves[token]]
            token = self._halves[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def _crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The first pair that merges across the border of two neighbouring tokens, if any does."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            rank = self._rank.get((x, y))
            # Of equal pairs the leftmost merges first: one inside the left token comes before the border's.
            if rank is not None and rank < x_taken and rank <= y_taken:
                return x, y
            if x_taken == y_taken == _NEVER:
                return None
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def _is_made(self, token: int) -> bool:
        """Whether merging the token's own text gives the token back."""
        halves = self._halves.get(token)
        return halves is None or self._crossing(*halves) == halves

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word in the byte-level alphabet."""
        word += self._end
        last: list[int | None] = [None] * (len(word) + 1)
        back = [0] * (len(word) + 1)
        apart = self._apart
        for at, (token, length) in self._automaton.iter(word):
            at += 1
            if last[at] is not None:
                continue
            start = at - length
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._crossing(before, token) is None
                if not fits:
                    continue
            last[at], back[at] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = back[at]
        return ids[::-1]

    def _words(self, part: str) -> list[str]:
        """The words of a part of a text, as the library normalizes and splits them."""
        if part.isalpha() and max(part) <= "\xff":
            return [part.translate(self._letters)]
        return [word for word, _ in self._split(self._normalize(part))]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers.  Words don't reach across spaces and line ends."""
        known, out = self._known, []
        for piece in self._cut.split(text):
            if piece in self._special:
                out.append(np.array([self._special[piece]], "<u4").tobytes())
                continue
            parts = piece.replace("\n", " ").split(" ")
            for part in set(parts).difference(known):
                own = self._older.pop(part, None)
                if own is None:
                    own = array("I", [i for word in self._words(part) for i in self.encode_word(word)]).tobytes()
                known[part] = own
                self._room -= 100 + 5 * len(part)
            out += map(known.__getitem__, parts)
        if self._room < 0:
            self._older, self._known, self._room = known, {}, _KNOWN_CHARS
        if len(self._apart) > _KNOWN_PAIRS:
            self._apart.clear()
        return b"".join(out)


@cache
def _encoder(path: str) -> PrefixEncoder:
    """One encoder per worker and file."""
    return PrefixEncoder(path)


@cache
def _tokens(path: str) -> dict[int, str]:
    with open(path, encoding="utf-8") as file:
        description = json.load(file)
    if description.get("decoder"):
        raise ValueError("vocabularies with a decoder aren't supported")
    tokens = {i: token for token, i in description["model"]["vocab"].items()}
    return tokens | {t["id"]: t["content"] for t in description["added_tokens"]}


def decode_ids(ids: np.ndarray, path: str) -> str:
    return " ".join(map(_tokens(path).__getitem__, ids.tolist()))


def encode(text: str | Column, vocabulary: str | None = None) -> Column:
    """Token ids (array of int) of a whole text, without added special tokens.

    ``vocabulary`` is the path of a tokenizers BPE file that every executor can open.
    Special tokens' strings inside a text become those tokens, as in the library.  Null
    and empty texts have no ids (an empty array).
    """
    path = resolve(vocabulary, VOCABULARY_FILE)

    @F.arrow_udf("array<int>")
    @releasing
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(path)
        try:
            for texts in batches:
                rows = [encoder.encode(text.as_py() or "") for text in texts]
                ends = np.cumsum([0, *map(len, rows)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(rows), np.int32)))
        finally:
            encoder.forget()  # the worker lives on and may do other work next

    # Otherwise Spark would encode once more for every use of the ids in a later Python function.
    return encoded.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def _rows(ids: pa.Array) -> Iterator[np.ndarray]:
    return (np.zeros(0, np.int32) if row.values is None else row.values.to_numpy(zero_copy_only=False) for row in ids)


def decode(ids: str | Column, vocabulary: str | None = None) -> Column:
    """The text of token ids: the tokens as the vocabulary writes them, one space apart.  Null ids give an empty text."""
    path = resolve(vocabulary, VOCABULARY_FILE)

    @F.arrow_udf("string")
    @releasing
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array((decode_ids(row, path) for row in _rows(rows)), pa.string())

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def digests(ids: str | Column, vocabulary: str | None = None) -> Column:
    """Struct of two SHA-256 values in hex: ``ids`` as little-endian unsigned 32-bit integers, and ``text``, decoded."""
    path = resolve(vocabulary, VOCABULARY_FILE)

    @F.arrow_udf("struct<ids: string, text: string>")
    @releasing
    def digested(rows: pa.Array) -> pa.Array:
        return pa.array([{"ids": sha256(row.astype("<u4")).hexdigest(),
                          "text": sha256(decode_ids(row, path).encode()).hexdigest()} for row in _rows(rows)],
                        pa.struct([("ids", pa.string()), ("text", pa.string())]))

    return digested(F.col(ids) if isinstance(ids, str) else ids)
