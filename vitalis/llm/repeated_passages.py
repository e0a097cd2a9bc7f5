"""Removal of long passages that occur earlier in the corpus, byte for byte.

A passage of ``size`` bytes counts as repeated when the same bytes start earlier, in a
document with a smaller id or before it in the same one.  Every byte that such a passage
covers is removed.

Equal windows of ``size`` bytes hold the same smallest hash of 32-byte pieces, their
anchor.  Anchors bring equal windows together without shuffling the corpus:

1. Two filters find the anchors that occur twice or more (see ``repeats``).
2. Only the text around those anchors is dealt out by anchor.  Each task sends equal
   stretches once, the earliest; later copies are marked on the spot, so a passage that a
   third of all documents share costs one row per task.
3. Equal stretches of an anchor are combined again, now those of all tasks.  Where different
   ones are left, a suffix array over them, sorted to ``size`` bytes, ties by place, puts
   equal windows side by side, the earliest first.

A common phrase shorter than ``size`` can be the anchor of more text than a task should
hold, all of it different.  Such anchors are left out of the steps above: their windows are
dealt out one by one, by a 128-bit hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.llm.repeats import repeated_hashes, seen_batch
from vitalis.llm.text import byte_slices, mix64

PASSAGE_BYTES = 100
_PIECE = 32
_SLICE_BYTES = 4 << 20  # text in which equal stretches are combined before they are sent
_BATCH_BYTES = 1_900_000  # text of one anchor that a task should hold; it is sorted together
_SORT_BYTES = 1 << 15  # text of several anchors sorted at a time: small enough for a processor's cache
_SAMPLE = 32  # one text in so many shows which anchors hold more than that
_LONG_TEXT = 1 << 20  # characters from which on a text is always looked at for it
_BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_NONE = np.uint64(0)

_STRETCH = "anchor long, doc_id long, text_id long, start int, size int, bytes binary"
_WINDOW = "hash_a long, hash_b long, covered boolean, doc_id long, text_id long, start int, size int"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each value and the ``width - 1`` after it, as far as there are so many."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = pick(values[:-step], values[step:]), reach + step
    return values


def _pieces(data: np.ndarray, kind: int = 0) -> np.ndarray:
    """The hashes of all 32-byte pieces; there are two kinds."""
    pieces, reach = _BYTE_HASHES[kind][data], 1
    while reach < _PIECE:
        longer = pieces[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach)
        longer += pieces[reach:]
        pieces, reach = longer, 2 * reach
    return mix64(pieces) | np.uint64(1)


def _anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor (0 where no window starts) and the hashes of all 32-byte pieces."""
    pieces = _pieces(data)
    anchors = np.zeros(len(data), np.uint64)
    smallest = _slide(pieces, size - _PIECE + 1, np.minimum)
    anchors[:len(smallest)] = smallest
    for end in offsets[1:].tolist():  # windows don't cross texts
        anchors[max(0, end - size + 1):end] = _NONE
    return anchors, pieces


def _seen(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors by the places where they lie, so a repeat within one window counts too."""
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text"), _SLICE_BYTES):
                if len(data) >= size:
                    windows, pieces = _anchors(data, offsets, size)
                    # A piece is an anchor where the largest choice of the windows around it is the piece itself.
                    before = np.concatenate([np.zeros(size - _PIECE, np.uint64), windows[:len(pieces)]])
                    yield seen_batch(pieces[_slide(before, size - _PIECE + 1, np.maximum) == pieces])
    return run


def _stretches(size: int, repeated: Broadcast, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows with one repeated anchor, unless it is crowded: the earliest of equal ones with their bytes,
        others with none."""
        for batch in batches:
            ids, texts = (batch.column(c).fill_null(-1 << 63).to_numpy() for c in ("doc_id", "text_id"))
            for row, data, offsets in byte_slices(batch.column("text"), _SLICE_BYTES):
                if len(data) < size:
                    continue
                windows, _ = _anchors(data, offsets, size)
                cut = np.concatenate([[True], windows[1:] != windows[:-1], [True]])
                cut[offsets[:-1][offsets[:-1] < len(data)]] = True
                edges = np.flatnonzero(cut)
                first, last = edges[:-1], edges[1:]
                anchors = windows[first]
                keep = anchors != _NONE
                keep[keep] = repeated.value.has(anchors[keep]) & ~np.isin(anchors[keep], crowded)
                first, last, anchors = first[keep], last[keep] + size - 1, anchors[keep]
                if not len(first):
                    continue
                owner = np.searchsorted(offsets, first, "right") - 1
                raw = data.tobytes()
                whole = [raw[a:b] for a, b in zip(first.tolist(), last.tolist())]
                start = first - offsets[owner]
                earliest: dict[bytes, int] = {}
                for k in np.lexsort((start, texts[row + owner], ids[row + owner])).tolist():
                    earliest.setdefault(whole[k], k)
                sent = np.zeros(len(first), bool)
                sent[list(earliest.values())] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(ids[row + owner]), pa.array(texts[row + owner]),
                     pa.array(start, pa.int32()), pa.array(last - first, pa.int32()),
                     pa.array([w if s else None for w, s in zip(whole, sent.tolist())], pa.binary())],
                    names=["anchor", "doc_id", "text_id", "start", "size", "bytes"])
    return run


def crowded_anchors(texts: DataFrame, size: int, repeated: Broadcast) -> np.ndarray:
    """The anchors whose different stretches outgrow a batch, as far as a sample of the texts can tell.

    This only settles how windows are compared; a wrong guess near the limit changes no result.
    """
    sampled = F.pmod("text_id", F.lit(_SAMPLE)) == 0
    found = (texts.filter(sampled | (F.length("text") >= _LONG_TEXT))
             .mapInArrow(_stretches(size, repeated, np.zeros(0, np.uint64)), _STRETCH)
             .groupBy("anchor").agg(F.sum(F.octet_length("bytes") * F.when(sampled, _SAMPLE).otherwise(1)).alias("amount"))
             .filter(F.col("amount") > _BATCH_BYTES).select("anchor").toArrow())
    return np.sort(found.column("anchor").to_numpy().view(np.uint64))


def _crowded_windows(size: int, crowded: np.ndarray):
    parts = [*range(0, size - _PIECE, _PIECE), size - _PIECE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows with a crowded anchor: the earliest of equal ones; the others as ranges that are surely covered."""
        for batch in batches:
            ids, texts = (batch.column(c).fill_null(-1 << 63).to_numpy() for c in ("doc_id", "text_id"))
            for row, data, offsets in byte_slices(batch.column("text"), _SLICE_BYTES):
                if len(data) < size:
                    continue
                windows, pieces = _anchors(data, offsets, size)
                at = np.flatnonzero(np.isin(windows, crowded))
                if not len(at):
                    continue
                hashes = np.zeros((2, len(at)), np.uint64)
                for kind, own in enumerate((pieces, _pieces(data, 1))):
                    for part in parts:
                        hashes[kind] = mix64(hashes[kind] + own[at + part])
                owner = np.searchsorted(offsets, at, "right") - 1
                order = np.lexsort((at - offsets[owner], texts[row + owner], ids[row + owner], hashes[1], hashes[0]))
                later = np.zeros(len(at), bool)
                later[order[1:]] = (hashes[:, order[1:]] == hashes[:, order[:-1]]).all(axis=0)
                # Neighbouring covered windows make one range.
                joined = np.zeros(len(at), bool)
                joined[1:] = later[1:] & later[:-1] & (np.diff(at) == 1) & (np.diff(owner) == 0)
                first = np.flatnonzero(~joined)
                last = np.append(first[1:], len(at)) - 1
                place = row + owner[first]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(h[first].view(np.int64)) for h in hashes), pa.array(later[first]), pa.array(ids[place]),
                     pa.array(texts[place]), pa.array(at[first] - offsets[owner[first]], pa.int32()),
                     pa.array(at[last] - at[first] + size, pa.int32())],
                    names=["hash_a", "hash_b", "covered", "doc_id", "text_id", "start", "size"])
    return run


def _crowded_spans(texts: DataFrame, size: int, crowded: np.ndarray) -> DataFrame:
    """The covered ranges of windows with a crowded anchor."""
    windows = texts.mapInArrow(_crowded_windows(size, crowded), _WINDOW)
    # What is known to be covered needs no comparison, so it is dealt out by its place.
    deal = F.when(F.col("covered"), F.xxhash64("doc_id", "text_id", "start")).otherwise(F.col("hash_a"))
    rank = F.rank().over(Window.partitionBy("deal", "hash_b", "covered").orderBy("doc_id", "text_id", "start"))
    return (windows.withColumn("deal", deal).withColumn("rank", rank).filter("covered OR rank > 1")
            .select("doc_id", "text_id", "start", "size"))


def _ranks(keys: np.ndarray, width: int) -> np.ndarray:
    """The rank of each key of ``width`` bits among the distinct ones.

    Where a key leaves room for its place, both are sorted as one number, which is several times faster than an argsort.
    """
    room = len(keys).bit_length()
    if width + room > 64:
        return np.unique(keys, return_inverse=True)[1]
    ordered = np.sort(keys.astype(np.uint64) << np.uint64(room) | np.arange(len(keys), dtype=np.uint64))
    places = (ordered & np.uint64((1 << room) - 1)).astype(np.int64)
    ordered >>= np.uint64(room)
    ranks = np.zeros(len(keys), np.int64)
    ranks[places[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


def window_ranks(text: np.ndarray, size: int) -> np.ndarray:
    """The rank of each place of a text among all by the ``size`` bytes from there on; equal bytes, equal ranks.

    Sorts by the first bytes, then by as many ranks at a time, one after the other, as fit into a number beside
    their place, until these cover ``size`` bytes.
    """
    padded = np.concatenate([text, np.zeros(size, np.uint8)])
    bits = (len(text) + 1).bit_length()
    reach = min(size, (64 - bits) // 8)
    key = np.zeros(len(text), np.uint64)
    for k in range(reach):
        key = key << np.uint64(8) | padded[k:k + len(text)]
    ranks = _ranks(key, 8 * reach)
    while reach < size:
        steps = sorted({min(k * reach, size - reach) for k in range(max(2, 64 // bits - 1))})
        key = np.zeros(len(text), np.int64)
        for step in steps:
            key <<= bits
            key[:len(text) - step] += ranks[step:] + 1
        reach, ranks = steps[-1] + reach, _ranks(key, bits * len(steps))
    return ranks


def _repeats(stretches: list[tuple], size: int) -> Iterator[tuple]:
    """The covered parts of stretches (doc_id, text_id, start, bytes), as (doc_id, text_id, start, size).

    The stretches of an anchor must come in the order of their places.
    """
    text = np.frombuffer(b"".join(s[3] for s in stretches), np.uint8)
    ends = np.cumsum([len(s[3]) for s in stretches])
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.repeat(np.arange(len(stretches)), ends - starts)
    windows = np.flatnonzero(ends[owner] - np.arange(len(text)) >= size)
    ranks = window_ranks(text, size)[windows]
    earliest = np.full(len(text), len(text))
    np.minimum.at(earliest, ranks, windows)
    places = windows[earliest[ranks] < windows]
    if not len(places):
        return
    fresh = np.flatnonzero(np.concatenate([[True], (np.diff(places) > 1) | (np.diff(owner[places]) > 0)]))
    for a, b in zip(places[fresh].tolist(), places[np.append(fresh[1:], len(places)) - 1].tolist()):
        doc_id, text_id, start, _ = stretches[owner[a]]
        yield doc_id, text_id, start + a - int(starts[owner[a]]), b - a + size


def _may_repeat(stretch: bytes, size: int) -> bool:
    """Whether some windows of a stretch may be equal.

    All windows of a stretch share its middle, unless there are very many, so equal ones put it in two places.
    """
    windows = len(stretch) - size + 1
    return windows > size - _PIECE + 1 or stretch.find(stretch[windows - 1:size], windows) >= 0


def _covered(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered ranges; rows come sorted by anchor and place."""
        names = ["doc_id", "text_id", "start", "size"]
        schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])

        def ranges(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        held, amount = [], 0  # what is to be sorted
        current, own = None, {}  # the different stretches of the current anchor, with their earliest places
        for batch in batches:
            whole = batch.column("bytes")
            yield batch.filter(whole.is_null()).select(names).cast(schema)
            sent, found = batch.filter(whole.is_valid()), []
            for anchor, doc_id, text_id, start, stretch in zip(*(sent.column(c).to_pylist() for c in (
                    "anchor", "doc_id", "text_id", "start", "bytes"))):
                if anchor != current:
                    if len(own) > 1 or any(_may_repeat(s, size) for s in own):
                        held += [(*place, s) for s, place in own.items()]
                        amount += sum(map(len, own))
                        if amount > _SORT_BYTES:
                            found += _repeats(held, size)
                            held, amount = [], 0
                    current, own = anchor, {}
                if stretch in own:
                    found.append((doc_id, text_id, start, len(stretch)))
                else:
                    own[stretch] = doc_id, text_id, start
            yield ranges(found)
        held += [(*place, s) for s, place in own.items()]
        if held:
            yield ranges(list(_repeats(held, size)))
    return run


def _cut(text: bytes | None, spans: list[dict] | None) -> tuple[bytes | None, int, int]:
    """The text without the spans, the number of bytes removed and of runs."""
    if not text or not spans:
        return text, 0, 0
    kept, at, end, runs = [], 0, -1, 0
    for start, size in sorted((s["start"], s["size"]) for s in spans):
        if start > end:
            runs += 1
            kept.append(text[at:start])
        end = max(end, start + size)
        at = end
    kept.append(text[at:])
    whole = b"".join(kept)
    return whole, len(text) - len(whole), runs


def remove_repeated_passages(docs: DataFrame, size: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte that a passage of ``size`` bytes covers whose bytes also start earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_bytes`` (before), ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the
    bytes left, which may cut a character in two.  Passages are judged on the input, don't
    cross documents, and may overlap.  A null text counts as empty.  Rows without an id come
    first; rows of one id are ordered by a hash of their texts, and equal ones count as one.
    """
    if size < 2 * _PIECE:
        raise ValueError(f"passages must have at least {2 * _PIECE} bytes")
    session = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    bits = min(1 << 31, max(1 << 24, 1 << (512 * docs.count()).bit_length()))
    repeated = session.sparkContext.broadcast(
        repeated_hashes(texts.select("text").mapInArrow(_seen(size), "hash long, again boolean"), bits))
    crowded = crowded_anchors(texts, size, repeated)
    spans = (texts.mapInArrow(_stretches(size, repeated, crowded), _STRETCH)
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_id", "start")
             .mapInArrow(_covered(size), "doc_id long, text_id long, start int, size int"))
    if len(crowded):
        spans = spans.unionByName(_crowded_spans(texts, size, crowded))
    found = spans.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_cut(text.as_py(), own.as_py()) for text, own in zip(texts.cast(pa.binary()), spans)]
        kinds = pa.binary(), pa.int64(), pa.int64()
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          names=["kept", "n_removed", "n_spans"])

    key = F.coalesce("doc_id", F.lit(-1 << 63))
    joined = texts.join(found.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_id", "_text"),
                        (key == F.col("_id")) & (F.col("text_id") == F.col("_text")), "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        "doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
