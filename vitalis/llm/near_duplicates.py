"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two permutations of the shingle hashes make every coordinate of a signature: the
first scatters the hashes, and the second, shifted circularly by k, gives
coordinate k.  Bands of coordinates deal documents to buckets, and every candidate
pair is confirmed on the full shingle sets.

How the work stays small and whole:

* Documents with equal shingle sets collapse to their smallest id before anything
  is compared, so a group of exact copies of any size costs one row.
* Each bucket names its most central document (the one that meets most others over
  all its buckets) as hub.  Documents of a group of near copies share few hubs, so
  a shingle set travels once or twice instead of once per band.  Two documents
  that share a bucket share its hub, so no candidate pair is lost.
* All pairs around a hub are compared inside a task as a matrix product, and only
  the links that hold the components together leave it.  A hub with more shingles
  than a task should hold is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.hot_groups import join_groups
from vitalis.llm.text import byte_slices, mix64, shingle_hashes, word_hashes
from vitalis.llm.worker_memory import releasing
from vitalis.operators.graph import connected_components
from vitalis.session import new_run_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# 32 bands of 5 coordinates miss a pair at similarity 0.75 once in 6,000, and one at 0.85 once in ten million.
BANDS, BAND_ROWS = 32, 5
# Shingles of one block around a hub: 8 bytes each in a task's memory.
BLOCK_SHINGLES = 2_000_000
# Sets and shingles that one matrix holds; a few of these are in memory at a time.
TILE_SETS, TILE_COLUMNS = 1024, 4096

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _permute32(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A bijection of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(a)
    x ^= x >> np.uint32(15)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def circulant_signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures (a row per set, ``size`` coordinates) of non-empty sets laid end to end."""
    scattered = _permute32((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((len(offsets) - 1, size), np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_permute32(scattered - np.uint32(k), 0x21F0AAAD, 0xD35A2D97), offsets[:-1])
    return out


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, data, offsets in byte_slices(texts):
        words, at = word_hashes(data, offsets)
        yield first, [np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(at[:-1], at[1:])]


@releasing
def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])
    numbers = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        ids = batch.column("doc_id")
        for first, sets in _shingle_sets(batch.column("text")):
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sets)), np.uint64)
            ends = np.zeros(len(sets) + 1, np.int64)
            bands = np.zeros(0, np.int64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                offsets = np.concatenate([[0], np.cumsum(sizes[full])])
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix64(every + np.uint64(k + 1)), offsets[:-1])
                rows = circulant_signatures(every, offsets, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                keys = np.broadcast_to(numbers, rows.shape[:2]).copy()
                for k in range(BAND_ROWS):
                    keys = mix64(keys + rows[:, :, k])
                bands = keys.reshape(-1).view(np.int64)
                ends[1:] = np.cumsum(np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(sets)), pa.array(sizes), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands))],
                schema=schema)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its shingle set, and its band keys (none for an empty set)."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_sign, _SIGNATURE)


@releasing
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), batch.column("cells").slice(first, len(sets)),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "cells", "shingles"])


def similar_components(sets: list[np.ndarray], percent: int = MIN_SIMILARITY_PERCENT) -> np.ndarray:
    """Label each set with the first set that similar pairs lead to, comparing sets exactly.

    Shingles in one set only can't be shared; the others become columns of 0/1
    matrices whose products count the shared shingles of many pairs at once.  Sets
    are compared a tile with a tile, so memory doesn't follow the number of pairs,
    and two tiles that are one component already have nothing to add.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.lexsort((column, owner // TILE_SETS))
    owner, column = owner[order], column[order]
    ends = np.searchsorted(owner // TILE_SETS, np.arange(-(-n // TILE_SETS) + 1))
    width = int(number[-1]) + 1

    def cells(tile: int, left: int) -> np.ndarray:
        """Which sets of a tile hold which of the columns from ``left`` on."""
        own = slice(ends[tile], ends[tile + 1])
        a, b = ends[tile] + np.searchsorted(column[own], (left, left + TILE_COLUMNS))
        part = np.zeros((min(TILE_SETS, n - tile * TILE_SETS), min(TILE_COLUMNS, width - left)), np.float32)
        part[owner[a:b] - tile * TILE_SETS, column[a:b] - left] = 1
        return part

    labels = np.arange(n)
    for one in range(len(ends) - 1):
        for other in range(one, len(ends) - 1):
            x, y = (slice(t * TILE_SETS, (t + 1) * TILE_SETS) for t in (one, other))
            if (labels[x] == labels[x.start]).all() and (labels[y] == labels[x.start]).all():
                continue
            common = np.zeros((len(labels[x]), len(labels[y])), np.float32)
            for left in range(0, width, TILE_COLUMNS):
                common += cells(one, left) @ cells(other, left).T
            a, b = np.nonzero(100 * common >= percent * (sizes[x, None] + sizes[None, y] - common))
            labels = _merge(labels, a + x.start, b + y.start)
    return labels


def _merge(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the components of the pairs (x, y); a label is the smallest member."""
    while True:
        a, b = labels[x], labels[y]
        apart = a != b
        if not apart.any():
            return labels
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, further := labels[labels]):
            labels = further


def _links_in_block(table: pa.Table) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    order = np.argsort(ids)
    raw = table.column("shingles").to_pylist()
    labels = similar_components([np.frombuffer(raw[i], np.uint64) for i in order])
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"a": ids[order[moved]], "b": ids[order[labels[moved]]]})


def similar_links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of ``signed`` with similar sets, directly or through others."""
    keys = signed.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    met = join_groups(keys, crowded, ["band"], "members", ["doc_id"]).checkpoint()
    central = met.groupBy("doc_id").agg(F.sum("members").alias("meets"))
    hubs = met.join(central, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("meets", -F.col("doc_id"))).alias("hub"), F.count("*").alias("size"))
    around = join_groups(met, hubs, ["band"], "size", ["doc_id"]).select("hub", "doc_id", "n_shingles").distinct().checkpoint()
    sizes = around.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("size"))
    # Each member meets every block once: in the cell of its own and the other block, smaller number first.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (join_groups(around, sizes, ["hub"], "size", ["doc_id"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("doc_id").agg(F.collect_list(F.struct("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("cells")))
    sets = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(cells, "doc_id")
            .mapInArrow(_sets, "doc_id long, cells array<struct<hub: long, i: int, j: int>>, shingles binary"))
    return (sets.select("doc_id", "shingles", F.inline("cells")).groupBy("hub", "i", "j")
            .applyInArrow(lambda table: _links_in_block(table), "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are similar, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its
    group) and ``kept`` (whether it is that document).  A text of one to four words is
    one shingle.  Null, empty and blank texts have no shingles and stand alone.
    Rows without an id are returned with a null component, kept, and link nothing;
    rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near_duplicates")
    signatures(docs).write.parquet(path)
    signed = spark.read.schema(_SIGNATURE).parquet(path)
    named = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    fingerprint = ["n_shingles", "set_a", "set_b"]
    copies = (named.groupBy(*fingerprint).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("size"))
              .filter("first_id < last_id").drop("last_id"))
    first = join_groups(named, copies, fingerprint, "size", ["doc_id"], "left")
    same = first.filter("first_id < doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    single = first.filter("first_id IS NULL OR first_id = doc_id").select("doc_id", "n_shingles", "bands")
    links = similar_links(docs, single)
    groups = connected_components(links.unionByName(same), "a", "b")
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
