"""Nearest neighbours with one vantage-point tree per shard.

Each node of a tree holds a vantage point and splits the other vectors by their distance
to it.  The triangle inequality bounds how near a side can be to a query; a side is skipped
when that bound, times ``relax``, passes the query's worst neighbour so far.  Factor one
gives exact results, larger ones skip more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
LEAF_ROWS = 64
_NOBODY = np.iinfo(np.int64).max
_QUERY_ROWS = 256  # queries that go through a tree together


class VantagePointTree:
    """A tree over the rows of a matrix; ``ids`` break ties, the smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.random.default_rng(0).permutation(len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        # Of each node: first and last row, its two sides' row range borders and their nearest and farthest distances.
        self.nodes: list[tuple] = []
        self.root = self._build(0, len(ids))

    def _build(self, first: int, last: int) -> int:
        if last - first <= LEAF_ROWS:
            self.nodes.append((first, last, None))
            return len(self.nodes) - 1
        away = _distances(self.vectors[first:first + 1], self.vectors[first + 1:last])[0]
        half = len(away) // 2
        order = np.argpartition(away, half)
        away = away[order]
        for rows in (self.ids, self.vectors):
            rows[first + 1:last] = rows[first + 1:last][order]
        middle = first + 1 + half
        sides = [(self._build(a, b), away[a - first - 1:b - first - 1].min(), away[a - first - 1:b - first - 1].max())
                 for a, b in ((first + 1, middle), (middle, last))]
        self.nodes.append((first, first + 1, sides))
        return len(self.nodes) - 1

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's ``k`` nearest rows other than its own; infinite distances fill up."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), _NOBODY)

        def meet(rows: np.ndarray, first: int, last: int) -> np.ndarray:
            away = _distances(queries[rows], self.vectors[first:last])
            ids = np.broadcast_to(self.ids[first:last], away.shape)
            own = ids == own_ids[rows, None]
            every = np.hstack([best[rows], np.where(own, np.inf, away)])
            ids = np.hstack([names[rows], np.where(own, _NOBODY, ids)])
            order = np.lexsort((ids, every), axis=1)[:, :k]
            best[rows] = np.take_along_axis(every, order, 1)
            names[rows] = np.take_along_axis(ids, order, 1)
            return away

        def visit(node: int, rows: np.ndarray) -> None:
            first, last, sides = self.nodes[node]
            away = meet(rows, first, last)
            if not sides:
                return
            away = away[:, 0]
            # The side that most queries are nearer to goes first, to tighten their bounds.
            inner_first = np.median(away) < sides[0][2]
            for side, nearest, farthest in sides if inner_first else sides[::-1]:
                bound = np.maximum(nearest - away, away - farthest)
                going = bound * relax <= np.minimum(best[rows, -1], limit[rows]) * (1 + 1e-9)
                if going.any():
                    visit(side, rows[going])

        # A first walk down to one leaf gives each query its first bounds.
        self._descend(queries, np.arange(len(queries)), self.root, meet)
        limit = best[:, -1].copy()
        best[:], names[:] = np.inf, _NOBODY
        visit(self.root, np.arange(len(queries)))
        return names, best

    def _descend(self, queries: np.ndarray, rows: np.ndarray, node: int, meet) -> None:
        first, last, sides = self.nodes[node]
        if not sides:
            meet(rows, first, last)
            return
        away = _distances(queries[rows], self.vectors[first:last])[:, 0]
        inside = away <= sides[0][2]
        for side, going in ((sides[0][0], inside), (sides[1][0], ~inside)):
            if going.any():
                self._descend(queries, rows[going], side, meet)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a[:, None, :] - b[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))


def _search_shards(k: int, relax: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard, each shard's vectors before the queries that it gets."""
        shard, held, tree = None, [], None
        for batch in batches:
            shards = np.stack([batch.column(c).to_numpy() for c in ("size", "shard", "asks")], axis=1)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(shards)]):
                size, number, asks = shards[first].tolist()
                if (size, number) != shard:
                    shard, held, tree = (size, number), [], None
                part = batch.slice(first, last - first)
                ids = part.column("vec_id").to_numpy()
                vectors = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                if not asks:
                    held.append((ids, vectors))
                    continue
                if tree is None and held:
                    tree, held = VantagePointTree(*map(np.concatenate, zip(*held))), []
                for a in range(0, len(ids) if tree else 0, _QUERY_ROWS):
                    own = ids[a:a + _QUERY_ROWS]
                    names, away = tree.search(own, vectors[a:a + _QUERY_ROWS], k, relax)
                    found = names != _NOBODY
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own, found.sum(axis=1))), pa.array(names[found]), pa.array(away[found])],
                        names=["query_id", "vec_id", "score"])
    return run


def _usable(vector: str) -> Column:
    """Whether a vector has numbers only, and one other than zero."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & real & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, ties to the smaller id.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    are ignored.  Vectors that are null, zero or hold a null or non-finite number take no
    part, nor do rows without an id.  A query meets the vectors of its own length with
    another id.  Repeated rows of an id count once (the smallest vector of an id that has
    several).  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance.

    Vectors are dealt to shards of about ``shard_rows``, each of which a task holds; queries
    stream past them.
    """
    def clean(table: DataFrame) -> DataFrame:
        own = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(_usable("embedding"))
        return own.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    indexed, asked = clean(vectors), clean(queries)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = indexed.select(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                           F.lit(0).alias("asks"), "vec_id", "embedding")
    sent = asked.select(F.size("embedding").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                        F.lit(1).alias("asks"), "vec_id", "embedding")
    found = (dealt.unionByName(sent).repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", "asks")
             .mapInArrow(_search_shards(k, relax), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
