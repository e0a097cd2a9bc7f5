"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of equal row counts.  A source with weight w may place its
i-th block from slot (i-1)/w on and must have placed it by slot i/w; taking the open block
with the earliest deadline keeps every source within one block of its target at any point.
A source that runs out leaves its slots to the others.

What comes next depends on all that came before, so the driver works out the order of the
blocks, with a few bytes for each.  Rows are only touched by DataFrame operations.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.operators.ordering import join_small

BLOCK_ROWS = 64
PERIOD = 1000  # a source without a weight places one block for so many of the sources with one
_BUCKET_ROWS = 50_000  # rows of a source that are numbered together
_ROUNDING = 1e-6  # of a slot: what floating-point sums may be off


def _key() -> Column:
    """The source as a key that is never null, for null is a source too."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_key")


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source's share of rows raised to ``exponent``; below one, small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def block_order(blocks: list[int], weights: list[float]) -> np.ndarray:
    """The source (by its place in the lists) of every slot, for sources of so many blocks and such positive weights."""
    # Over time every source delivers at its weight until it has nothing left.
    ends = [n / weight for n, weight in zip(blocks, weights)]
    by_end = np.argsort(ends, kind="stable")
    times = np.array(ends)[by_end].tolist()
    gone = np.concatenate([[0], np.cumsum(np.array(blocks, np.int64)[by_end])]).tolist()
    rates = np.concatenate([np.cumsum(np.array(weights, float)[by_end][::-1])[::-1], [0.0]]).tolist()

    def delivered(time: float) -> float:
        """Blocks of all sources together."""
        over = bisect_right(times, time)
        return gone[over] + time * rates[over]

    placed, order = [0] * len(blocks), array("i")
    deadlines = [delivered(1 / weight) for weight in weights]
    waiting = [(0, k) for k, n in enumerate(blocks) if n]  # by the slot from which on the next block may come
    heapify(waiting)
    ready: list[tuple[int, int]] = []  # by deadline
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            k = heappop(waiting)[1]
            heappush(ready, (math.ceil(deadlines[k] - _ROUNDING), k))
        k = heappop(ready)[1]
        order.append(k)
        placed[k] += 1
        if placed[k] < blocks[k]:
            heappush(waiting, (math.floor(deadlines[k] + _ROUNDING), k))
            deadlines[k] = delivered((placed[k] + 1) / weights[k])
    return np.array(order, np.int32)


def _schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block: (_key, _number of the block in its source, block).

    ``sources`` has each source's blocks (``_blocks``) and weight (``weight``, null or not positive for the least share).
    """
    rows = sorted(sources.select("_key", "_blocks", "weight").collect())
    given = [row.weight if row.weight and 0 < row.weight < math.inf else 0.0 for row in rows]
    least = sum(given) / PERIOD or 1.0
    blocks = [row._blocks for row in rows]
    order = block_order(blocks, [weight or least for weight in given])
    slots = np.argsort(order, kind="stable")  # by source, then in order
    first = np.cumsum([0, *blocks])[order[slots]]
    table = pa.table({"_key": pa.array([row._key for row in rows], pa.string()).take(pa.array(order[slots])),
                      "_number": pa.array(np.arange(len(slots)) - first, pa.int64()), "block": pa.array(slots, pa.int64())})
    return sources.sparkSession.createDataFrame(table, "_key string, _number long, block long")


def mix_sources(docs: DataFrame, weights: DataFrame | dict[str, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give each row its place in a mix that follows target weights for as long as sources last.

    ``docs`` needs ``doc_id`` and ``source``.  ``weights`` has a positive weight per source;
    one that is missing, null or not positive counts as the least share, a block for every
    ``PERIOD`` of the others.  Returns every row with all its columns, ``block`` (the slot
    of its block in the whole mix, from 0) and ``block_row`` (its place in the block, from
    0), which replace input columns of these names.  No row is dropped or repeated.  A null
    source is a source of its own.  Rows of a source are taken in the order of a hash of
    their ids, so equal or null ids may swap places.
    """
    spark = docs.sparkSession
    if isinstance(weights, dict):
        weights = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
    wanted = weights.groupBy(_key()).agg(F.max("weight").alias("weight"))
    out = [c for c in docs.columns if c not in ("block", "block_row")]
    buckets = max(1, math.ceil(docs.count() / _BUCKET_ROWS))
    mark = F.xxhash64("doc_id")
    rows = docs.select(*out, _key(), mark.alias("_mark"), F.pmod(mark, F.lit(buckets)).alias("_bucket"))
    cells = rows.groupBy("_key", "_bucket").agg(F.count("*").alias("_rows"))
    sources = cells.groupBy("_key").agg(F.ceil(F.sum("_rows") / block_rows).alias("_blocks")).join(wanted, "_key", "left")
    before = F.sum("_rows").over(Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_rows")
    nth = F.col("_before") + F.row_number().over(Window.partitionBy("_key", "_bucket").orderBy("_mark", "doc_id")) - 1
    numbered = (rows.join(cells, ["_key", "_bucket"]).withColumn("_place", nth)
                .withColumn("_number", F.floor(F.col("_place") / block_rows)))
    placed = join_small(numbered, _schedule(sources), ["_key", "_number"])
    return placed.select(*out, "block", (F.col("_place") % block_rows).cast("int").alias("block_row"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows sorted by their place in the mix, over as many tasks as shuffles use."""
    return mixed.repartitionByRange("block", "block_row").sortWithinPartitions("block", "block_row")
