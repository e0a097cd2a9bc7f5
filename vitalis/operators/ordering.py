"""Distributed positions in a total order: global row numbers and rankings.

A window with no PARTITION BY, or one partitioned by a column with a handful
of values, runs in one task or a few.  These operators compute the same
numbers with range partitioning instead:

1. range-partition the rows on (partition keys, order keys) and sort each
   range; the result is written, so that every later step sees the same range
   boundaries, even when a task is retried;
2. number the rows inside each range;
3. add the sizes of the earlier ranges of the same partition, taken from a
   per-range count table whose size is bounded by the number of ranges.

Every step is a parallel stage; the only data brought to the driver or
broadcast is the per-range count table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.session import written

_PART, _POS, _OFFSET = "_range_id", "_range_pos", "_range_offset"

# A broadcast side must have at most this many rows; larger sides are joined by shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only after checking its row count."""
    n = small.limit(row_limit + 1).count()
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)


def _ranged(df: DataFrame, keys: list[Column], num_ranges: int | None) -> DataFrame:
    n = _num_ranges(df, num_ranges)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    return written(ranged, "ranges")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                      start: int = 1, num_ranges: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3 ... (or from ``start``) in ``order``.

    ``order`` must be a total order (include a unique key) for the numbers to
    be repeatable.
    """
    keys = _cols(order)
    ranged = _ranged(df, keys, num_ranges)
    # One row per range comes back to the driver; the running offsets are
    # broadcast back (both bounded by the number of ranges).
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, {_OFFSET} long")
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (ranged.join(F.broadcast(offset_df), _PART)
            .withColumn(name, (F.col(_OFFSET) + local + F.lit(start)).cast("long"))
            .drop(_PART, _POS, _OFFSET))


def ntile_from_position(position: str, size: str, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of 1-based ``position`` in a partition of
    ``size`` rows: the first ``size mod tiles`` buckets hold one row more."""
    rn, n = F.col(position).cast("long"), F.col(size).cast("long")
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(rem + F.floor((rn - big - 1) / q) + 1)
    return tile.cast("long")


def rank_columns(df: DataFrame, specs: Sequence[tuple[str, str, Sequence[str], str]], unique_key: str,
                 num_ranges: int | None = None, first: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 last: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add several rankings to ``df`` with one shuffle of its rows, without windows over whole partitions.

    ``specs`` holds ``(name, partition_column, order_columns, kind)`` with the kind ``row_number``,
    ``rank``, ``dense_rank`` or ``ntile:<n>``.  All rankings order by the same first column, of which
    one value's rows must fit a task; ranges of it are numbered in parallel, so a partition may hold
    any share of the rows.  ``row_number`` and ``ntile`` order by ``unique_key`` next, which names a
    row; the two others by nothing else.  Nulls in the partition column form a partition of their
    own; the order is ascending with nulls first.

    ``first`` may drop or change rows when those with one value of the first order column lie together,
    and ``last`` may add columns to them once they are sorted for ranking, so a DISTINCT or windows over
    such rows need no shuffle of their own.  What only ``last`` adds is not carried through the sorts.
    """
    by = specs[0][2][0]
    for _, _, order, kind in specs:
        if list(order) != ([by] if kind in ("rank", "dense_rank") else [by, unique_key]):
            raise ValueError(f"can't order by {', '.join(order)} for {kind}")
    placed = first(df.repartitionByRange(_num_ranges(df, num_ranges), F.col(by).asc_nulls_first())).withColumn(_PART, F.spark_partition_id())
    for tag, (_, part, order, kind) in enumerate(specs):
        ties, again, place = Window.partitionBy(part, by), f"_again{tag}", f"_place{tag}"
        # A dense rank counts one row of each value, so the others are placed behind all of these.
        repeated = F.row_number().over(ties.orderBy(unique_key)) > 1 if kind == "dense_rank" else F.lit(False)
        placed = (placed.withColumn(again, repeated)
                  .sortWithinPartitions(again, *[F.col(c).asc_nulls_first() for c in (part, *order)])
                  .withColumn(place, F.monotonically_increasing_id()))
        if kind in ("rank", "dense_rank"):
            placed = placed.withColumn(place, F.min(place).over(ties))
    placed = written(last(placed), "ranges")
    # Where each range's rows of a partition begin, and how many rows the earlier ranges hold.
    parts = reduce(DataFrame.unionByName, [
        placed.groupBy(_PART, F.col(part).cast("string").alias("_p")).agg(
            F.min(f"_place{tag}").alias("_first"), F.count_if(~F.col(f"_again{tag}")).alias("_n")).withColumn("_tag", F.lit(tag))
        for tag, (_, part, _, _) in enumerate(specs)])
    whole = Window.partitionBy("_tag", "_p")
    earlier = F.sum("_n").over(whole.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_tag", "_p", F.col(_PART).alias("_range"), F.sum("_n").over(whole).alias("_size"),
                         (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    parts = written(parts, "range_sizes")
    # The smallest tables of sizes are broadcast as long as all of these together stay within the limit.
    held, few = 0, set()
    for n, tag in sorted((row["count"], row["_tag"]) for row in parts.groupBy("_tag").count().collect()):
        held += n
        if held <= BROADCAST_ROW_LIMIT:
            few.add(tag)
    for tag, (name, part, _, kind) in enumerate(specs):
        own = parts.filter(F.col("_tag") == tag).drop("_tag")
        same = (F.col(_PART) == F.col("_range")) & F.col(part).cast("string").eqNullSafe(F.col("_p"))
        placed = placed.join(F.broadcast(own) if tag in few else own, same).withColumn("_rank", F.col(f"_place{tag}") + F.col("_shift"))
        number = ntile_from_position("_rank", "_size", int(kind[6:])) if kind.startswith("ntile:") else F.col("_rank")
        placed = placed.withColumn(name, number).drop("_p", "_range", "_size", "_shift", "_rank", f"_place{tag}", f"_again{tag}")
    return placed.drop(_PART)
