"""The row at a given rank, found without sorting or numbering the table.

A few random keys split the table; counting the rows between them tells which part holds
the rank, and only that part is looked at again, until it is small.  Every pass is an
aggregate of a few rows, so no task and no driver ever holds more than a small part, however
many different values there are.  Percentiles and pages of an ordered table are built on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitalis.session import ensure_checkpoint_dir

# A part of at most this many keys is sorted on the driver.
SMALL = 10_000
_SPLITTERS = 64


def key_literal(key: Row, like: DataFrame, order: Sequence[str]) -> Column:
    return F.struct(*[F.lit(key[c]).cast(like.schema[c].dataType).alias(c) for c in order])


def _at_rank(rows: list[Row], rank: int) -> Row | None:
    for row in rows:
        if rank < row["n"]:
            return row
        rank -= row["n"]
    return None


def _all_if_few(keys: DataFrame, order: Sequence[str], small: int) -> list[Row] | None:
    """All keys in order (nulls first, not-a-number last), or None if there are more than ``small``."""
    few = keys.limit(small + 1).collect()
    return sorted(few, key=lambda row: [(row[c] is not None, row[c] != row[c], row[c]) for c in order]) if len(few) <= small else None


def keys_at(keys: DataFrame, order: Sequence[str], ranks: Sequence[int], small: int = SMALL) -> list[Row | None]:
    """The keys at some ranks (from 0) in ascending order of the columns ``order``, nulls first.

    ``keys`` has these columns and ``n``, the number of rows with the key.  A rank beyond the last row gives None.
    """
    if (few := _all_if_few(keys, order, small)) is not None:
        return [_at_rank(few, rank) for rank in ranks]
    ascending = [F.col(c).asc_nulls_first() for c in order]
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.checkpoint()
    return [_search(keys, order, ascending, rank, small) for rank in ranks]


def _search(keys: DataFrame, order: Sequence[str], ascending: list[Column], rank: int, small: int) -> Row | None:
    own, part = F.struct(*order), keys
    while True:
        splitters = part.orderBy(F.rand(1)).limit(_SPLITTERS).distinct().orderBy(*ascending).collect()
        limits = F.array(*[key_literal(s, keys, order) for s in splitters])
        # Even: between two splitters, or beyond the last; odd: equal to one.
        place = F.aggregate(limits, F.lit(0), lambda at, s: at + (s < own).cast("int") + (s <= own).cast("int"))
        counts = sorted(part.groupBy(place.alias("place")).agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect())
        found = _at_rank(counts, rank)
        if found is None:
            return None
        rank -= sum(c["n"] for c in counts if c["place"] < found["place"])
        k = found["place"] // 2
        if found["place"] % 2:
            return splitters[k]
        if k:
            part = part.filter(own > key_literal(splitters[k - 1], keys, order))
        if k < len(splitters):
            part = part.filter(own < key_literal(splitters[k], keys, order))
        if found["keys"] <= small:
            return _at_rank(part.orderBy(*ascending).collect(), rank)


def percentile(rows: DataFrame, column: str, share: float, small: int = SMALL) -> float | None:
    """The exact percentile of the non-null values, interpolated between ranks as Spark's ``percentile`` does."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    few = _all_if_few(counts, [column], small)
    total = counts.agg(F.sum("n")).first()[0] if few is None else sum(row["n"] for row in few)
    if not total:
        return None
    place = share * (total - 1)
    ranks = [math.floor(place), math.ceil(place)]
    low, high = keys_at(counts, [column], ranks, small) if few is None else [_at_rank(few, rank) for rank in ranks]
    if low == high:
        return float(low[column])
    return (math.ceil(place) - place) * float(low[column]) + (place - math.floor(place)) * float(high[column])


def page(keys: DataFrame, rows: DataFrame, order: Sequence[str], offset: int, size: int, small: int = SMALL) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of a table in ascending order of ``order`` (nulls first), which tells rows apart.

    ``keys`` has these columns, once for each row.  Only the page's own rows are read whole.
    """
    counted = keys.select(*order, F.lit(1).alias("n"))
    total = keys.count()
    if size < 1 or offset >= total:
        return rows.limit(0)
    first, last = keys_at(counted, order, [offset, min(offset + size, total) - 1], small)
    own = F.struct(*order)
    found = rows.filter((own >= key_literal(first, rows, order)) & (own <= key_literal(last, rows, order)))
    if first[order[0]] is not None:  # this one can skip parts of the files
        found = found.filter(F.col(order[0]).between(first[order[0]], last[order[0]]))
    return found
