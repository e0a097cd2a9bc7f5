"""Task sizes that stay the same however large a table is.

Adaptive execution merges the partitions of a shuffle until every core has one, so a task's
share grows with the table, and with it the memory for sorts and windows.  A number of tasks
that follows from the number of rows keeps each task's share small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task sorts, about.
TASK_ROWS = 150_000


def task_count(rows: DataFrame) -> int:
    """Tasks for ``rows`` with about ``TASK_ROWS`` each, at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def frequent_keys(rows: DataFrame, key: str) -> list[tuple]:
    """The keys with more than ``TASK_ROWS`` rows, which can only be few, each with the number of tasks its rows need."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > TASK_ROWS)
    return [(row[key], -(-row["n"] // TASK_ROWS)) for row in counts.collect()]


def join_lookup(rows: DataFrame, table: DataFrame, key: str, frequent: list[tuple], deal: str,
                tasks: int | None = None) -> DataFrame:
    """The inner join of ``rows`` with ``table`` on ``key``, where one key may have any share of ``rows``.

    The rows of a key in ``frequent`` (see :func:`frequent_keys`) are dealt over several tasks by the
    column ``deal``, and each of these gets its own copy of the key's rows in ``table``.
    ``tasks`` is the number of tasks that share the rows (default: as adaptive execution has it).
    """
    def shared(table: DataFrame, *keys: str) -> DataFrame:
        return table.repartition(tasks, *keys) if tasks else table

    if not frequent:
        return shared(rows, key).join(table, key)
    parts = F.broadcast(rows.sparkSession.createDataFrame(frequent, f"{key} {rows.schema[key].dataType.simpleString()}, _parts int"))
    one = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(deal), one).cast("int")).drop("_parts")
    copied = table.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), one - 1))).drop("_parts")
    return shared(dealt, key, "_part").join(copied, [key, "_part"]).drop("_part")
