"""Join rows with what was found out about their groups, where one group may hold most of the rows.

A shuffle by group would put such a group into one task.  Groups with more than their share
of the rows are therefore split: their rows are dealt over several tasks, and each of these
gets a copy of the group's own row.  There can be no more than ``PARTS`` groups of that size,
so the list of them is small whatever the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.session import ensure_checkpoint_dir

PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, deal: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``groups`` on ``keys``, which are unique in ``groups``; ``how`` is ``inner`` or ``left``.

    ``size`` is the column of ``groups`` with the number of a group's rows; the columns ``deal`` tell rows of a group apart.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    groups = groups.checkpoint()
    total = groups.agg(F.sum(size)).first()[0] or 1
    parts = F.ceil(F.col(size) * PARTS / F.lit(total)).cast("int")
    # Rounded up to powers of two, the numbers of parts are so few that a row's is found without a join.
    rounded = F.pow(F.lit(2), F.ceil(F.log2(parts))).cast("int")
    large = groups.filter(parts > 1).groupBy(rounded.alias("parts")).agg(F.collect_set(F.xxhash64(*keys)).alias("hashes")).collect()

    def split(table: DataFrame) -> DataFrame:
        own = F.lit(1)
        for row in sorted(large, key=lambda row: row["parts"]):
            own = F.when(F.xxhash64(*keys).isin(row["hashes"]), row["parts"]).otherwise(own)
        return table.withColumn("_parts", own)

    dealt = split(rows).withColumn("_part", F.pmod(F.xxhash64(*deal), F.col("_parts")).cast("int")).drop("_parts")
    copied = split(groups).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")
