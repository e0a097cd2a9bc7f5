"""Connected components of a link table, for graphs of any size and shape.

Links are rewired towards the smallest node of their component (the alternating
star method): every round makes each node point at the smallest node it can see,
so the number of rounds grows with the logarithm of the longest path.  Minima are
taken with partial aggregates and joins, so a node with very many links is no
bottleneck, and nothing but one checksum per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.session import ensure_checkpoint_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them; here ``b < a`` in every link."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node that can be reached.  Links with a null
    end and links of a node to itself say nothing and are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    stars = pairs.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("b") < F.col("a"))).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = _smaller_to_smallest(_larger_to_smallest(stars)).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
