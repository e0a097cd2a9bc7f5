"""A Merkle manifest of a dataset: a fingerprint of every row, one of each group, one of the whole, and proofs that tie them.

Rows are ranked within their group and split into blocks of ``FANOUT ** LEVELS``.  The
digits of a row's rank say where it hangs in its block's tree: grouping by all digits but
the last, then by all but the last two, and so on, nests the rows of a block in one struct
with the hash of every node.  The blocks' own hashes form the next, much smaller table,
which goes the same way until one node is left.  Walking down again, each node hands its
children the hashes beside them, so a row's proof is complete when the row comes out; rows
are never joined, only the blocks with the paths above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.operators.ordering import join_small
from vitalis.session import ensure_checkpoint_dir

FANOUT = 8
LEVELS = 4  # levels of the tree that are built inside a block: 4,096 rows
_PROOF = "array<struct<left:string,right:string>>"


def node_hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_hash(*columns: str | Column) -> Column:
    """Fingerprint of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return node_hash(*map(part, columns))


def fold(node: Column, proof: Column) -> Column:
    """The root that a row's fingerprint and its proof lead to."""
    return F.aggregate(proof, node, lambda below, beside: node_hash(beside["left"], below, beside["right"]))


def proof_hash(proof: Column) -> Column:
    """Fingerprint of the proof: all the hashes in it, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _ranked(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Adds ``rank`` (from 0) within ``grp`` and ``height``, the levels that the group's tree needs; also returns the greatest
    height.  Ranges of the order are counted and numbered in parallel, so a group may hold any share of the rows."""
    order = [F.col("grp").asc_nulls_first(), *order]
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint())
    # Per group and range; a group has no more of them than the table has partitions.
    parts = placed.groupBy("grp", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    groups = parts.groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("range", "first", "n"))).alias("parts"), F.sum("n").alias("total"))
    height = F.aggregate(F.sequence(F.lit(0), F.lit(20)), F.lit(0), lambda h, k: h + (
        F.pow(F.lit(float(FANOUT)), k) < F.col("total")).cast("int"))
    shifts = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("n"), F.array().cast("array<struct<_range:int,shift:long>>").alias("all")),
                         lambda seen, part: F.struct((seen["n"] + part["n"]).alias("n"), F.concat(seen["all"], F.array(F.struct(
                             part["range"].alias("_range"), (seen["n"] - part["first"]).alias("shift")))).alias("all")), lambda seen: seen["all"])
    shifts = groups.select(F.col("grp").alias("_grp"), height.alias("height"), F.inline(shifts)).checkpoint()
    same = (F.col("range") == F.col("_range")) & F.col("grp").eqNullSafe(F.col("_grp"))
    ranked = join_small(placed, shifts, same).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.drop("range", "place", "_range", "_grp", "shift"), shifts.agg(F.max("height")).first()[0] or 0


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block: ``grp``, ``block``, ``height``, its top node's ``hash`` and ``kids``, the nodes under it, nested."""
    own = [c for c in nodes.columns if c not in ("grp", "rank", "height")]
    digits = [f"d{k}" for k in range(LEVELS)]
    nested = nodes.select("grp", "height", F.expr(f"rank div {FANOUT ** LEVELS}").alias("block"), F.struct(*own).alias("node"), *[
        F.expr(f"CAST(rank div {FANOUT ** k} % {FANOUT} AS INT)").alias(digit) for k, digit in enumerate(digits)])
    nested = nested.repartition("grp", "block")
    for level, digit in enumerate(digits):
        kids = F.transform(F.array_sort(F.collect_list(F.struct(digit, "node"))), lambda kid: kid["node"])
        nested = nested.groupBy("grp", "block", "height", *digits[level + 1:]).agg(kids.alias("kids"))
        # A group whose tree ends below this level has one node left, which stays as it is.
        joined = F.array_join(F.transform("kids", lambda kid: kid["hash"]), "")
        top = F.when(F.col("height") > level, F.sha2(joined, 256)).otherwise(F.element_at("kids", 1)["hash"])
        nested = nested.withColumn("node", F.struct(top.alias("hash"), "kids")).drop("kids")
    return nested.select("grp", "block", "height", "node.hash", "node.kids")


def _unnest(blocks: DataFrame) -> DataFrame:
    """Back to the nodes that :func:`_nest` took, each with ``ends`` and with ``proof`` extended down to it."""
    for level in reversed(range(LEVELS)):
        hashes = F.transform("kids", lambda kid: kid["hash"])
        nodes = F.transform("kids", lambda kid, k: F.struct(
            F.struct(F.array_join(F.slice(hashes, F.lit(1), k), "").alias("left"),
                     F.array_join(F.slice(hashes, k + 2, F.lit(FANOUT)), "").alias("right")).alias("beside"), kid.alias("kid")))
        blocks = blocks.select("grp", "height", "ends", "proof", F.inline(nodes))
        longer = F.when(F.col("height") > level, F.concat(F.array("beside"), "proof")).otherwise(F.col("proof"))
        blocks = blocks.select("grp", "height", "ends", longer.alias("proof"), "kid.*")
    return blocks


def _prove(rows: DataFrame, order: list[Column], above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``ends`` and ``proof`` to all rows (``grp``, ``hash`` and others).

    ``above`` gets ``grp`` and ``hash`` of each group's top node and adds the two columns as they are from there on."""
    nodes, height = _ranked(rows, order)
    floors = [_nest(nodes).checkpoint()]
    while (height := height - LEVELS) > 0:
        nodes = floors[-1].select("grp", F.col("block").alias("rank"), F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"),
                                  "hash", "block")
        floors.append(_nest(nodes).checkpoint())
    paths = above(floors[-1].select("grp", "hash")).withColumn("block", F.lit(0).cast("long"))
    for floor in reversed(floors):
        paths = paths.select(F.col("grp").alias("_grp"), F.col("block").alias("_block"), "ends", "proof")
        same = F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("block") == F.col("_block"))
        paths = _unnest(floor.join(paths, same))
    return paths


def merkle_manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Fingerprints and proofs of all rows.

    ``rows`` has ``leaf``, each row's fingerprint (see :func:`row_hash`), the columns ``group`` and ``key``, and any others, which
    are kept unless they are called ``subroot``, ``root`` or ``proof``.  The rows of a group stand in the order of ``key`` (null
    first; equal ones by fingerprint).  Every eight neighbours, the last ones perhaps fewer, become the hash of their joined
    hashes, until one is left: the group's ``subroot``.  The subroots, ordered by group (null first), lead to ``root`` alike.
    Adds these two and ``proof``: for each level from the row up, the joined hashes to the ``left`` and ``right`` of the path.
    An empty table has an empty manifest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = F.struct(*[c for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")])
    nodes = rows.select(F.col(group).alias("grp"), F.col("leaf").alias("hash"), kept.alias("row")).checkpoint()

    def whole(tops: DataFrame) -> DataFrame:
        root = lambda top: top.select("grp", F.col("hash").alias("ends"), F.array().cast(_PROOF).alias("proof"))
        names = tops.select(F.lit(0).alias("grp"), "hash", F.col("grp").alias("name"))
        return _prove(names, [F.col("name").asc_nulls_first()], root).select(
            F.col("name").alias("grp"), F.struct(F.col("hash").alias("subroot"), F.col("ends").alias("root")).alias("ends"), "proof")

    proved = _prove(nodes, [F.col(f"row.{key}").asc_nulls_first(), F.col("hash")], whole)
    return proved.select("row.*", F.col("hash").alias("leaf"), "ends.*", "proof")
