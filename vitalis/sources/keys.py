"""Which keys a warehouse table holds, mostly without reading the table.

A table ``t`` can have a key filter beside it, the table ``t_keys``: a Bloom filter in blocks, each one of Spark's
bitmaps.  A key is tested against one block, so keys and blocks meet in an ordinary join and the filter can have any
size.  Keys that it lets pass are looked up in the table's key column, so answers are exact.

The filter's schema carries what it covers.  A filter that doesn't match the table's files, because the table was
replaced or updated by other means, or that has filled up, is built anew from the key column.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.session import written
from vitalis.sources.warehouse import TableFiles, Warehouse

SUFFIX = "_keys"
BLOCK_BITS = 32_768  # of one of Spark's bitmaps
KEY_BITS = 16  # at least so many for each key
_PROBES = 6


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _places(key: str) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(k), F.col(key)), F.lit(BLOCK_BITS)) for k in range(_PROBES)]


def filter_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of a column of keys, one row (block, bits) for each block with any; nulls are left out."""
    key = keys.columns[0]
    return (keys.filter(F.col(key).isNotNull()).select(_block(key, blocks).alias("block"), F.explode(F.array(*_places(key))).alias("place"))
            .groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits")))


def passing_keys(keys: DataFrame, held: DataFrame, blocks: int) -> DataFrame:
    """The keys that a filter can't rule out: all that it holds and few others.  Several rows of a block count together."""
    key = keys.columns[0]
    merged = held.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    hit = F.lit(True)
    for place in _places(key):
        byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        hit = hit & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return keys.withColumn("block", _block(key, blocks)).join(merged, "block").filter(hit).select(key)


def _covered(warehouse: Warehouse, table: TableFiles) -> str:
    names = sorted(file.removeprefix(f"{warehouse.root}/") for file in table.files)
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


def _described(warehouse: Warehouse, files: tuple[str, ...], table: TableFiles, key: str, blocks: int, keys: int) -> TableFiles:
    about = {"key": key, "covers": _covered(warehouse, table), "blocks": blocks, "keys": keys}
    return TableFiles(T.StructType([T.StructField("block", T.IntegerType()), T.StructField("bits", T.BinaryType(), metadata=about)]), files)


def _current(warehouse: Warehouse, name: str, key: str, base: int) -> TableFiles | None:
    """The table's filter as of a version, if there is one that covers it."""
    if f"{name}{SUFFIX}" not in warehouse.tables(base):
        return None
    found = warehouse.table(f"{name}{SUFFIX}", base)
    about = found.schema["bits"].metadata
    return found if (about["key"], about["covers"]) == (key, _covered(warehouse, warehouse.table(name, base))) else None


def held_keys(warehouse: Warehouse, name: str, keys: DataFrame, base: int) -> DataFrame:
    """Those of ``keys`` (one column, called as in the table, no value twice) that the table has as of version ``base``."""
    key = keys.columns[0]
    held = _current(warehouse, name, key, base)
    if held:
        keys = written(passing_keys(keys, warehouse.load(held), held.schema["bits"].metadata["blocks"]), "held_keys")
        if keys.isEmpty():
            return keys
    return keys.join(warehouse.load(warehouse.table(name, base)).select(key), key, "left_semi")


def extended_filter(warehouse: Warehouse, name: str, key: str, added: TableFiles, table: TableFiles, base: int) -> TableFiles:
    """The filter for ``table``, which is the table as of version ``base`` with the files of ``added``."""
    held = _current(warehouse, name, key, base)
    fresh = warehouse.load(added).select(key)
    count = fresh.count()
    if held:
        about = held.schema["bits"].metadata
        blocks, total = about["blocks"], about["keys"] + count
        if total * KEY_BITS <= blocks * BLOCK_BITS:
            new = warehouse.write(f"{name}{SUFFIX}", filter_blocks(fresh, blocks)) if count else TableFiles(held.schema, ())
            return _described(warehouse, held.files + new.files, table, key, blocks, total)
    everything = warehouse.load(table).select(key)
    total = everything.count()
    blocks = 4 * total * KEY_BITS // BLOCK_BITS + 1  # room to grow to four times as many keys
    return _described(warehouse, warehouse.write(f"{name}{SUFFIX}", filter_blocks(everything, blocks)).files, table, key, blocks, total)
