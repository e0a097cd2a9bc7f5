"""Removal of lines that many documents repeat, with two Bloom filters in front of the exact count.

A line's key is the line without white space at its ends and with A to Z lower-cased.
One filter holds keys seen once, the other those seen again (see ``repeats``).  Only lines
in the second are shuffled, to be counted exactly by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.hot_groups import join_groups
from vitalis.llm.repeats import repeated_hashes, seen_batch
from vitalis.llm.worker_memory import releasing


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def _keys(text: bytes | None) -> list[bytes]:
    return [line_key(line) for line in (text or b"").split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


@releasing
def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each batch of documents; each document has a key once."""
    for batch in batches:
        found = [_hashes([k for k in set(_keys(text)) if k]) for text in batch.column(0).cast(pa.binary()).to_pylist()]
        yield seen_batch(np.concatenate([np.zeros(0, np.uint64), *found]))


def _without(text: str | None, lines: list[int] | None) -> str | None:
    if text is None or not lines:
        return text
    gone = set(lines)
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def drop_lines(text: str, lines: str) -> Column:
    """The text column without the lines whose numbers (from 0) the other column lists."""
    @F.arrow_udf("string")
    @releasing
    def dropped(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(map(_without, texts.to_pylist(), numbers.to_pylist()), pa.string())

    return dropped(text, lines)


def count_lines(text: str | Column) -> Column:
    """Lines of a text split at line feeds; a null or empty text has one."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def dedup_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Remove every line whose key at least ``min_docs`` (2 or more) documents have; blank lines stay.

    With ``keep_first``, the first such line of the document with the smallest id stays.
    Returns all columns of ``docs`` with the shorter ``text``, ``n_lines`` (before) and
    ``n_dropped``; these two replace input columns of the same names.  A null text stays
    null and counts as one empty line.  A text that loses all its lines is empty.  Each
    row counts as a document of its own, also where ids are null or repeated.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    seen = docs.select(F.col("text").cast("string")).mapInArrow(_seen, "hash long, again boolean")
    sent = docs.sparkSession.sparkContext.broadcast(repeated_hashes(seen))

    def suspects(text: bytes | None) -> dict[bytes, list[int]]:
        keys = _keys(text)
        found: dict[bytes, list[int]] = {}
        for k in np.flatnonzero(sent.value.has(_hashes(keys))).tolist():
            if keys[k]:
                found.setdefault(keys[k], []).append(k)
        return found

    @F.arrow_udf("array<struct<key: binary, lines: array<int>>>")
    @releasing
    def suspected(texts: pa.Array) -> pa.Array:
        rows = [[{"key": k, "lines": v} for k, v in suspects(text).items()]
                for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("key", pa.binary()), ("lines", pa.list_(pa.int32()))])))

    @F.arrow_udf("boolean")
    @releasing
    def is_suspect(texts: pa.Array) -> pa.Array:
        return pa.array([bool(suspects(text)) for text in texts.cast(pa.binary()).to_pylist()], pa.bool_())

    # Rows are told apart by id and text, for ids can be null or repeated.
    row_id = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_row_id"), F.xxhash64("text").alias("_row_text")]
    found = docs.select("doc_id", *row_id, F.inline(suspected("text")))
    place = F.struct(F.col("doc_id"), F.col("_row_text"), F.element_at("lines", 1).alias("line"))
    often = (found.groupBy("key").agg(F.count("*").alias("_docs"), F.min(place).alias("_first"))
             .filter(F.col("_docs") >= min_docs))
    gone = F.col("lines")
    if keep_first:
        gone = F.when(place.eqNullSafe(F.col("_first")), F.slice("lines", 2, F.size("lines"))).otherwise(gone)
    dropped = (join_groups(found, often, ["key"], "_docs", ["_row_id", "_row_text"]).select("_row_id", "_row_text", gone.alias("_lines"))
               .groupBy("_row_id", "_row_text").agg(F.array_distinct(F.flatten(F.collect_list("_lines"))).alias("_lines")))
    out = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    clean = (docs.filter(~is_suspect("text"))
             .select(*out, count_lines("text").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")))
    changed = (docs.filter(is_suspect("text")).select(*out, *row_id).join(dropped, ["_row_id", "_row_text"], "left")
               .withColumns({"n_lines": count_lines("text"), "text": drop_lines("text", "_lines"),
                             "n_dropped": F.coalesce(F.array_size("_lines"), F.lit(0)).cast("long")})
               .select(*clean.columns))
    return clean.unionByName(changed)
