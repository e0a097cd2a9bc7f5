"""Whitening of embeddings from exact covariances.

Entries become integers, so sums of products over a whole table are exact in any order.
Each task packs the bits of its vectors into words: one row of words for each dimension and
binary place, one bit for each vector.  The bits that two such rows share, counted and
weighted by their places, add up to the dimensions' sum of products.  Only these sums, one
for each pair of dimensions, come to Spark's driver, where they are centred as integers
before the eigenvectors are taken.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000  # an entry c counts as floor(SCALE * c) + OFFSET
COMPONENTS = 8

_BLOCK_ROWS = 1 << 13  # vectors whose bits are packed together
_LIMBS = 6  # sums travel as so many parts of 32 bits, which Spark adds as longs without overflow
_ROOM = 1 << 62


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` found: ``n`` vectors of the table, the integer ``sums`` of their dimensions, and the leading
    ``components`` (unit columns) with their ``variances`` and ``explained`` shares of the total variance."""

    dims: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _integers(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their entries as integers (one row each)."""
    part = pc.equal(pc.list_value_length(vectors), dims).fill_null(False)
    entries = vectors.filter(part).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    with np.errstate(all="ignore"):
        scaled = np.floor(SCALE * entries)
        sound = (np.abs(scaled) < _ROOM).all(axis=1)
    rows = np.flatnonzero(part.to_numpy(zero_copy_only=False))[sound]
    return rows, scaled[sound].astype(np.int64) + OFFSET


def _sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of the columns, as Python integers."""
    safe = int(np.abs(x).max(initial=0)) * len(x) < _ROOM
    return x.sum(axis=0).astype(object) if safe else x.astype(object).sum(axis=0)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of an integer matrix, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    rows, dims = x.shape
    bits = max(1, int(shifted.max()).bit_length())
    words = -(-rows // 64)
    planes = np.zeros((bits, dims, words * 8), np.uint8)
    for place in range(bits):
        packed = np.packbits((shifted >> np.uint64(place) & np.uint64(1)).astype(bool), axis=0)
        planes[place, :, :len(packed)] = packed.T
    planes = planes.reshape(bits * dims, -1).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        shared[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    shared = np.triu(shared) + np.triu(shared, 1).T
    weights = np.array([1 << place for place in range(bits)], np.int64 if 2 * bits + rows.bit_length() < 63 else object)
    weighted = (shared.reshape(bits, dims, bits, dims) * weights[:, None, None, None]).sum(axis=0)
    total = (weighted * weights[None, :, None]).sum(axis=1).astype(object)
    low, sums = low.astype(object), _sums(shifted)
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _moments(dims: int):
    """Per task: sums of products of all pairs of dimensions, where dimension 0 is the constant 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            _, x = _integers(batch.column(0), dims)
            for first in range(0, len(x), _BLOCK_ROWS):
                block = x[first:first + _BLOCK_ROWS]
                total[0, 0] += len(block)
                total[0, 1:] += _sums(block)
                total[1:, 1:] += products(block)
        i, j = np.triu_indices(dims + 1)
        values = total[i, j].tolist()
        limbs = [[v >> 32 * k if k == _LIMBS - 1 else v >> 32 * k & 0xFFFFFFFF for v in values] for k in range(_LIMBS)]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(c, pa.int64()) for c in limbs)],
                                         names=["i", "j", *(f"s{k}" for k in range(_LIMBS))])
    return run


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all vectors of a table (column ``embedding``); None if nothing in it varies.

    Vectors that are null, hold null, non-finite or, scaled, too large entries for a long, or are not as long as most of the
    table's, take no part.  Repeated rows count each time.  Directions without variance are no components, so there may be fewer.
    """
    vectors = vectors.select("embedding")
    sizes = vectors.groupBy(F.size("embedding").alias("dims")).count().filter("dims > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None
    dims = usual["dims"]
    limbs = [f"s{k}" for k in range(_LIMBS)]
    parts = vectors.mapInArrow(_moments(dims), "i int, j int, " + ", ".join(f"{s} long" for s in limbs))
    total = np.zeros((dims + 1, dims + 1), object)
    for row in parts.groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in limbs]).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = sum(row[s] << 32 * k for k, s in enumerate(limbs))
    n, sums = total[0, 0], total[0, 1:]
    if not n:
        return None
    centred = n * total[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    trace = sum(centred.diagonal())
    if not trace:
        return None
    covariance = np.array([[value / (n * n) for value in line] for line in centred.tolist()])
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > dims * np.finfo(float).eps * variances.max()]
    axes = axes[:, order]
    axes *= np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))] < 0, -1.0, 1.0)
    return Whitening(dims, n, tuple(sums.tolist()), axes, variances[order], variances[order] / (trace / (n * n)))


def _whitened(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """``n * x - sums``, exact, and the whitened vectors."""
    largest = max(model.n * int(np.abs(x).max(initial=0)), max(map(abs, model.sums)))
    kind = np.int64 if 2 * largest < _ROOM else object
    away = model.n * x.astype(kind) - np.array(model.sums, kind)
    return away, (away / model.n).astype(float) @ model.components / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute entry of their difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances) + 1,) * 2)
        for batch in batches:
            _, white = _whitened(_integers(batch.column(0), model.dims)[1], model)
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                         names=["i", "j", "total"])

    sums = vectors.select("embedding").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    total = np.zeros((len(model.variances) + 1,) * 2)
    for row in sums.collect():
        total[row["i"], row["j"]] = row["total"]
    mean = total[0, 1:] / model.n
    return float(np.abs(total[1:, 1:] / model.n - np.outer(mean, mean) - np.eye(len(mean))).max())


def _exact_squares(away: np.ndarray) -> pa.Array:
    """Sums of squares of each row as whole decimals; null beyond 38 digits."""
    kind = pa.decimal128(38, 0)
    if away.dtype != object and away.shape[1] * int(np.abs(away).max(initial=0)) ** 2 < _ROOM:
        return pa.array((away * away).sum(axis=1), pa.int64()).cast(kind)
    sums = [sum(v * v for v in line) for line in away.tolist()]
    return pa.array([decimal.Decimal(s) if s < 10 ** 38 else None for s in sums], kind)


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``deviation`` (exact sum over dimensions of ``(n * x - sum)``, squared; null if it has more than 38 digits) and
    ``whitened``.  Vectors that take no part in :func:`fit` have no rows; without a model there are none at all.
    """
    vectors = vectors.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _integers(batch.column(1), model.dims)
            away, white = _whitened(x, model)
            each = np.repeat(np.arange(len(rows)), white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, white.shape[1] + 1), len(rows)), pa.int32()),
                 _exact_squares(away).take(pa.array(each)), pa.array(white.ravel())],
                names=["vec_id", "component", "deviation", "whitened"])

    schema = f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(run, schema)
