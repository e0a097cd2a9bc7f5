"""Two Bloom filters that find repeated hashes in a table of any size.

The first filter holds hashes seen once; a hash that is already in it goes into the
second, which therefore holds every hash seen twice or more, and few others.  The first
is spread over the tasks, so it grows with the cluster.  The second has a fixed size and
is the only thing that the driver sees and broadcasts.  When it fills up it lets more
hashes pass than need be; what is built on it then does more work, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.text import mix64
from vitalis.llm.worker_memory import releasing

FILTER_BITS = 1 << 27  # 16 MB
BLOCK_BITS = 1 << 16
ONCE_BITS = 1 << 26  # 8 MB in each task that fills filters
_PROBES = 3


def _probes(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Bit numbers below ``bits`` of each hash, one array per probe."""
    for k in range(1, _PROBES + 1):
        yield (mix64(hashes + np.uint64(k)) & np.uint64(bits - 1)).astype(np.int64)


class BitFilter:
    """A Bloom filter of blocks; the upper bits of a hash pick its block, so tasks can own separate blocks."""

    def __init__(self, bits: int, block_bits: int | None = None):
        self.bits, self.block_bits = bits, block_bits or bits
        self.data = np.zeros(bits >> 3, np.uint8)

    def block(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(40)).astype(np.int64) % (self.bits // self.block_bits)

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        base = self.block(hashes) * self.block_bits
        for probe in _probes(hashes, self.block_bits):
            yield base + probe

    def add(self, hashes: np.ndarray) -> None:
        for place in self._places(hashes):
            np.bitwise_or.at(self.data, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self._places(hashes):
            found &= (self.data[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found


def seen_batch(hashes: np.ndarray) -> pa.RecordBatch:
    """The distinct hashes of an array, and whether it holds them twice."""
    hashes, times = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times > 1)], names=["hash", "again"])


def repeated_hashes(seen: DataFrame, bits: int = FILTER_BITS) -> BitFilter:
    """The filter of all hashes that ``seen`` (from ``seen_batch``) has twice or more."""
    @releasing
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the hashes of some blocks through both filters; returns those blocks of the second."""
        once, twice, owned = BitFilter(ONCE_BITS), BitFilter(bits, BLOCK_BITS), set()
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            again = hashes[batch.column("again").to_numpy(zero_copy_only=False)]
            hashes, times = np.unique(hashes, return_counts=True)
            repeats = np.union1d(again, hashes[(times > 1) | once.has(hashes)])
            once.add(hashes)
            twice.add(repeats)
            owned.update(np.unique(twice.block(repeats)).tolist())
        for block in sorted(owned):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([twice.data[_bytes(block)].tobytes()])],
                                             names=["block", "bits"])

    block = F.pmod(F.shiftrightunsigned("hash", 40), F.lit(bits // BLOCK_BITS))
    found = BitFilter(bits, BLOCK_BITS)
    for row in seen.repartition(block).mapInArrow(fill, "block int, bits binary").toLocalIterator():
        found.data[_bytes(row.block)] = np.frombuffer(row.bits, np.uint8)
    return found


def _bytes(block: int) -> slice:
    return slice(block * BLOCK_BITS >> 3, (block + 1) * BLOCK_BITS >> 3)
