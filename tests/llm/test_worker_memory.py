import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitalis.llm.worker_memory import releasing

_KEPT = []


def _held() -> int:
    """MB of this process's own memory."""
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"Pss_Anon:\s+(\d+)", file.read())[1]) >> 10


def _busy(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills 200 MB in pieces too small for the allocator to hand them back by itself."""
    pieces = [np.ones(12_000) for _ in range(2_000)]
    _KEPT.append(np.ones(12_000))  # lies behind the others and outlives them
    yield pa.RecordBatch.from_arrays([pa.array([len(pieces)])], names=["n"])


def test_a_worker_gives_back_what_its_task_took():
    before = _held()
    assert [batch.num_rows for batch in releasing(_busy)(iter([]))] == [1]
    assert _held() - before < 100


def test_results_and_kind_of_function_stay(spark):
    @F.arrow_udf("long")
    @releasing
    def doubled(numbers: pa.Array) -> pa.Array:
        return pa.array([2 * n for n in numbers.to_pylist()])

    assert [row[0] for row in spark.range(3).select(doubled("id")).collect()] == [0, 2, 4]
