from collections import Counter

import pytest

from tests.llm.samples import SPACES, by_id, documents, table
from vitalis.llm.line_dedup import dedup_lines
from vitalis.llm.repeats import BitFilter, repeated_hashes, seen_batch


def key(line: str) -> str:
    return line.strip(SPACES).translate({k: k + 32 for k in range(65, 91)})


def expected(rows, min_docs, keep_first=False):
    often = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} - {""})
    kept, first = {}, set()
    for doc_id, text in sorted(rows):
        lines, stay = (text or "").split("\n"), []
        for line in lines:
            new = keep_first and key(line) not in first
            first.add(key(line))
            if often[key(line)] < min_docs or new:
                stay.append(line)
        kept[doc_id] = (None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay))
    return kept


@pytest.mark.parametrize("min_docs, keep_first", [(10, False), (2, False), (3, True)])
def test_matches_counting_every_line(spark, min_docs, keep_first):
    rows = documents(5, 80)
    docs = table(spark, rows, "n_lines key lines")
    out = dedup_lines(docs, min_docs, keep_first)
    assert sorted(out.columns) == sorted([*docs.columns, "n_dropped"])
    assert by_id(out, "text", "n_lines", "n_dropped") == expected(rows, min_docs, keep_first)


def test_missing_ids_and_empty_table(spark):
    assert dedup_lines(table(spark, [])).count() == 0
    rows = [(None, "same\nown 1"), (None, "same\nown 2"), (7, "SAME \nown 3"), (7, None)]
    got = dedup_lines(table(spark, rows), 3).collect()
    assert sorted(str(r.text) for r in got) == ["None", "own 1", "own 2", "own 3"]


def test_filter_holds_every_repeat(spark):
    import numpy as np
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    batches = [seen_batch(hashes[:3000]), seen_batch(hashes[2000:]), seen_batch(np.repeat(hashes[:5], 2))]
    seen = spark.createDataFrame([tuple(r.values()) for b in batches for r in b.to_pylist()], "hash long, again boolean")
    found = repeated_hashes(seen, 1 << 20)
    assert isinstance(found, BitFilter) and found.has(hashes[2000:3000]).all() and found.has(hashes[:5]).all()
    assert found.has(hashes[3000:]).mean() < 0.01
