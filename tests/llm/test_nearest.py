import math

import numpy as np

from vitalis.llm.nearest import VantagePointTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int = 900) -> list[tuple]:
    """Clustered vectors with copies, ties and unusable rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    rows = [(k, (centres[k % 8] + rng.normal(size=6) / 4).astype(np.float32).tolist(), 0) for k in range(n)]
    rows += [(n + k, rows[k][1], 0) for k in range(20)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    return rows + [(2000 + 100 * k, v, None) for k, v in enumerate(odd)] + [(None, rows[0][1], 1)]


def expected(rows, k):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v and len(v) == 6
              and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _ in usable])
    points = np.stack([v for _, v in usable])
    out = {}
    for row in np.flatnonzero(ids % 100 == 0):
        away = np.sqrt(((points - points[row]) ** 2).sum(axis=1))
        away[row] = np.inf
        out[int(ids[row])] = [int(ids[j]) for j in np.lexsort((ids, away))[:k]]
    return out


def test_exact_over_shards(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.filter("vec_id % 100 = 0"), 7, shard_rows=200).orderBy("query_id", "rank").collect()
    got: dict[int, list] = {}
    for row in found:
        got.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(got[row.query_id])
    assert got == expected(rows, 7)


def test_few_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (5, [0.0, 1.0], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(table, table).orderBy("query_id").collect()] == [
        (0, 1, 5, math.sqrt(2)), (5, 1, 0, math.sqrt(2))]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_relaxed_pruning_keeps_most_neighbours():
    rng = np.random.default_rng(0)
    points, ids = rng.normal(size=(4000, 8)), np.arange(4000)
    tree = VantagePointTree(ids, points)
    exact, _ = tree.search(ids[:50], points[:50], 10, 1.0)
    loose, _ = tree.search(ids[:50], points[:50], 10, 1.5)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, loose)]) > 0.8
