import numpy as np
import pytest

from vitalis.llm import whitening
from vitalis.llm.jobs import whitened_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def made_up(n, dims=5, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))
    return [(k, [float(np.float32(v)) for v in row], 0) for k, row in enumerate(x)]


@pytest.mark.parametrize("largest", [3, 1000, 1 << 40])
def test_products_are_exact(largest):
    x = np.random.default_rng(largest).integers(-largest, largest, (150, 4))
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(4)] for i in range(4)]
    assert whitening.products(x).tolist() == want


def test_whitened_vectors_against_numpy(spark, tmp_path):
    rows = made_up(400)
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 5, 1), (903, [float("inf")] * 5, 1),
           (904, [], 1), (905, [1.0, 2.0], 1), rows[7]]
    table(spark, rows + odd).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows + [rows[7]]])).astype(int) + 100_000
    n, s = len(x), x.sum(axis=0)
    assert set(got.n) == {n} and len(got) == n * 5 and not set(got.vec_id) & set(range(900, 910))
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    one = got[got.vec_id == 11].sort_values("component")
    assert set(one.deviation) == {sum(int(n * a - b) ** 2 for a, b in zip(x[11], s))}
    want = (x[11] - s / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    assert np.allclose(np.abs(one.whitened), np.abs(want), atol=1e-9)
    assert np.allclose(one.explained, variances[::-1] / variances.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    white = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=0.05)


def test_large_entries_stay_exact(spark):
    rows = [(k, [1e12 * k, -3e11 * k * k, float(k % 2)], 0) for k in range(20)]
    model = whitening.fit(table(spark, rows))
    entries = [[int(np.floor(1024 * float(np.float32(v)))) + 100_000 for v in row[1]] for row in rows]
    assert model.sums == tuple(sum(column) for column in zip(*entries))
    one = whitening.whiten(table(spark, rows), model).filter("vec_id = 3").first()
    assert one.deviation == sum((20 * v - s) ** 2 for v, s in zip(entries[3], model.sums))


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [0.5, 0.25], 0)], [(k, [0.5, 0.25], 0) for k in range(4)]])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitening.fit(table(spark, rows)) is None
    assert whitening.whiten(table(spark, rows), None).count() == 0


def test_directions_without_variance_are_left_out(spark):
    rows = [(k, [0.1 * k, 0.5, 0.2 * k * k], 0) for k in range(9)]
    assert len(whitening.fit(table(spark, rows)).variances) == 2
