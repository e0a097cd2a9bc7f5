import pytest
from pyspark.sql import functions as F

from vitalis.operators.selection import page, percentile
from vitalis.sources.tables import read_table


@pytest.mark.parametrize("share", [0, 0.25, 0.5, 0.999, 1])
def test_percentile_of_many_values(spark, sf001, share):
    metrics = read_table(spark, sf001, "health_metrics")
    want = metrics.agg(F.percentile("avg_daily_calories", share)).first()[0]
    assert percentile(metrics, "avg_daily_calories", share, small=20) == pytest.approx(want, abs=1e-9)


def test_percentile_with_one_value_in_most_rows(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 8, 7.5).otherwise(F.col("id") / 3).alias("v"))
    for share in (0.001, 0.1, 0.9, 0.95):
        want = rows.agg(F.percentile("v", share)).first()[0]
        assert percentile(rows, "v", share, small=3) == pytest.approx(want, abs=1e-9)
    assert percentile(rows.filter("v < 0"), "v", 0.5) is None


@pytest.mark.parametrize("offset, size", [(0, 5), (95, 20), (497, 9), (500, 3), (3, 0)])
def test_pages_of_a_sorted_table(spark, offset, size):
    rows = spark.range(500).select(F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("a"), F.format_string("k%03d", "id").alias("k"), "id")
    want = [r.id for r in rows.orderBy(F.col("a").asc_nulls_first(), "k").collect()][offset:offset + size]
    got = page(rows.select("k", "a"), rows, ["a", "k"], offset, size, small=10)
    assert sorted(r.id for r in got.collect()) == sorted(want)
