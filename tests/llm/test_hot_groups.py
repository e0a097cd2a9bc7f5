import pytest
from pyspark.sql import functions as F

from vitalis.llm.hot_groups import join_groups


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_of_one_large_and_many_small_groups(spark, how):
    kind = F.when(F.col("id") % 3 == 0, "large").when(F.col("id") % 50 != 1, F.format_string("k%d", F.col("id") % 700))
    rows = spark.range(6000).select("id", kind.alias("kind"))
    groups = rows.groupBy("kind").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 3")
    got = join_groups(rows, groups, ["kind"], "n", ["id"], how)
    want = rows.join(groups, "kind", how)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


def test_the_rows_of_a_large_group_are_dealt_over_tasks(spark):
    rows = spark.range(9000).select("id", F.lit("same").alias("kind"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_groups(rows, rows.groupBy("kind").agg(F.count("*").alias("n")), ["kind"], "n", ["id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 9000 and max(sizes) < 4500


def test_no_groups(spark):
    rows = spark.range(3).select("id", F.lit(None).cast("string").alias("kind"))
    none = rows.groupBy("kind").agg(F.count("*").alias("n")).filter("n > 9")
    assert join_groups(rows, none, ["kind"], "n", ["id"]).count() == 0
    assert join_groups(rows, none, ["kind"], "n", ["id"], "left").count() == 3


def test_finding_large_groups_takes_no_join(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "large").otherwise(F.format_string("k%d", "id")).alias("kind"))
    groups = rows.groupBy("kind").agg(F.count("*").alias("n"))
    plan = join_groups(rows, groups, ["kind"], "n", ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
