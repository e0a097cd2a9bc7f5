import pytest

from tests.oracle import assert_same
from vitalis import jobs
from vitalis.functions.sql import register_functions
from vitalis.plans.places import LOCATION_HEALTH_SQL
from vitalis.sources.tables import read_table


@pytest.fixture
def trend(spark, sf001):
    register_functions(spark, read_table(spark, sf001, "health_metrics"))
    return jobs.user_daily_trend(spark, sf001)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_health_score_in_sql(spark, trend):
    row = spark.sql("SELECT health_score(8000, 7.5, 60), health_score(0, 0, 200), health_score(90000, 9, 50), health_score(8000, NULL, 60)").first()
    assert tuple(row) == (57, 0, 100, None)


def test_trend_of_one_user_equals_the_report(spark, trend):
    user = trend.groupBy("user_id").count().orderBy("count", ascending=False).first().user_id
    one = spark.sql(f"SELECT * FROM user_daily_trend('{user}')")
    want = trend.filter(trend.user_id == user)
    assert one.columns == trend.columns and sorted(one.collect()) == sorted(want.collect())
    assert f"EqualTo(user_id,{user})" in plan_of(one)
    assert spark.sql("SELECT * FROM user_daily_trend('nobody')").isEmpty()


def test_trends_of_many_users_take_one_scan(spark, sf001, trend):
    read_table(spark, sf001, "customers").select("user_id").distinct().createOrReplaceTempView("people")
    many = spark.sql("SELECT t.* FROM people p, LATERAL user_daily_trend(p.user_id) t")
    want = trend.join(spark.table("people"), "user_id", "left_semi").select(*trend.columns)
    assert many.exceptAll(want).isEmpty() and want.exceptAll(many).isEmpty()
    assert plan_of(many).count("health_metrics.parquet") == 1


def test_location_health_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(jobs.location_health(spark, root), root, LOCATION_HEALTH_SQL)
