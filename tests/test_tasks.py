import pytest
from pyspark.sql import functions as F

from vitalis.operators import tasks
from vitalis.plans import analytics, cohorts, engagement
from vitalis.sources.tables import SCHEMAS


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)


def _table(spark, name, rows, **columns):
    """``rows`` rows of a table with these SQL expressions over ``id``; other columns hold a constant of their type."""
    other = {"string": "'Active'", "date": "DATE'2025-12-01'", "boolean": "true", "timestamp_ntz": "TIMESTAMP_NTZ'2025-12-01 10:00:00'"}
    fields = SCHEMAS[name].fields
    return spark.range(rows).select(*[
        F.expr(columns.get(f.name, other.get(f.dataType.simpleString(), "1"))).cast(f.dataType).alias(f.name) for f in fields])


def _sessions(spark, rows):
    start = "TIMESTAMP_NTZ'2025-12-01 10:00:00' + make_dt_interval(0, 0, 0, id)"
    return _table(spark, "device_sessions", rows, session_id="id", device_id="concat('D', id div 100000)", user_id="concat('U', id % 40)",
                  session_start=start, session_end=f"{start} + INTERVAL 5 MINUTES")


def test_user_reports_get_more_tasks_with_more_rows(spark, small_tasks):
    metrics = _table(spark, "health_metrics", 1000, record_id="concat('M', id)", user_id="concat('U', id % 100)")
    profile = analytics.user_window_profile_intended(metrics)
    assert profile.rdd.getNumPartitions() == 20 and profile.count() == 1000


def test_wear_time_gets_more_tasks_with_more_rows(spark, small_tasks):
    worn = cohorts.daily_wear_time(_sessions(spark, 1000))
    assert worn.rdd.getNumPartitions() == 20 and worn.count() == 40


def test_activity_of_one_device_is_shared_by_tasks(spark, small_tasks):
    customers = _table(spark, "customers", 40, user_id="concat('U', id)", age="30", gender="'F'", location_id="1")
    devices = _table(spark, "devices", 3, device_id="concat('D', id)")
    geo = _table(spark, "geo_location", 1, location_id="1")
    kept, aside = engagement.user_device_activity(_sessions(spark, 1000), customers, devices, geo)
    assert kept.rdd.getNumPartitions() == 20 and kept.count() == 1000 and aside.count() == 0


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark, small_tasks):
    rows = spark.range(2000).selectExpr("CASE WHEN id < 1500 THEN 'a' WHEN id < 1990 THEN concat('k', id % 100) END AS key", "id AS n")
    table = spark.createDataFrame([("a", 1), ("a", 2), ("k7", 3), ("z", 4), (None, 5)], "key string, v int")
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("false", "-1")):
            spark.conf.set(name, value)
        joined = tasks.join_lookup(rows, table, "key", tasks.frequent_keys(rows, "key"), "n")
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 1500
        assert sorted(joined.collect()) == sorted(rows.join(table, "key").collect())
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_joins_get_more_tasks_with_more_sessions(spark, small_tasks):
    customers = _table(spark, "customers", 40, user_id="concat('U', id)", age="30", gender="'F'", location_id="1")
    devices = _table(spark, "devices", 3, device_id="concat('D', id)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        enriched = engagement.enriched_sessions(_sessions(spark, 1000), customers, devices)
        assert enriched.rdd.getNumPartitions() == 20 and enriched.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clean_tables_get_more_tasks_with_more_rows(spark, small_tasks):
    customers = _table(spark, "customers", 1000, user_id="concat('U', id div 2)", age="30", gender="'F'", location_id="1")
    people = engagement.clean_customers(customers.localCheckpoint())  # else the plan knows that most columns are constant
    assert people.rdd.getNumPartitions() == 20 and people.count() == 500
    devices = engagement.clean_devices(_table(spark, "devices", 1000, device_id="concat('D', id)"))
    assert devices.rdd.getNumPartitions() == 20 and devices.count() == 1000


def test_users_of_a_profile_are_told_apart_by_tasks_that_follow_the_rows(spark, small_tasks, capsys):
    rows = spark.range(1000).selectExpr("if(id < 0, 'Sunday', 'Monday') AS session_day", "int(10 + id div 1000) AS session_hour",
                                        "if(id < 0, 'HIGH', 'LOW') AS activity_level", "id < 0 AS is_weekend",
                                        "concat('U', id % 400) AS user_id", "5 AS session_duration")
    profile = engagement.session_activity_profile(rows, tasks.task_count(rows))
    profile.explain()
    by_user = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line and "user_id" in line]
    assert len(by_user) == 1 and ", 20), REPARTITION_BY_NUM" in by_user[0]
    assert profile.collect() == [("Monday", 10, "LOW", False, 1000, 400, 5000)]
