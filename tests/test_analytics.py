import pytest

from tests.oracle import assert_same, duck
from vitalis import jobs
from vitalis.plans import analytics

ORACLES = {
    "overtraining": analytics.OVERTRAINING_SQL,
    "user_window_profile": analytics.USER_WINDOW_PROFILE_SQL,
    "user_window_profile_intended": analytics.USER_WINDOW_PROFILE_INTENDED_SQL,
    "user_window_navigation": analytics.USER_WINDOW_NAVIGATION_SQL,
    "user_window_navigation_intended": analytics.USER_WINDOW_NAVIGATION_INTENDED_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def test_percentile_example(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,)], "avg_exercise_minutes int")
    from pyspark.sql import functions as F
    assert df.agg(F.percentile("avg_exercise_minutes", 0.75)).first()[0] == 32.5


def test_overtraining_approx_is_exact_screen_at_its_threshold(spark, sf001, odd):
    from vitalis.sources.tables import read_table
    for root in (sf001, odd):
        m = read_table(spark, root, "health_metrics")
        t = analytics.overtraining_thresholds(m, approximate=True)
        con = duck(root)
        share = con.execute(
            "SELECT avg(CASE WHEN avg_exercise_minutes <= ? THEN 1.0 ELSE 0.0 END) FROM "
            "(SELECT DISTINCT record_id, avg_exercise_minutes FROM health_metrics) WHERE avg_exercise_minutes IS NOT NULL",
            [t["p75"]]).fetchall()[0][0]
        assert abs(float(share) - 0.75) <= 0.01
        sql = analytics.OVERTRAINING_SQL.replace("quantile_cont(avg_exercise_minutes, 0.75)", str(t["p75"]))
        assert_same(analytics.overtraining(m, approximate=True), root, sql)


def test_rank_columns_match_windows(spark):
    from pyspark.sql import Window, functions as F
    from vitalis.operators.ordering import global_row_number, rank_columns
    rows = [(f"{i:03d}", (i * 7) % 5 if i % 11 else None, f"u{(i * 13) % 17:02d}") for i in range(300)]
    df = spark.createDataFrame(rows, "id string, p int, u string")
    w = Window.partitionBy("p").orderBy("u")
    want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
                     F.row_number().over(Window.partitionBy("p").orderBy("u", "id")).alias("n"),
                     F.ntile(4).over(Window.partitionBy("p").orderBy("u", "id")).alias("t"))
    got = rank_columns(df, [("r", "p", ["u"], "rank"), ("d", "p", ["u"], "dense_rank"), ("n", "p", ["u", "id"], "row_number"),
                            ("t", "p", ["u", "id"], "ntile:4")], unique_key="id", num_ranges=7)
    assert sorted(tuple(r) for r in got.select("id", "r", "d", "n", "t").collect()) == \
        sorted(tuple(r) for r in want.collect())
    numbered = global_row_number(df, [F.col("u"), F.col("id")], name="g", num_ranges=6)
    exp = df.select("id", F.row_number().over(Window.orderBy("u", "id")).alias("g"))
    assert sorted(tuple(r) for r in numbered.select("id", "g").collect()) == sorted(tuple(r) for r in exp.collect())


def test_variance_example(spark):
    import datetime as dt
    import decimal
    from vitalis.sources.tables import SCHEMAS
    base = (dt.date(2025, 1, 1), dt.date(2025, 1, 1), 60, 1000, decimal.Decimal("7.0"))
    rows = [(f"M{i}", "U1", *base, c, 10, decimal.Decimal("5.0"), 1, decimal.Decimal("90.00"))
            for i, c in enumerate([1, 2, 4])]
    rows.append(("M9", "U2", *base, 5, 10, decimal.Decimal("5.0"), 1, decimal.Decimal("90.00")))
    df = spark.createDataFrame(rows, SCHEMAS["health_metrics"])
    got = {r.user_id: (r.CalorieVariancePerUser, r.CalorieStdDevPerUser)
           for r in analytics.user_window_profile_intended(df).collect()}
    assert got["U1"] == (decimal.Decimal("2.33"), decimal.Decimal("1.53"))
    assert got["U2"] == (None, None)


def test_approximate_percentile_takes_the_nearer_value(spark):
    rows = [(f"M{k}", 10 if k < 74 else 20 if k < 95 else 30) for k in range(100)]
    metrics = spark.createDataFrame(rows, "record_id string, avg_exercise_minutes int").selectExpr(
        "*", "1000 AS avg_daily_steps", "CAST(7 AS decimal(3,1)) AS avg_sleep_hours")
    assert analytics.overtraining_thresholds(metrics, approximate=True)["p75"] == 10


def test_window_profile_shuffles_the_records_once(spark, sf001, monkeypatch):
    from vitalis.operators import ordering
    write, plans = ordering.written, {}

    def written(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, job)

    monkeypatch.setattr(ordering, "written", written)
    jobs.user_window_profile(spark, sf001)
    assert plans["ranges"].count("Exchange ") == 1


def test_window_profile_with_copies_and_nulls(spark, tmp_path):
    import datetime as dt
    import decimal
    from vitalis.sources.tables import SCHEMAS
    rows = []
    for i in range(60):
        day = dt.date(2025, 1, 1 + i % 7)
        row = (f"M{i:02d}", f"U{i % 9}", day, day.replace(day=1), None if i % 5 == 0 else 60 + i, None if i % 4 == 0 else i % 3 * 1000,
               None if i % 6 == 0 else decimal.Decimal(i % 3 + 6), None if i % 9 == 0 else 2000 + i, 10, decimal.Decimal("5.0"),
               None if i % 8 == 0 else i % 2, decimal.Decimal("90.00"))
        rows += [row] * (1 + i % 3)
    spark.createDataFrame(rows, SCHEMAS["health_metrics"]).coalesce(1).write.parquet(str(tmp_path / "rows"))
    next((tmp_path / "rows").glob("part-*.parquet")).rename(tmp_path / "health_metrics.parquet")
    assert_same(jobs.user_window_profile(spark, str(tmp_path)), str(tmp_path), analytics.USER_WINDOW_PROFILE_SQL)


def test_only_rankings_with_many_partitions_shuffle_the_rows(spark, monkeypatch):
    from pyspark.sql import Window, functions as F
    from vitalis.operators import ordering
    rows = [(f"{i:03d}", i % 3 if i % 11 else None, i * 7 % 150, f"u{i * 13 % 17:02d}") for i in range(300)]
    df = spark.createDataFrame(rows, "id string, few int, many int, u string")
    monkeypatch.setattr(ordering, "BROADCAST_ROW_LIMIT", 100)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ordering.rank_columns(df, [("m", "many", ["u", "id"], "row_number"), ("r", "few", ["u"], "rank"),
                                         ("d", "few", ["u"], "dense_rank")], unique_key="id", num_ranges=7)
        plan = got._jdf.queryExecution().executedPlan().toString()
        found = sorted(tuple(r) for r in got.select("id", "m", "r", "d").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 2)
    w = Window.partitionBy("few").orderBy("u")
    want = df.select("id", F.row_number().over(Window.partitionBy("many").orderBy("u", "id")), F.rank().over(w), F.dense_rank().over(w))
    assert found == sorted(tuple(r) for r in want.collect())
