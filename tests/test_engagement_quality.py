import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from vitalis import jobs
from vitalis.plans import engagement, maintenance, quality

ORACLES = {
    "dedup_sessions": engagement.DEDUP_SESSIONS_SQL,
    "active_sessions": engagement.ACTIVE_SESSIONS_SQL,
    "clean_customers": engagement.CLEAN_CUSTOMERS_SQL,
    "clean_devices": engagement.CLEAN_DEVICES_SQL,
    "enriched_sessions": engagement.ENRICHED_SESSIONS_SQL,
    "user_device_activity": engagement.USER_DEVICE_ACTIVITY_SQL,
    "engagement_by_location": engagement.ENGAGEMENT_BY_LOCATION_SQL,
    "session_activity_profile": engagement.SESSION_ACTIVITY_PROFILE_SQL,
    "device_daily_usage": engagement.DEVICE_DAILY_USAGE_SQL,
    "customer_rule_violations": engagement.CUSTOMER_RULE_VIOLATIONS_SQL,
    "clean_customer_length_violations": engagement.CLEAN_CUSTOMER_LENGTH_VIOLATIONS_SQL,
    "customer_key_violations": quality.CUSTOMER_KEY_VIOLATIONS_SQL,
    "device_null_violations": quality.DEVICE_NULL_VIOLATIONS_SQL,
    "device_orphans": quality.DEVICE_ORPHANS_SQL,
    "session_orphans": quality.SESSION_ORPHANS_SQL,
    "session_key_violations": quality.SESSION_KEY_VIOLATIONS_SQL,
    "metric_rule_violations": quality.METRIC_RULE_VIOLATIONS_SQL,
    "metric_orphans": quality.METRIC_ORPHANS_SQL,
    "archive_metrics": maintenance.ARCHIVE_METRICS_SQL,
    "device_last_sync_upsert": maintenance.DEVICE_LAST_SYNC_UPSERT_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def test_approx_daily_active_users(spark, sf001):
    got = {r.day: (r.sessions, r.active_users) for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    want = duck(sf001).execute(
        "SELECT CAST(session_start AS DATE), count(*), count(DISTINCT user_id) FROM device_sessions GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, n, users in want:
        assert got[day][0] == n
        assert abs(got[day][1] - users) <= 0.05 * users


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.device_type: r for r in jobs.approx_session_duration_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute("""
        WITH d AS (SELECT DISTINCT device_id, user_id, session_start, session_end FROM device_sessions)
        SELECT v.device_type, datediff('minute', TIMESTAMP '1900-01-01', session_end)
                              - datediff('minute', TIMESTAMP '1900-01-01', session_start)
        FROM d JOIN devices v USING (device_id) WHERE v.device_type IS NOT NULL""").fetchall()
    groups = {}
    for t, m in rows:
        groups.setdefault(t, []).append(m)
    assert set(groups) == set(got)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].sessions == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quality_report_unites_checks(spark, odd):
    report = jobs.quality_report(spark, odd)
    rules = {r.rule for r in report.select("rule").distinct().collect()}
    assert "key" in rules and "fk_user" in rules and "activity_key" in rules
    parts = (jobs.customer_key_violations(spark, odd).count() + jobs.customer_rule_violations(spark, odd).count()
             + jobs.device_null_violations(spark, odd).count() + jobs.device_orphans(spark, odd).count()
             + jobs.session_orphans(spark, odd).count() + jobs.session_key_violations(spark, odd).count()
             + jobs.metric_rule_violations(spark, odd).count() + jobs.metric_orphans(spark, odd).count()
             + jobs.clean_customer_length_violations(spark, odd).count())
    assert report.count() == parts
    with pytest.raises(Exception):
        jobs.quality_report(spark, odd, fail_on_violation=True)


def test_minutes_and_levels(spark):
    rows = [(1, "D1", "U1", dt.datetime(2025, 12, 10, 10, 0, 59), dt.datetime(2025, 12, 10, 10, 1, 0),
             dt.datetime(2025, 12, 10, 11)),
            (2, "D1", "U1", dt.datetime(2025, 12, 10, 10, 0, 0), dt.datetime(2025, 12, 10, 10, 0, 59),
             dt.datetime(2025, 12, 10, 11)),
            (3, "D1", "U1", dt.datetime(2025, 12, 10, 10, 5, 0), dt.datetime(2025, 12, 10, 10, 0, 0),
             dt.datetime(2025, 12, 10, 11))]
    from vitalis.sources.tables import SCHEMAS
    df = spark.createDataFrame(rows, SCHEMAS["device_sessions"])
    got = {str(r.session_end.time()): r.session_duration for r in engagement.active_sessions(df).collect()}
    assert got == {"10:01:00": 1, "10:00:59": 0, "10:00:00": -5}


def test_activity_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    a = jobs.user_device_activity(spark, sf001, out_dir=out).count()
    b = jobs.user_device_activity(spark, sf001, out_dir=out).count()
    assert a == b > 0


def test_quarantines_written(spark, odd, tmp_path):
    out = str(tmp_path)
    from vitalis.sources.tables import read_table
    kept = jobs.clean_customers(spark, odd, out_dir=out).count()
    set_aside = spark.read.parquet(f"{out}/customer_quarantine").select("user_id").distinct().count()
    assert kept + set_aside == read_table(spark, odd, "customers").select("user_id").distinct().count()
    jobs.clean_devices(spark, odd, out_dir=out)
    assert spark.read.parquet(f"{out}/device_quarantine").count() > 0
    jobs.enriched_sessions(spark, odd, out_dir=out)
    wide = spark.read.parquet(f"{out}/enriched_quarantine")
    assert set(wide.columns) == {"user_id", "device_id", "session_start", "column_name", "length"}


def test_zone_free_time_parts(spark):
    from vitalis.functions.expressions import hour_start, iso_text, weekday_name
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00' AS t UNION ALL "
                       "SELECT TIMESTAMP_NTZ'2025-12-20 23:59:59.000123'")
        got = df.select(hour_start("t").alias("h"), iso_text("t").alias("s"), weekday_name("t").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.h for r in got] == [dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 12, 20, 23)]
    assert [r.s for r in got] == ["2025-03-09T02:30:00", "2025-12-20T23:59:59.000123"]
    assert [r.d for r in got] == ["Sunday", "Saturday"]


def test_quality_report_matches_sql(spark, sf001, odd, tmp_path):
    for i, root in enumerate((sf001, odd)):
        assert_same(jobs.quality_report(spark, root, out_dir=str(tmp_path / str(i))), root, quality.QUALITY_REPORT_SQL)
