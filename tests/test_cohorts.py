import collections

import pytest

from tests.oracle import assert_same
from vitalis import jobs
from vitalis.plans import cohorts, engagement

ORACLES = {
    "retention_cohorts": cohorts.RETENTION_COHORTS_SQL,
    "purchase_effect": cohorts.PURCHASE_EFFECT_SQL,
    "daily_wear_time": cohorts.DAILY_WEAR_TIME_SQL,
    "customer_quarantine": engagement.CUSTOMER_QUARANTINE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def test_shared_device_groups(spark, odd):
    from vitalis.sources.tables import read_table
    users = collections.defaultdict(set)
    for row in read_table(spark, odd, "device_sessions").select("user_id", "device_id").collect():
        users[row.device_id].add(row.user_id)
    group = {user: user for own in users.values() for user in own}
    for own in users.values():
        if len(own) <= 10:
            joined = {group[user] for user in own}
            group = {user: min(joined) if label in joined else label for user, label in group.items()}
    sizes = collections.Counter(group.values())
    got = {r.user_id: (r.group_id, r.group_size) for r in jobs.shared_device_groups(spark, odd).collect()}
    assert got == {user: (label, sizes[label]) for user, label in group.items()}


def test_overlaps_and_midnight(spark):
    rows = [("U1", "D1", "2025-01-01 23:00:00", "2025-01-02 01:00:00"), ("U1", "D2", "2025-01-02 00:30:00", "2025-01-02 02:00:00"),
            ("U1", "D2", "2025-01-02 05:00:00", "2025-01-02 05:00:00")]
    sessions = spark.createDataFrame(rows, "user_id string, device_id string, s string, e string").selectExpr(
        "user_id", "device_id", "CAST(s AS timestamp_ntz) AS session_start", "CAST(e AS timestamp_ntz) AS session_end")
    got = sorted((str(r.day), r.worn_seconds, r.devices) for r in cohorts.daily_wear_time(sessions).collect())
    assert got == [("2025-01-01", 3600, 1), ("2025-01-02", 7200, 2)]


def test_error_log_is_written_once_and_emptied(spark, odd, tmp_path):
    out = str(tmp_path)
    jobs.workout_device_update(spark, odd, out).count()
    first = spark.read.parquet(f"{out}/error_log")
    removed = first.count()
    reset = jobs.error_log_reset(spark, odd, out).first()  # runs the routine again first
    assert (reset.rows_removed, reset.rows_left) == (removed, 0) and removed > 0
    assert spark.read.parquet(f"{out}/error_log").schema == first.schema
    jobs.workout_device_update(spark, odd, out).count()
    assert spark.read.parquet(f"{out}/error_log").count() == removed
