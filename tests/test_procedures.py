import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vitalis import jobs
from vitalis.plans import procedures
from vitalis.sources.tables import SCHEMAS

ORACLES = {
    "summary_request_rejections": procedures.SUMMARY_REQUEST_REJECTIONS_SQL,
    "user_health_summary": procedures.USER_HEALTH_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def brute_force_update(root, max_frequency=7):
    """A row-by-row model of the update routine, one request at a time."""
    con = duck(root)
    reqs = con.execute("SELECT DISTINCT request_id, user_id, workout_increment, new_device_status, requested_at "
                       "FROM workout_update_requests ORDER BY requested_at, request_id").fetchall()
    freq = {}
    for rid, uid, wf in con.execute("SELECT DISTINCT record_id, user_id, workout_frequency FROM health_metrics").fetchall():
        freq.setdefault(uid, {})[rid] = wf
    status = {}
    for did, uid, st in con.execute("SELECT device_id, user_id, device_status FROM devices").fetchall():
        status[did] = (uid, st)
    outcomes = {}
    for rid, uid, inc, new_status, _ in reqs:
        if uid not in freq:
            outcomes[rid] = "rejected"
            continue
        if inc is not None and inc < 0:
            outcomes[rid] = "rejected"
            continue
        new = {k: (None if (v is None or inc is None) else v + inc) for k, v in freq[uid].items()}
        if any(v is not None and not (0 <= v <= max_frequency) for v in new.values()):
            outcomes[rid] = "failed"
            continue
        outcomes[rid] = "applied"
        freq[uid] = new
        if new_status is not None:
            for did, (owner, _) in list(status.items()):
                if owner == uid:
                    status[did] = (owner, new_status)
    return outcomes, freq, status


def test_update_matches_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        outcomes, freq, status = brute_force_update(root)
        got = {r.request_id: r.outcome for r in jobs.workout_device_update(spark, root).collect()}
        assert got == outcomes
        metrics = {r.record_id: r.workout_frequency for r in jobs.workout_updated_metrics(spark, root).collect()}
        assert metrics == {rid: v for user in freq.values() for rid, v in user.items()}
        devices = {r.device_id: r.device_status for r in jobs.workout_updated_devices(spark, root).collect()}
        assert devices == {d: st for d, (_, st) in status.items()}
        errors = {r.request_id for r in jobs.workout_error_log(spark, root).collect()}
        assert errors == {k for k, v in outcomes.items() if v == "failed"}


def _tables(spark, freqs, requests):
    day = dt.date(2025, 12, 1)
    m = [(f"M{i}", "U1", day, day, 60, 1000, decimal.Decimal("7.0"), 2000, 30, decimal.Decimal("5.0"), f,
          decimal.Decimal("90.00")) for i, f in enumerate(freqs)]
    d = [("D1", "U1", "t", day, day, "v1", decimal.Decimal("1.0"), 1, decimal.Decimal("1.0"), 1, 1, True, True,
          True, True, "Inactive")]
    r = [(i + 1, u, inc, st, dt.datetime(2025, 12, 1, 10, i)) for i, (u, inc, st) in enumerate(requests)]
    return (spark.createDataFrame(r, SCHEMAS["workout_update_requests"]),
            spark.createDataFrame(m, SCHEMAS["health_metrics"]), spark.createDataFrame(d, SCHEMAS["devices"]))


def test_failed_request_changes_nothing(spark):
    reqs, metrics, devices = _tables(spark, [3, 7], [("U1", 1, "Active")])
    res = procedures.workout_device_update(reqs, metrics, devices)
    assert [r.outcome for r in res["outcomes"].collect()] == ["failed"]
    assert sorted(r.workout_frequency for r in res["metrics"].collect()) == [3, 7]
    assert [r.device_status for r in res["devices"].collect()] == ["Inactive"]
    errors = res["errors"].collect()
    assert len(errors) == 1 and errors[0].error_date == dt.datetime(2025, 12, 20, 12)


def test_sequence_and_rejections(spark):
    reqs, metrics, devices = _tables(spark, [1, 2], [("U1", 3, "Active"), ("U1", -1, None), ("U9", 1, None),
                                                    ("U1", 3, None), ("U1", 1, "Lost")])
    res = procedures.workout_device_update(reqs, metrics, devices)
    got = {r.request_id: (r.outcome, r.message) for r in res["outcomes"].collect()}
    assert got[1] == ("applied", None)
    assert got[2] == ("rejected", procedures.NEGATIVE_INCREMENT)
    assert got[3] == ("rejected", procedures.NO_RECORDS)
    assert got[4][0] == "failed"
    assert got[5] == ("applied", None)
    assert sorted(r.workout_frequency for r in res["metrics"].collect()) == [5, 6]
    assert [r.device_status for r in res["devices"].collect()] == ["Lost"]


def test_summary_example(spark):
    day = dt.date(2025, 12, 1)
    m = [(f"M{i}", "U1", day, day, 60, s, decimal.Decimal("7.0"), 2000, 30, decimal.Decimal("5.0"), 1,
          decimal.Decimal("90.00")) for i, s in enumerate([100, None, 5000])]
    d = [(f"D{i}", "U1", "t", day, day, "v1", decimal.Decimal("1.0"), 1, decimal.Decimal("1.0"), 1, 1, True, True,
          True, True, "Active") for i in range(2)]
    c = [("U1", 30, "F", None, None, day, "Basic", 1)]
    r = [(1, "U1", None, day, None, dt.datetime(2025, 12, 1))]
    out = procedures.user_health_summary(spark.createDataFrame(r, SCHEMAS["summary_requests"]),
                                         spark.createDataFrame(c, SCHEMAS["customers"]),
                                         spark.createDataFrame(m, SCHEMAS["health_metrics"]),
                                         spark.createDataFrame(d, SCHEMAS["devices"]))
    assert out.count() == 4
