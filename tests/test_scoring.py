import datetime as dt
import decimal

import pytest

from tests.oracle import assert_same
from vitalis import jobs
from vitalis.plans import scoring
from vitalis.sources.tables import SCHEMAS

ORACLES = {
    "health_score": scoring.HEALTH_SCORE_SQL,
    "user_daily_trend": scoring.USER_DAILY_TREND_SQL,
    "health_score_report": scoring.HEALTH_SCORE_REPORT_SQL,
    "health_score_report_per_user": scoring.HEALTH_SCORE_REPORT_PER_USER_SQL,
    "monthly_user_metrics": scoring.MONTHLY_USER_METRICS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def _metrics(spark, rows):
    full = []
    for r in rows:
        rid, uid, day, steps, sleep, hr = r
        full.append((rid, uid, day, day.replace(day=1), hr, steps, sleep, 2000, 30,
                     decimal.Decimal("5.0"), 3, decimal.Decimal("90.00")))
    return spark.createDataFrame(full, SCHEMAS["health_metrics"])


def test_score_examples(spark):
    d = dt.date(2025, 1, 1)
    df = _metrics(spark, [
        ("M1", "U1", d, 10000, decimal.Decimal("7.5"), 70),
        ("M2", "U1", d, 500, decimal.Decimal("3.0"), 110),
        ("M3", "U1", d, 20000, decimal.Decimal("9.0"), 50),
        ("M4", "U1", d, None, decimal.Decimal("9.0"), 50),
        ("M5", "U1", d, -999, decimal.Decimal("0.1"), -7),
    ])
    got = {r.record_id: r.health_score for r in scoring.record_health_scores(df).collect()}
    # -999 div 200 = -4; 0.5; -7 div 3 = -2 -> -4 + 0.5 + 2 = -1.5 -> -1 -> clamped 0
    assert got == {"M1": 64, "M2": 0, "M3": 100, "M4": None, "M5": 0}


def _three_days(spark):
    s = decimal.Decimal("7.0")
    return _metrics(spark, [
        ("M1", "U1", dt.date(2025, 1, 1), 1000, s, 60),
        ("M2", "U1", dt.date(2025, 1, 2), 4000, s, 60),
        ("M3", "U1", dt.date(2025, 1, 3), 2000, s, 60),
        ("M3", "U1", dt.date(2025, 1, 3), 2000, s, 60),  # a repeated copy counts once
    ])


def test_trend_example(spark):
    rows = sorted(scoring.user_daily_trend(_three_days(spark)).collect(), key=lambda r: r.date)
    assert [r.prev_day_steps for r in rows] == [1000, 1000, 4000]
    assert [r.step_difference for r in rows] == [0, 3000, -2000]
    assert [r.health_score for r in rows] == [20, 35, 25]


def test_report_example_fan_out(spark):
    rows = scoring.health_score_report(_three_days(spark)).collect()
    assert len(rows) == 9
    assert {(r.latest_health_score, r.avg_step_difference, r.max_health_score, r.total_records_for_user)
            for r in rows} == {(25, 333, 35, 9)}
    assert sorted(r.seven_day_rolling_steps for r in rows) == sorted(
        [1000, 1000, 1000, 1750, 2200, 2500, 2428, 2571, 2714])


def test_report_example_per_user(spark):
    rows = sorted(scoring.health_score_report_per_user(_three_days(spark)).collect(), key=lambda r: r.date)
    assert [r.seven_day_rolling_steps for r in rows] == [1000, 2500, 2333]
    assert {r.total_records_for_user for r in rows} == {3}


def test_previous_null_has_no_fallback(spark):
    s = decimal.Decimal("7.0")
    df = _metrics(spark, [
        ("M1", "U1", dt.date(2025, 1, 1), 5, s, 60),
        ("M2", "U1", dt.date(2025, 1, 2), None, s, 60),
        ("M3", "U1", dt.date(2025, 1, 3), 9, s, 60),
    ])
    rows = sorted(scoring.user_daily_trend(df).collect(), key=lambda r: r.date)
    assert [r.prev_day_steps for r in rows] == [5, 5, None]


def test_report_comes_out_sorted(spark, sf001):
    rows = jobs.health_score_report(spark, sf001).collect()
    keys = [(-1 if r.latest_health_score is None else r.latest_health_score) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_report_per_user_works_out_its_windows_once(spark, sf001):
    report = jobs.health_score_report_per_user(spark, sf001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "Window" not in plan


def test_latest_score_is_the_last_record_s_even_if_it_has_none(spark):
    one, two, sleep = dt.date(2025, 1, 1), dt.date(2025, 1, 2), decimal.Decimal("7.0")
    df = _metrics(spark, [("M1", "U1", one, 1000, sleep, 60), ("M3", "U1", two, None, sleep, 60), ("M2", "U1", two, 4000, sleep, 60),
                          ("M4", "none", one, 1000, sleep, 60), ("M4", "none", one, 1000, sleep, 60)])
    got = [(r.record_id, r.latest_health_score, r.max_health_score, r.total_records_for_user)
           for r in scoring.health_score_report_per_user(df.replace("none", None, ["user_id"])).collect()]
    assert got == [("M4", 20, 20, 1), ("M1", None, 35, 3), ("M2", None, 35, 3), ("M3", None, 35, 3)]
