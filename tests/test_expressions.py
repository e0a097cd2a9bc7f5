"""Hand-worked cases for the expressions and thresholds."""

import datetime as dt
import decimal

from vitalis.functions.expressions import avg_decimal6, avg_int, minutes_crossed
from vitalis.plans import engagement, recency
from vitalis.sources.tables import SCHEMAS


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-1,), (-2,)], "x int")
    assert df.agg(avg_int("x")).first()[0] == -1
    assert spark.createDataFrame([(None,)], "x int").agg(avg_int("x")).first()[0] is None


def test_decimal_mean_keeps_six_truncated_decimals(spark):
    df = spark.createDataFrame([(decimal.Decimal(v),) for v in ("7.0", "8.0", "8.0")], "x decimal(3,1)")
    assert df.agg(avg_decimal6("x")).first()[0] == decimal.Decimal("7.666666")


def test_minute_boundaries(spark):
    rows = [(dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 0)),
            (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 0, 59)),
            (dt.datetime(2025, 1, 1, 10, 5, 0), dt.datetime(2025, 1, 1, 10, 0, 0))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(minutes_crossed("s", "e")).collect()] == [1, 0, -5]


def _session_tables(spark, durations):
    start = dt.datetime(2025, 12, 13, 10, 0)  # a Saturday within 30 days of the default as_of
    sessions = [(i + 1, "D1", "U1", start + dt.timedelta(hours=i), start + dt.timedelta(hours=i, minutes=m),
                 start + dt.timedelta(hours=i, minutes=m)) for i, m in enumerate(durations)]
    customers = [("U1", 30, "F", "Nurse", "Low", dt.date(2024, 1, 1), "Basic", 1)]
    devices = [("D1", "U1", "band", dt.date(2025, 1, 1), dt.date(2025, 12, 1), "v1", decimal.Decimal("1.0"), 1,
                decimal.Decimal("1.0"), 1, 1, True, True, True, True, "Active")]
    geo = [(1, "Country", "City")]
    return (spark.createDataFrame(sessions, SCHEMAS["device_sessions"]),
            spark.createDataFrame(customers, SCHEMAS["customers"]),
            spark.createDataFrame(devices, SCHEMAS["devices"]),
            spark.createDataFrame(geo, SCHEMAS["geo_location"]))


def test_activity_levels_and_positive_filter(spark):
    sessions, customers, devices, geo = _session_tables(spark, [0, 29, 30, 90, 91])
    enriched = engagement.enriched_sessions(sessions, customers, devices)
    levels = [r.activity_level for r in enriched.orderBy("session_start").collect()]
    assert levels == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH"]
    day = enriched.select("session_day", "is_weekend").distinct().collect()
    assert [(r.session_day, r.is_weekend) for r in day] == [("Saturday", True)]
    kept, _ = engagement.user_device_activity(sessions, customers, devices, geo)
    assert sorted(r.session_duration for r in kept.collect()) == [29, 30, 90, 91]


def test_monthly_activity_flags(spark):
    base = (60, 1000, decimal.Decimal("7.0"), 2000, 30, decimal.Decimal("5.0"), 1, decimal.Decimal("90.00"))
    rows, customers = [], []
    for user, n in enumerate([0, 1, 2, 4, 5]):
        uid = f"U{user}"
        customers.append((uid, 30, "F", None, None, dt.date(2024, 1, 1), "Basic", 1))
        rows += [(f"M{user}-{i}", uid, dt.date(2025, 12, 1 + i), dt.date(2025, 12, 1), *base) for i in range(n)]
    customers.append(("U9", 30, "F", None, None, dt.date(2024, 1, 1), "Basic", 1))
    rows.append(("M9", "U9", dt.date(2025, 11, 30), dt.date(2025, 11, 1), *base))
    out = recency.monthly_activity(spark.createDataFrame(customers, SCHEMAS["customers"]),
                                   spark.createDataFrame(rows, SCHEMAS["health_metrics"]))
    got = {r.user_id: (r.records_this_month, r.activity_flag, r.days_since_last_record) for r in out.collect()}
    assert [got[f"U{u}"][1] for u in range(5)] == ["Low", "Low", "Moderate", "Moderate", "Active"]
    assert got["U0"] == (0, "Low", None)
    assert got["U9"] == (0, "Low", 20)


def test_same_month_ignores_year(spark):
    base = (60, 1000, decimal.Decimal("7.0"), 2000, 30, decimal.Decimal("5.0"), 1, decimal.Decimal("90.00"))
    customers = spark.createDataFrame([("U1", 30, "F", None, None, dt.date(2022, 3, 10), "Basic", 1)],
                                      SCHEMAS["customers"])
    metrics = spark.createDataFrame([("M1", "U1", dt.date(2023, 3, 1), dt.date(2023, 3, 1), *base),
                                     ("M2", "U1", dt.date(2022, 3, 20), dt.date(2022, 3, 1), *base),
                                     ("M3", "U1", dt.date(2022, 4, 1), dt.date(2022, 4, 1), *base)],
                                    SCHEMAS["health_metrics"])
    any_year = {r.record_id for r in recency.registration_month_metrics(customers, metrics).collect()}
    same_year = {r.record_id for r in recency.registration_month_metrics(customers, metrics, True).collect()}
    assert any_year == {"M1", "M2"} and same_year == {"M2"}
