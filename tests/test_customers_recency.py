import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vitalis import jobs
from vitalis.plans import customers, recency

ORACLES = {
    "premium_customers": customers.PREMIUM_CUSTOMERS_SQL,
    "age_band_or_engineers": customers.AGE_BAND_OR_ENGINEERS_SQL,
    "paid_adults_in_locations": customers.PAID_ADULTS_IN_LOCATIONS_SQL,
    "incomplete_profiles": customers.INCOMPLETE_PROFILES_SQL,
    "users_with_active_device": customers.USERS_WITH_ACTIVE_DEVICE_SQL,
    "customer_locations": customers.CUSTOMER_LOCATIONS_SQL,
    "customer_locations_left": customers.CUSTOMER_LOCATIONS_LEFT_SQL,
    "customer_locations_full": customers.CUSTOMER_LOCATIONS_FULL_SQL,
    "customer_locations_unmatched": customers.CUSTOMER_LOCATIONS_UNMATCHED_SQL,
    "customer_page": customers.CUSTOMER_PAGE_SQL,
    "young_customers_vs_coaches": customers.YOUNG_CUSTOMERS_VS_COACHES_SQL,
    "customer_overview": customers.CUSTOMER_OVERVIEW_SQL,
    "recent_registrations": recency.RECENT_REGISTRATIONS_SQL,
    "recent_metrics": recency.RECENT_METRICS_SQL,
    "lapsed_customers": recency.LAPSED_CUSTOMERS_SQL,
    "recent_buyers_with_metrics": recency.RECENT_BUYERS_WITH_METRICS_SQL,
    "registration_month_metrics": recency.REGISTRATION_MONTH_METRICS_SQL,
    "registration_month_metrics_same_year": recency.REGISTRATION_MONTH_METRICS_SAME_YEAR_SQL,
    "stale_new_devices": recency.STALE_NEW_DEVICES_SQL,
    "monthly_activity": recency.MONTHLY_ACTIVITY_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, ORACLES[name])


def test_sorted_outputs(spark, sf001):
    ages = [r.age for r in jobs.age_band_or_engineers(spark, sf001).collect()]
    assert ages == sorted(ages, key=lambda a: (a is not None, a))
    plans = [r.subscription_type for r in jobs.paid_adults_in_locations(spark, sf001).collect()]
    assert plans == sorted(plans)
    levels = [r.hierarchy_level for r in jobs.coach_hierarchy(spark, sf001).collect()]
    assert levels == list(range(1, len(levels) + 1))


def test_pages_are_disjoint_and_cover(spark, odd):
    from vitalis.sources.tables import read_table
    cust = read_table(spark, odd, "customers")
    total = cust.select("user_id").distinct().count()
    seen = []
    for off in range(0, total + 200, 200):
        seen += [r.user_id for r in customers.customer_page(cust, off, 200).collect()]
    assert len(seen) == len(set(seen)) == total


def test_ge_all_cases(spark):
    cust = spark.createDataFrame([("U1", 20), ("U2", 5), ("U3", None)], "user_id string, age int")
    empty = spark.createDataFrame([], "experience_years int")
    some = spark.createDataFrame([(3,), (6,), (None,), (9,)], "experience_years int")
    assert {r.user_id for r in customers.young_customers_vs_coaches(cust, empty).collect()} == {"U1", "U2"}
    assert {r.user_id for r in customers.young_customers_vs_coaches(cust, some).collect()} == {"U1"}


def test_stale_boundaries(spark):
    from vitalis.sources.tables import SCHEMAS
    import decimal
    rest = ("v1", decimal.Decimal("1.0"), 1, decimal.Decimal("1.0"), 1, 1, True, True, True, True, "Active")
    rows = [("D1", "U1", "t", dt.date(2025, 11, 21), dt.date(2025, 12, 17), *rest),
            ("D2", "U1", "t", dt.date(2025, 11, 20), dt.date(2025, 12, 10), *rest),
            ("D3", "U1", "t", dt.date(2025, 12, 1), dt.date(2025, 12, 18), *rest)]
    df = spark.createDataFrame(rows, SCHEMAS["devices"])
    got = {r.device_id: r.days_since_last_sync for r in recency.stale_new_devices(df).collect()}
    assert got == {"D1": 3}


def test_randomize_dates_repeatable(spark, sf001):
    from vitalis.sources.tables import read_table
    m = read_table(spark, sf001, "health_metrics")
    a = {r.record_id: r.date for r in recency.randomize_dates(m, seed=1).collect()}
    b = {r.record_id: r.date for r in recency.randomize_dates(m, seed=1).collect()}
    c = {r.record_id: r.date for r in recency.randomize_dates(m, seed=2).collect()}
    orig = {r.record_id: r.date for r in m.collect()}
    assert a == b
    inside = [k for k in a if "M000000001" <= k <= "M000000050"]
    assert inside and any(a[k] != c[k] for k in inside)
    assert all(dt.date(2023, 6, 1) <= a[k] < dt.date(2025, 12, 20) for k in inside)
    assert all(a[k] == orig[k] for k in a if k not in inside)
    with pytest.raises(ValueError):
        recency.randomize_dates(m, start=dt.date(2026, 1, 1))


def test_randomize_dates_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(jobs.randomize_dates(spark, root), root, recency.RANDOMIZE_DATES_SQL)


def test_pages_follow_each_other(spark, odd):
    from vitalis.sources.tables import read_table
    cust = read_table(spark, odd, "customers")
    pages = [[r.user_id for r in customers.customer_page(cust, k, 50).collect()] for k in (0, 50, 100)]
    ordered = [r.user_id for r in cust.distinct().orderBy(F.col("age").asc_nulls_first(), "user_id").limit(150).collect()]
    assert sum(pages, []) == ordered


def test_full_location_join_is_split(spark, odd):
    for job in (jobs.customer_locations_full, jobs.customer_locations_unmatched):
        assert "FullOuter" not in job(spark, odd)._jdf.queryExecution().executedPlan().toString()
