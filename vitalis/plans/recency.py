"""Date-window reports: recent customers, records, buyers, lapsed users,
stale devices, monthly activity, and the repeatable date randomiser.

Every report takes ``as_of`` (default 2025-12-20 12:00:00) instead of reading
the clock.  Cut-offs on date columns are computed on the driver as date
literals, so the comparisons are on bare columns and reach the parquet scan as
pushed filters.  Date cut-offs use as_of's date; cut-offs that keep the time
of day compare a date as its midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.expressions import (add_months, date_lit, days_between, first_date_at_or_after,
                                           last_date_before, row_random, to_datetime)
from vitalis.plans.common import METRIC_COLUMNS, distinct_customers, distinct_records


def recent_registrations(customers: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Customers registered on or after today minus ``days`` (no upper bound)."""
    cutoff = to_datetime(as_of).date() - dt.timedelta(days=days)
    return (distinct_customers(customers, ("user_id", "occupation", "income_bracket", "registration_date"))
            .filter(F.col("registration_date") >= date_lit(cutoff)))


RECENT_REGISTRATIONS_SQL = """
SELECT DISTINCT user_id, occupation, income_bracket, registration_date FROM customers
WHERE registration_date >= DATE '2025-12-20' - INTERVAL 30 DAY
"""


def recent_metrics(metrics: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """Records whose month_date is on or after today minus ``months`` months."""
    cutoff = add_months(to_datetime(as_of).date(), -months)
    return (distinct_records(metrics, ("record_id", "user_id", "month_date", "achievement_rate"))
            .filter(F.col("month_date") >= date_lit(cutoff)))


RECENT_METRICS_SQL = """
SELECT DISTINCT record_id, user_id, month_date, achievement_rate FROM health_metrics
WHERE month_date >= DATE '2025-12-20' - INTERVAL 3 MONTH
"""


def lapsed_customers(customers: DataFrame, metrics: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Customers whose latest record month is before today minus ``months``."""
    cutoff = add_months(to_datetime(as_of).date(), -months)
    last = metrics.groupBy("user_id").agg(F.max("month_date").alias("last_metric_date"))
    people = distinct_customers(customers, ("user_id", "subscription_type", "age"))
    return (last.filter(F.col("last_metric_date") < date_lit(cutoff))
            .join(people, "user_id")
            .select("user_id", "last_metric_date", "subscription_type", "age"))


LAPSED_CUSTOMERS_SQL = """
WITH l AS (SELECT user_id, max(month_date) AS last_metric_date FROM health_metrics GROUP BY user_id)
SELECT l.user_id, l.last_metric_date, c.subscription_type, c.age
FROM l JOIN (SELECT DISTINCT user_id, subscription_type, age FROM customers) c USING (user_id)
WHERE l.last_metric_date < DATE '2025-12-20' - INTERVAL 6 MONTH
"""


def recent_buyers_with_metrics(customers: DataFrame, purchases: DataFrame, metrics: DataFrame, as_of=None,
                               days: int = 45) -> DataFrame:
    """Every pair of a recent purchase and a recent record of the same customer."""
    cutoff = date_lit(to_datetime(as_of).date() - dt.timedelta(days=days))
    sales = purchases.filter(F.col("sale_date") >= cutoff).select("user_id", "sale_id", "sale_date")
    records = (distinct_records(metrics, ("record_id", "user_id", "month_date"))
               .filter(F.col("month_date") >= cutoff))
    people = distinct_customers(customers, ("user_id", "subscription_type", "age"))
    return (people.join(sales, "user_id").join(records, "user_id")
            .select("user_id", "sale_id", "record_id", "sale_date", "month_date", "subscription_type", "age"))


RECENT_BUYERS_WITH_METRICS_SQL = """
SELECT c.user_id, s.sale_id, r.record_id, s.sale_date, r.month_date, c.subscription_type, c.age
FROM (SELECT DISTINCT user_id, subscription_type, age FROM customers) c
JOIN purchases s ON s.user_id = c.user_id
JOIN (SELECT DISTINCT record_id, user_id, month_date FROM health_metrics) r ON r.user_id = c.user_id
WHERE s.sale_date >= DATE '2025-11-05' AND r.month_date >= DATE '2025-11-05'
"""


def registration_month_metrics(customers: DataFrame, metrics: DataFrame, match_year: bool = False) -> DataFrame:
    """Records dated in the registration's month number (any year), or with
    ``match_year`` in the very calendar month.  The month is part of the join
    key, so the join is an equi-join on (user_id, month)."""
    people = distinct_customers(customers, ("user_id", "registration_date", "subscription_type"))
    records = distinct_records(metrics, ("record_id", "user_id", "date"))
    if match_year:
        pk, rk = F.trunc("registration_date", "month"), F.trunc("date", "month")
    else:
        pk, rk = F.month("registration_date"), F.month("date")
    joined = people.withColumn("_m", pk).join(records.withColumn("_m", rk), ["user_id", "_m"])
    return joined.select("user_id", "record_id", "registration_date", "date", "subscription_type")


REGISTRATION_MONTH_METRICS_SQL = """
SELECT c.user_id, r.record_id, c.registration_date, r.date, c.subscription_type
FROM (SELECT DISTINCT user_id, registration_date, subscription_type FROM customers) c
JOIN (SELECT DISTINCT record_id, user_id, date FROM health_metrics) r
  ON r.user_id = c.user_id AND month(r.date) = month(c.registration_date)
"""

REGISTRATION_MONTH_METRICS_SAME_YEAR_SQL = """
SELECT c.user_id, r.record_id, c.registration_date, r.date, c.subscription_type
FROM (SELECT DISTINCT user_id, registration_date, subscription_type FROM customers) c
JOIN (SELECT DISTINCT record_id, user_id, date FROM health_metrics) r
  ON r.user_id = c.user_id AND month(r.date) = month(c.registration_date) AND year(r.date) = year(c.registration_date)
"""


def stale_new_devices(devices: DataFrame, as_of=None, bought_days: int = 30, stale_days: int = 3) -> DataFrame:
    """Devices bought at or after as_of - 30 days whose last sync is before
    as_of - 3 days, with dates compared as midnight against timestamps."""
    now = to_datetime(as_of)
    bought_from = first_date_at_or_after(now - dt.timedelta(days=bought_days))
    synced_by = last_date_before(now - dt.timedelta(days=stale_days))
    return (devices
            .filter((F.col("purchase_date") >= date_lit(bought_from)) & (F.col("last_sync_date") <= date_lit(synced_by)))
            .select("device_id", "user_id", "purchase_date", "last_sync_date",
                    days_between("last_sync_date", date_lit(now.date())).alias("days_since_last_sync")))


STALE_NEW_DEVICES_SQL = """
SELECT device_id, user_id, purchase_date, last_sync_date,
       CAST(DATE '2025-12-20' - last_sync_date AS INT) AS days_since_last_sync
FROM devices
WHERE CAST(purchase_date AS TIMESTAMP) >= TIMESTAMP '2025-12-20 12:00:00' - INTERVAL 30 DAY
  AND CAST(last_sync_date AS TIMESTAMP) < TIMESTAMP '2025-12-20 12:00:00' - INTERVAL 3 DAY
"""


def monthly_activity(customers: DataFrame, metrics: DataFrame, as_of=None, active_at: int = 5,
                     moderate_at: int = 2) -> DataFrame:
    """For every customer: distinct records in as_of's month, days since the
    latest record (over all time) and an activity flag."""
    today = to_datetime(as_of).date()
    month_start = today.replace(day=1)
    next_month = add_months(month_start, 1)
    month_end = next_month - dt.timedelta(days=1)
    in_month = (F.col("date") >= date_lit(month_start)) & (F.col("date") < date_lit(next_month))
    per_user = distinct_records(metrics, ("user_id", "date")).groupBy("user_id").agg(
        F.count(F.when(in_month, 1)).alias("_n"), F.max("date").alias("_last"))
    people = distinct_customers(customers, ("user_id",))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return people.join(per_user, "user_id", "left").select(
        "user_id",
        date_lit(month_start).alias("month_start"),
        date_lit(month_end).alias("month_end"),
        n.alias("records_this_month"),
        days_between("_last", date_lit(today)).alias("days_since_last_record"),
        F.when(n >= active_at, "Active").when(n >= moderate_at, "Moderate").otherwise("Low").alias("activity_flag"))


MONTHLY_ACTIVITY_SQL = """
WITH r AS (SELECT user_id, count(DISTINCT record_id) FILTER (WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01') AS n,
                  max(date) AS last FROM health_metrics GROUP BY user_id)
SELECT c.user_id, DATE '2025-12-01' AS month_start, DATE '2025-12-31' AS month_end,
       coalesce(r.n, 0)::BIGINT AS records_this_month, CAST(DATE '2025-12-20' - r.last AS INT) AS days_since_last_record,
       CASE WHEN coalesce(r.n, 0) >= 5 THEN 'Active' WHEN coalesce(r.n, 0) >= 2 THEN 'Moderate' ELSE 'Low' END AS activity_flag
FROM (SELECT DISTINCT user_id FROM customers) c LEFT JOIN r USING (user_id)
"""


def randomize_dates(metrics: DataFrame, id_lo: str = "M000000001", id_hi: str = "M000000050",
                    start: dt.date = dt.date(2023, 6, 1), as_of=None, seed: int = 0) -> DataFrame:
    """Give records with ids in [id_lo, id_hi] a repeatable random date in
    [start, today) drawn from the record id and the seed; month_date and
    every other column stay as they are."""
    today = to_datetime(as_of).date()
    span = (today - start).days
    if span <= 0:
        raise ValueError(f"today ({today}) must be after start ({start})")
    in_range = F.col("record_id").between(id_lo, id_hi)
    new_date = F.date_add(date_lit(start), (row_random("record_id", seed) % span).cast("int"))
    records = distinct_records(metrics, METRIC_COLUMNS)
    return records.withColumn("date", F.when(in_range, new_date).otherwise(F.col("date"))).select(*METRIC_COLUMNS)


# The job registered for the sample data uses seed 7 and the default range and dates;
# 933 is the number of days from 2023-06-01 to 2025-12-20.
RANDOMIZE_DATES_SQL = """
SELECT record_id, user_id,
       CASE WHEN record_id BETWEEN 'M000000001' AND 'M000000050'
            THEN CAST(DATE '2023-06-01' + CAST((('0x' || substr(md5(record_id || ':7'), 1, 8))::BIGINT % 933) AS INTEGER) AS DATE)
            ELSE date END AS date,
       month_date, avg_heart_rate, avg_daily_steps, avg_sleep_hours, avg_daily_calories, avg_exercise_minutes,
       avg_stress_level, workout_frequency, achievement_rate
FROM (SELECT DISTINCT * FROM health_metrics)
"""
