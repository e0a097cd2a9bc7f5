"""Shared steps: de-duplicating the tables that hold repeated copies of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalis.operators.tasks import task_count

METRIC_COLUMNS = (
    "record_id", "user_id", "date", "month_date", "avg_heart_rate", "avg_daily_steps", "avg_sleep_hours",
    "avg_daily_calories", "avg_exercise_minutes", "avg_stress_level", "workout_frequency", "achievement_rate",
)
CUSTOMER_COLUMNS = (
    "user_id", "age", "gender", "occupation", "income_bracket", "registration_date", "subscription_type",
    "location_id",
)


def distinct_records(metrics: DataFrame, columns: Sequence[str] = METRIC_COLUMNS, by_user: bool = False) -> DataFrame:
    """One row per record_id.

    Rows that share a record_id are exact copies, so a DISTINCT over any
    projection that keeps record_id leaves one row per record.  With
    ``by_user`` the rows are hash-partitioned on user_id first: the DISTINCT
    and any later per-user window or aggregate then reuse that single shuffle;
    without it the DISTINCT combines copies map-side before its shuffle.
    """
    cols = list(dict.fromkeys(["record_id", *columns]))
    projected = metrics.select(*cols)
    if by_user:
        # A user has one record a day and few copies, which always fit a task.
        projected = projected.repartition(task_count(metrics), "user_id")
    return projected.distinct()


def distinct_customers(customers: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS, shared: bool = False) -> DataFrame:
    """One row per user_id; rows that share a user_id are exact copies.

    The DISTINCT combines copies map-side before its shuffle, so even a row
    repeated a great many times costs no single task more than its share.
    A task that reads the table then holds all different rows of its part of a
    file.  With ``shared`` the rows are first dealt over as many tasks as they
    need, so none holds more than its share of a large table.
    """
    cols = list(dict.fromkeys(["user_id", *columns]))
    rows = customers.select(*cols)
    return (rows.repartition(task_count(customers), *cols) if shared else rows).distinct()
