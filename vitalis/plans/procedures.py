"""The two request-driven routines, run over a table of requests at once.

``user_health_summary`` answers summary requests: validation, then the user's
qualifying records paired with each of their devices.

``workout_device_update`` applies requests that raise a user's workout
frequency on all their records and optionally set the status of all their
devices, all or nothing per request.  Requests of one user apply in order,
each against the state the previous ones left, so the outcome of a request
depends on the earlier ones.  That fold is sequential by nature; it runs over
requests hash-partitioned by user and sorted, streamed batch by batch
(``mapInPandas``) with only the current user's running state in memory,
against the minimum and maximum frequency of the user's records: a request
fails exactly when the extreme records would leave the allowed range.  The
records and devices are then updated with one join each, and failures are
logged.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.expressions import to_datetime, ts_lit
from vitalis.plans.common import distinct_customers, distinct_records
from vitalis.session import ensure_checkpoint_dir
from vitalis.sources.warehouse import TableFiles, Warehouse

NO_CUSTOMER = "User does not exist in Customers table."
BAD_RANGE = "Start date cannot be bigger than the end date."
NO_RECORDS = "User does not exist in HealthMetrics table."
NEGATIVE_INCREMENT = "You should increment with a positive number."


# Summary requests ------------------------------------------------------------------------------------------

def _validated_summary_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    known = distinct_customers(customers, ("user_id",)).withColumn("_known", F.lit(True))
    r = requests.join(known, "user_id", "left")
    message = (F.when(F.col("_known").isNull(), NO_CUSTOMER)
               .when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                     & (F.col("start_date") > F.col("end_date")), BAD_RANGE))
    return r.withColumn("message", message).drop("_known")


def summary_request_rejections(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Refused summary requests with the routine's message."""
    return (_validated_summary_requests(requests, customers)
            .filter(F.col("message").isNotNull()).select("request_id", "user_id", "message"))


SUMMARY_REQUEST_REJECTIONS_SQL = f"""
SELECT request_id, user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM customers) THEN '{NO_CUSTOMER}' ELSE '{BAD_RANGE}' END AS message
FROM summary_requests
WHERE user_id NOT IN (SELECT user_id FROM customers)
   OR (start_date IS NOT NULL AND end_date IS NOT NULL AND start_date > end_date)
"""


def user_health_summary(requests: DataFrame, customers: DataFrame, metrics: DataFrame, devices: DataFrame
                        ) -> DataFrame:
    """For each accepted request: the user's records with steps >= min_steps
    (0 when null or negative) and, when both bounds are given, a date in the
    range, each paired with each of the user's devices; newest first."""
    accepted = (_validated_summary_requests(requests, customers).filter(F.col("message").isNull())
                .select("request_id", "user_id",
                        F.greatest(F.coalesce("min_steps", F.lit(0)), F.lit(0)).alias("_min"),
                        "start_date", "end_date"))
    # Only the requested users' records are de-duplicated.
    wanted = metrics.join(accepted.select("user_id").distinct(), "user_id", "left_semi")
    records = distinct_records(wanted, ("record_id", "user_id", "date", "avg_daily_steps", "avg_sleep_hours",
                                        "avg_stress_level", "achievement_rate", "workout_frequency"))
    in_range = (F.col("start_date").isNull() | F.col("end_date").isNull()
                | F.col("date").between(F.col("start_date"), F.col("end_date")))
    matched = accepted.join(records, "user_id").filter((F.col("avg_daily_steps") >= F.col("_min")) & in_range)
    owned = devices.select("user_id", "device_id", "device_type", "device_status", "active_hours_daily")
    return (matched.join(owned, "user_id")
            .select("request_id", "user_id", "record_id", "date", "avg_daily_steps", "avg_sleep_hours",
                    "avg_stress_level", "achievement_rate", "workout_frequency", "device_id", "device_type",
                    "device_status", "active_hours_daily")
            .orderBy("request_id", F.col("date").desc(), "record_id", "device_id"))


USER_HEALTH_SUMMARY_SQL = """
WITH a AS (SELECT request_id, user_id, greatest(coalesce(min_steps, 0), 0) AS mn, start_date, end_date
           FROM summary_requests
           WHERE user_id IN (SELECT user_id FROM customers)
             AND NOT (start_date IS NOT NULL AND end_date IS NOT NULL AND start_date > end_date)),
r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_stress_level,
             achievement_rate, workout_frequency FROM health_metrics)
SELECT a.request_id, a.user_id, r.record_id, r.date, r.avg_daily_steps, r.avg_sleep_hours, r.avg_stress_level,
       r.achievement_rate, r.workout_frequency, d.device_id, d.device_type, d.device_status, d.active_hours_daily
FROM a JOIN r ON r.user_id = a.user_id JOIN devices d ON d.user_id = a.user_id
WHERE r.avg_daily_steps >= a.mn
  AND (a.start_date IS NULL OR a.end_date IS NULL OR r.date BETWEEN a.start_date AND a.end_date)
"""


# Workout and device updates ------------------------------------------------------------------------------------

FOLD_SCHEMA = ("kind string, request_id bigint, user_id string, outcome string, message string, "
               "applied_sum bigint, nulled boolean, new_status string")
_FOLD_COLUMNS = ["kind", "request_id", "user_id", "outcome", "message", "applied_sum", "nulled", "new_status"]


def _missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NA


def _fold_partition(batches, max_frequency: int):
    """Apply one partition's requests, sorted by user, time and id, in order.

    Only the current user's running state is kept: the sum of applied
    increments, whether a null increment was applied, and the last status
    set.  Emits one 'request' row per request and one 'user' row per user
    with at least one applied request.
    """
    user, total, nulled, status, applied = None, 0, False, None, False

    def summary():
        return ("user", None, user, None, None, total, nulled, status)

    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.user_id != user:
                if applied:
                    out.append(summary())
                user, total, nulled, status, applied = r.user_id, 0, False, None, False
            inc = None if _missing(r.inc) else int(r.inc)
            lo = None if _missing(r.min_f) else int(r.min_f)
            hi = None if _missing(r.max_f) else int(r.max_f)
            if not bool(r.has_records):
                out.append(("request", r.request_id, user, "rejected", NO_RECORDS, None, None, None))
                continue
            if inc is not None and inc < 0:
                out.append(("request", r.request_id, user, "rejected", NEGATIVE_INCREMENT, None, None, None))
                continue
            if inc is None or nulled or hi is None or (lo + total + inc >= 0 and hi + total + inc <= max_frequency):
                total += inc or 0
                nulled = nulled or inc is None
                if not _missing(r.status):
                    status = r.status
                applied = True
                out.append(("request", r.request_id, user, "applied", None, None, None, None))
            else:
                message = (f"workout_frequency would leave 0..{max_frequency} for user {user}: increment {inc} "
                           f"on records ranging {lo + total}..{hi + total}")
                out.append(("request", r.request_id, user, "failed", message, None, None, None))
        if out:
            yield pd.DataFrame(out, columns=_FOLD_COLUMNS)
    if applied:
        yield pd.DataFrame([summary()], columns=_FOLD_COLUMNS)


def fold_workout_requests(requests: DataFrame, metrics: DataFrame, max_frequency: int = 7) -> DataFrame:
    """Apply the requests per user in order of requested_at, then request_id.

    A request passes or fails against the lowest and highest frequency of the
    user's records shifted by the increments applied before it, so each
    user's records are reduced to one (min, max) row first.  The requests are
    hash-partitioned by user, sorted, and streamed through the fold; no
    user's requests are gathered into one value.  Returns the fold's
    'request' rows (one per distinct request) and 'user' rows (per user with
    an applied request: applied sum, null flag, last status set).
    """
    reqs = requests.distinct()
    users = reqs.select("user_id").distinct()
    # Copies of a record change neither the lowest nor the highest value.
    stats = (metrics.select("user_id", "workout_frequency").join(users, "user_id", "left_semi")
             .groupBy("user_id").agg(F.min("workout_frequency").alias("min_f"),
                                     F.max("workout_frequency").alias("max_f"),
                                     F.lit(True).alias("has_records")))
    rows = (reqs.join(stats, "user_id", "left")
            .select("user_id", "request_id", "requested_at", F.col("workout_increment").alias("inc"),
                    F.col("new_device_status").alias("status"), "min_f", "max_f",
                    F.coalesce(F.col("has_records"), F.lit(False)).alias("has_records")))
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "requested_at", "request_id")
    limit = int(max_frequency)
    return ordered.mapInPandas(lambda batches: _fold_partition(batches, limit), FOLD_SCHEMA)


def workout_outcomes(folded: DataFrame) -> DataFrame:
    """One row per request: request_id, user_id, outcome, message."""
    return folded.filter(F.col("kind") == "request").select("request_id", "user_id", "outcome", "message")


def _user_changes(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == "user").select(
        "user_id", F.lit(True).alias("_any_applied"), F.col("applied_sum").alias("_applied_sum"),
        F.col("nulled").alias("_nulled"), F.col("new_status").alias("_new_status"))


def apply_to_metrics(metrics: DataFrame, folded: DataFrame) -> DataFrame:
    """Distinct records with the applied increments added to workout_frequency."""
    return add_increments(distinct_records(metrics), folded)


def add_increments(records: DataFrame, folded: DataFrame) -> DataFrame:
    """The same rows with the applied increments added to workout_frequency."""
    changes = _user_changes(folded).filter("_any_applied")
    wf = F.col("workout_frequency")
    updated = (F.when(F.col("_any_applied").isNull(), wf)
               .when(F.col("_nulled"), F.lit(None))
               .otherwise((wf + F.col("_applied_sum")).cast("int")))
    return (records.join(changes, "user_id", "left").withColumn("workout_frequency", updated.cast("int"))
            .select(*records.columns))


def apply_to_devices(devices: DataFrame, folded: DataFrame) -> DataFrame:
    """Devices with the status of the owner's last applied request that set one."""
    changes = _user_changes(folded).filter(F.col("_new_status").isNotNull()).select("user_id", "_new_status")
    return (devices.join(changes, "user_id", "left")
            .withColumn("device_status", F.coalesce("_new_status", "device_status"))
            .select(*devices.columns))


def error_log_rows(outcomes: DataFrame, as_of=None) -> DataFrame:
    """The error-log rows of the failed requests."""
    return (outcomes.filter(F.col("outcome") == "failed")
            .select("request_id", F.col("message").alias("error_message"),
                    ts_lit(to_datetime(as_of)).alias("error_date"), "user_id"))


def workout_device_update(requests: DataFrame, metrics: DataFrame, devices: DataFrame, max_frequency: int = 7,
                          as_of=None) -> dict[str, DataFrame]:
    """All results of the update routine: ``outcomes``, ``metrics``,
    ``devices`` and ``errors``, sharing one fold of the requests."""
    folded = fold_workout_requests(requests, metrics, max_frequency)
    return {
        "outcomes": workout_outcomes(folded),
        "metrics": apply_to_metrics(metrics, folded),
        "devices": apply_to_devices(devices, folded),
        "errors": error_log_rows(workout_outcomes(folded), as_of),
    }


OUTCOMES = "workout_outcomes"


def update_workouts(warehouse: Warehouse, requests: DataFrame, max_frequency: int = 7) -> DataFrame:
    """Run the update routine on a warehouse's ``health_metrics`` and ``devices``.

    Both tables and the outcomes change in one commit, so a run that stops anywhere has changed nothing, and one that is
    repeated skips the requests that have an outcome.  Only files with records or devices of the users concerned are
    rewritten.  If another writer changes one of the tables meanwhile, the requests are applied anew to what it left.
    Returns the outcomes of all requests so far.
    """
    ensure_checkpoint_dir(warehouse.spark)

    def work(base: int) -> dict[str, TableFiles]:
        fresh = requests
        if OUTCOMES in warehouse.tables(base):
            fresh = requests.join(warehouse.read(OUTCOMES, base), "request_id", "left_anti")
        folded = fold_workout_requests(fresh, warehouse.read("health_metrics", base), max_frequency).checkpoint()
        changes = _user_changes(folded)
        moved = changes.filter("_nulled OR _applied_sum <> 0").select("user_id")
        switched = changes.filter("_new_status IS NOT NULL").select("user_id")
        return {
            "health_metrics": warehouse.rewrite("health_metrics", moved, lambda rows: add_increments(rows, folded), base),
            "devices": warehouse.rewrite("devices", switched, lambda rows: apply_to_devices(rows, folded), base),
            OUTCOMES: warehouse.append(OUTCOMES, workout_outcomes(folded), base),
        }

    warehouse.change(work)
    return warehouse.read(OUTCOMES)
