"""The engagement pipeline and session reports.

Stages: recent sessions with their length in minutes, cleaned customers,
cleaned devices, sessions enriched with both, and the validated activity
table with country and city.  The stages are one lazy plan: nothing is
materialised between them, so column pruning reaches every scan and the
30-day filter reaches the session scan.  Rows that break a rule are returned
as a separate quarantine DataFrame with the rule they break.

The shared kiosk device holds a large share of all sessions; its rows are
spread by the session start in every keyed shuffle, joins included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.expressions import days_between, label, minutes_crossed, to_datetime, ts_lit, weekday_name
from vitalis.operators.constraints import Rule, length_violations, passing, rule_violations, within_lengths
from vitalis.operators.ordering import global_row_number, join_small
from vitalis.operators.tasks import frequent_keys, join_lookup, task_count
from vitalis.plans.common import distinct_customers
from vitalis.session import written
from vitalis.sources.tables import SCHEMAS

DEVICE_COLUMNS = tuple(f.name for f in SCHEMAS["devices"].fields)
# Widths of the joined session table's customer text columns.
JOINED_TEXT_LIMITS = {"occupation": 30, "subscription_type": 20}

# Origin for packing (upload time, session id) into one sortable number.
_PACK_ORIGIN = "TIMESTAMP_NTZ'1900-01-01 00:00:00'"
_PACK_FACTOR = "CAST(10000000000000000000 AS DECIMAL(38,0))"


# Sessions -----------------------------------------------------------------------------------------

def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """One row per real session: re-uploads with the same device, user, start
    and end collapse to their first upload (smallest uploaded_at, then
    session_id), with ``upload_count``.

    The first upload is found with a hash aggregate: upload time and session
    id are packed into one DECIMAL(38,0) whose minimum is the first upload, so
    the aggregate combines map-side and needs no sort.
    """
    packed = F.expr(
        f"CAST(timestampdiff(MICROSECOND, {_PACK_ORIGIN}, uploaded_at) AS DECIMAL(38,0)) * {_PACK_FACTOR}"
        " + CAST(session_id AS DECIMAL(38,0))")
    keys = ["device_id", "user_id", "session_start", "session_end"]
    grouped = sessions.select(*keys, packed.alias("_first")).groupBy(*keys).agg(
        F.min("_first").alias("_first"), F.count(F.lit(1)).alias("upload_count"))
    return grouped.select(
        F.expr(f"CAST(_first % {_PACK_FACTOR} AS BIGINT)").alias("session_id"),
        *keys,
        F.expr(f"timestampadd(MICROSECOND, CAST(_first div {_PACK_FACTOR} AS BIGINT), {_PACK_ORIGIN})")
        .alias("uploaded_at"),
        "upload_count")


DEDUP_SESSIONS_SQL = """
SELECT session_id, device_id, user_id, session_start, session_end, uploaded_at, upload_count FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, user_id, session_start, session_end
                               ORDER BY uploaded_at, session_id) AS rk,
         count(*) OVER (PARTITION BY device_id, user_id, session_start, session_end)::BIGINT AS upload_count
  FROM device_sessions) WHERE rk = 1
"""


def _recent(sessions: DataFrame, as_of, days: int | None) -> DataFrame:
    """Sessions started at or after as_of - ``days``; all of them if ``days`` is None."""
    if days is None:
        return sessions
    cutoff = to_datetime(as_of) - dt.timedelta(days=days)
    return sessions.filter(F.col("session_start") >= ts_lit(cutoff))


def active_sessions(sessions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Sessions started at or after as_of - ``days`` (time of day counts),
    renumbered 1, 2, 3 ... in source session_id order, with their length in
    minute boundaries crossed."""
    recent = _recent(sessions, as_of, days).select(
        F.col("session_id").alias("_source_id"), "device_id", "user_id", "session_start", "session_end",
        minutes_crossed("session_start", "session_end").alias("session_duration"))
    numbered = global_row_number(recent, [F.col("_source_id")], name="session_id")
    return numbered.select("session_id", "device_id", "user_id", "session_start", "session_end", "session_duration")


ACTIVE_SESSIONS_SQL = """
SELECT row_number() OVER (ORDER BY session_id)::BIGINT AS session_id, device_id, user_id, session_start, session_end,
       CAST(datediff('minute', TIMESTAMP '1900-01-01', session_end) - datediff('minute', TIMESTAMP '1900-01-01', session_start) AS INT)
         AS session_duration
FROM device_sessions WHERE session_start >= TIMESTAMP '2025-12-20 12:00:00' - INTERVAL 30 DAY
"""


# Customers and devices ------------------------------------------------------------------------------

def customer_rules() -> list[Rule]:
    """Not-null, age-range and gender rules of the clean customer table."""
    age, gender = F.col("age"), F.col("gender")
    return [
        Rule("age_null", age.isNull()),
        Rule("gender_null", gender.isNull()),
        Rule("registration_date_null", F.col("registration_date").isNull()),
        Rule("subscription_type_null", F.col("subscription_type").isNull()),
        Rule("age_range", age.isNotNull() & ~age.between(0, 120), age),
        Rule("gender_value", gender.isNotNull() & ~label(gender).isin("m", "f"), gender),
    ]


def customer_rule_violations(customers: DataFrame) -> DataFrame:
    """One row per (distinct customer, broken rule): user_id, rule, value."""
    return rule_violations(distinct_customers(customers, shared=True), ["user_id"], customer_rules())


CUSTOMER_RULE_VIOLATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT user_id, 'age_null' AS rule, NULL::VARCHAR AS value FROM c WHERE age IS NULL
UNION ALL SELECT user_id, 'gender_null', NULL FROM c WHERE gender IS NULL
UNION ALL SELECT user_id, 'registration_date_null', NULL FROM c WHERE registration_date IS NULL
UNION ALL SELECT user_id, 'subscription_type_null', NULL FROM c WHERE subscription_type IS NULL
UNION ALL SELECT user_id, 'age_range', CAST(age AS VARCHAR) FROM c WHERE age NOT BETWEEN 0 AND 120
UNION ALL SELECT user_id, 'gender_value', gender FROM c WHERE lower(rtrim(gender)) NOT IN ('m', 'f')
"""


def standard_profile() -> dict[str, Column]:
    """The columns that the clean stage changes: occupation and income
    upper-cased or 'UNKNOWN', plan upper-cased and a missing location as -1."""
    return {
        "occupation": F.coalesce(F.upper("occupation"), F.lit("UNKNOWN")),
        "income_bracket": F.coalesce(F.upper("income_bracket"), F.lit("UNKNOWN")),
        "subscription_type": F.upper("subscription_type"),
        "location_id": F.coalesce(F.col("location_id"), F.lit(-1)),
    }


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardised profiles (:func:`standard_profile`) of the customers that
    pass every rule.  The set-aside customers are
    :func:`customer_rule_violations`."""
    return passing(distinct_customers(customers, shared=True), customer_rules()).withColumns(standard_profile())


CLEAN_CUSTOMERS_SQL = """
SELECT user_id, age, gender, coalesce(upper(occupation), 'UNKNOWN') AS occupation,
       coalesce(upper(income_bracket), 'UNKNOWN') AS income_bracket, registration_date,
       upper(subscription_type) AS subscription_type, coalesce(location_id, -1) AS location_id
FROM (SELECT DISTINCT * FROM customers)
WHERE age IS NOT NULL AND gender IS NOT NULL AND registration_date IS NOT NULL AND subscription_type IS NOT NULL
  AND age BETWEEN 0 AND 120 AND lower(rtrim(gender)) IN ('m', 'f')
"""


def customer_quarantine(customers: DataFrame) -> DataFrame:
    """The customers that break a rule of the clean stage, as stored: one row per customer and rule."""
    gender = F.upper(F.rtrim("gender"))
    rules = [Rule(f"{c}_null", F.col(c).isNull()) for c in ("age", "gender", "registration_date", "subscription_type")]
    rules += [Rule("age_range", ~F.col("age").between(0, 120)), Rule("gender_value", ~gender.isin("M", "F"))]
    people = distinct_customers(customers, shared=True)
    return rule_violations(people, people.columns, rules).select(
        "user_id", "rule", *[c for c in people.columns if c != "user_id"])


CUSTOMER_QUARANTINE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
r AS (SELECT *, unnest([CASE WHEN age IS NULL THEN 'age_null' END, CASE WHEN gender IS NULL THEN 'gender_null' END,
        CASE WHEN registration_date IS NULL THEN 'registration_date_null' END,
        CASE WHEN subscription_type IS NULL THEN 'subscription_type_null' END,
        CASE WHEN age NOT BETWEEN 0 AND 120 THEN 'age_range' END,
        CASE WHEN upper(rtrim(gender)) NOT IN ('M', 'F') THEN 'gender_value' END]) AS rule FROM c)
SELECT user_id, rule, age, gender, occupation, income_bracket, registration_date, subscription_type, location_id
FROM r WHERE rule IS NOT NULL
"""


def clean_customer_length_violations(customers: DataFrame) -> DataFrame:
    """Cleaned customers whose occupation or plan is too wide for the joined
    session table: user_id, column_name, length."""
    return length_violations(clean_customers(customers), "user_id", JOINED_TEXT_LIMITS)


CLEAN_CUSTOMER_LENGTH_VIOLATIONS_SQL = """
WITH c AS (""" + CLEAN_CUSTOMERS_SQL + """)
SELECT user_id, 'occupation' AS column_name, CAST(length(rtrim(occupation)) AS INT) AS length FROM c
WHERE length(rtrim(occupation)) > 30
UNION ALL
SELECT user_id, 'subscription_type', CAST(length(rtrim(subscription_type)) AS INT) FROM c
WHERE length(rtrim(subscription_type)) > 20
"""


def with_copies(devices: DataFrame) -> DataFrame:
    """Devices with ``_copies``, the number of rows sharing their device_id, from one scan."""
    return devices.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("device_id")))


def device_rules() -> list[Rule]:
    """Rules of the clean device table, over :func:`with_copies`."""
    return [*[Rule(f"not_null:{c}", F.col(c).isNull()) for c in DEVICE_COLUMNS], Rule("duplicate_key", F.col("_copies") > 1)]


def device_quarantine(devices: DataFrame) -> DataFrame:
    """Devices set aside by the clean stage: device_id and the rule
    ('not_null:<column>' or 'duplicate_key')."""
    return rule_violations(with_copies(devices), ["device_id"], device_rules()).select("device_id", "rule")


def clean_devices(devices: DataFrame, as_of=None) -> DataFrame:
    """Devices with no null column and a unique id, with ``device_age_days``
    and ``days_since_last_sync`` counted in calendar days to as_of's date."""
    today = F.lit(to_datetime(as_of).date().isoformat()).cast("date")
    shared = devices.repartition(task_count(devices), "device_id")
    return passing(with_copies(shared), device_rules()).select(
        *DEVICE_COLUMNS,
        days_between("purchase_date", today).alias("device_age_days"),
        days_between("last_sync_date", today).alias("days_since_last_sync"))


CLEAN_DEVICES_SQL = """
SELECT *, CAST(DATE '2025-12-20' - purchase_date AS INT) AS device_age_days,
       CAST(DATE '2025-12-20' - last_sync_date AS INT) AS days_since_last_sync
FROM devices d
WHERE (SELECT count(*) FROM devices x WHERE x.device_id = d.device_id) = 1
  AND device_id IS NOT NULL AND user_id IS NOT NULL AND device_type IS NOT NULL AND purchase_date IS NOT NULL
  AND last_sync_date IS NOT NULL AND firmware_version IS NOT NULL AND battery_life_days IS NOT NULL
  AND sync_frequency_daily IS NOT NULL AND active_hours_daily IS NOT NULL AND total_steps_recorded IS NOT NULL
  AND total_workouts_recorded IS NOT NULL AND sleep_tracking_enabled IS NOT NULL
  AND heart_rate_monitoring_enabled IS NOT NULL AND gps_enabled IS NOT NULL AND notification_enabled IS NOT NULL
  AND device_status IS NOT NULL
"""


# Enrichment -------------------------------------------------------------------------------------------

ENRICHED_COLUMNS = ("user_id", "device_id", "device_type", "session_start", "session_end", "session_duration",
                    "device_status", "age", "gender", "occupation", "income_bracket", "subscription_type",
                    "location_id", "device_age_days", "session_hour", "session_day", "is_weekend", "activity_level")


def _enrich(sessions: DataFrame, clean_cust: DataFrame, clean_dev: DataFrame, as_of, days: int | None) -> DataFrame:
    recent = _recent(sessions, as_of, days).select(
        "user_id", "device_id", "session_start", "session_end",
        minutes_crossed("session_start", "session_end").alias("session_duration"))
    dev = clean_dev.select("device_id", "device_type", "device_status", "device_age_days")
    cust = clean_cust.select("user_id", "age", "gender", "occupation", "income_bracket", "subscription_type",
                             "location_id")
    joined, tasks = recent, task_count(recent)
    for table, key in ((cust, "user_id"), (dev, "device_id")):
        joined = join_lookup(joined, table, key, frequent_keys(recent, key), "session_start", tasks)
    minutes = F.col("session_duration")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS[:13]], "device_age_days",
        F.hour("session_start").alias("session_hour"),
        weekday_name("session_start").alias("session_day"),
        F.dayofweek("session_start").isin(1, 7).alias("is_weekend"),
        F.when(minutes < 30, "LOW").when(minutes <= 90, "MEDIUM").otherwise("HIGH").alias("activity_level"))


def enriched_sessions(sessions: DataFrame, customers: DataFrame, devices: DataFrame, as_of=None,
                      days: int = 30) -> DataFrame:
    """Recent sessions joined to their clean customer and clean device, with
    hour, weekday, weekend flag and activity level.  Customers whose text is
    too wide for the joined table are filtered before the join; their rows are
    in :func:`enriched_session_quarantine`."""
    cust = within_lengths(clean_customers(customers), JOINED_TEXT_LIMITS)
    return _enrich(sessions, cust, clean_devices(devices, as_of), as_of, days)


def enriched_session_quarantine(sessions: DataFrame, customers: DataFrame, devices: DataFrame, as_of=None,
                                days: int = 30) -> DataFrame:
    """Enriched rows set aside because a customer text column is too wide:
    user_id, device_id, session_start and the column and its length."""
    wide = clean_customer_length_violations(customers)
    cust = clean_customers(customers).join(wide.select("user_id").distinct(), "user_id", "left_semi")
    rows = _enrich(sessions, cust, clean_devices(devices, as_of), as_of, days)
    return rows.join(wide, "user_id").select("user_id", "device_id", "session_start", "column_name", "length")


_ENRICHED_SQL_BODY = """
a AS (SELECT user_id, device_id, session_start, session_end,
             CAST(datediff('minute', TIMESTAMP '1900-01-01', session_end) - datediff('minute', TIMESTAMP '1900-01-01', session_start) AS INT) AS session_duration
      FROM device_sessions WHERE session_start >= TIMESTAMP '2025-11-20 12:00:00'),
cc AS (""" + CLEAN_CUSTOMERS_SQL + """),
cd AS (""" + CLEAN_DEVICES_SQL + """),
e AS (SELECT a.user_id, a.device_id, cd.device_type, a.session_start, a.session_end, a.session_duration, cd.device_status,
             cc.age, cc.gender, cc.occupation, cc.income_bracket, cc.subscription_type, cc.location_id, cd.device_age_days,
             CAST(hour(a.session_start) AS INT) AS session_hour, dayname(a.session_start) AS session_day,
             dayofweek(a.session_start) IN (0, 6) AS is_weekend,
             CASE WHEN a.session_duration < 30 THEN 'LOW' WHEN a.session_duration <= 90 THEN 'MEDIUM' ELSE 'HIGH' END AS activity_level
      FROM a JOIN cc ON cc.user_id = a.user_id JOIN cd ON cd.device_id = a.device_id
      WHERE length(rtrim(cc.occupation)) <= 30 AND length(rtrim(cc.subscription_type)) <= 20)
"""

ENRICHED_SESSIONS_SQL = "WITH " + _ENRICHED_SQL_BODY + "SELECT * FROM e"


# Activity table --------------------------------------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), False, {"max_length": 10}),
    T.StructField("device_id", T.StringType(), False, {"max_length": 10}),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType(), False),
    T.StructField("session_end", T.TimestampNTZType(), False),
    T.StructField("session_duration", T.IntegerType()),
    T.StructField("device_status", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("device_age_days", T.IntegerType()),
    T.StructField("session_hour", T.IntegerType()),
    T.StructField("session_day", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("activity_level", T.StringType()),
])
ACTIVITY_COLUMNS = tuple(ACTIVITY_SCHEMA.names)
ACTIVITY_KEY = ("user_id", "device_id", "session_start")


def activity_candidates(enriched: DataFrame, geo: DataFrame, tasks: int) -> DataFrame:
    """Enriched rows with positive length and a known place, with country and
    city; rows equal in every column count once.  ``tasks`` tasks share the
    rows by their key, so later steps by key need no other shuffle."""
    places = geo.select("location_id", "country", "city")
    rows = join_small(enriched.filter(F.col("session_duration") > 0), places, "location_id")
    return rows.select(*ACTIVITY_COLUMNS).repartition(tasks, *ACTIVITY_KEY).distinct()


def validate_activity(candidates: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split candidates into (kept, quarantined).  A row is quarantined when
    its key (user_id, device_id, session_start) occurs more than once or its
    device age is negative; the quarantine carries the rule.  With
    ``materialize`` the labelled rows are written once, so writing both
    results does not compute the pipeline twice."""
    counted = candidates.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*ACTIVITY_KEY)))
    if materialize:
        counted = written(counted, "labelled_activity")
    rules = [Rule("activity_key", F.col("_key_rows") > 1), Rule("device_age_days", F.col("device_age_days") < 0)]
    kept = passing(counted, rules).select(*ACTIVITY_COLUMNS)
    quarantined = rule_violations(counted, list(ACTIVITY_COLUMNS), rules)
    return kept, quarantined


def activity_tasks(sessions: DataFrame, as_of=None, days: int = 30) -> int:
    """Tasks that the activity table's rows need."""
    return task_count(_recent(sessions, as_of, days))


def user_device_activity(sessions: DataFrame, customers: DataFrame, devices: DataFrame, geo: DataFrame,
                         as_of=None, days: int = 30, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The whole engagement job: (activity rows, quarantined rows)."""
    enriched = enriched_sessions(sessions, customers, devices, as_of, days)
    return validate_activity(activity_candidates(enriched, geo, activity_tasks(sessions, as_of, days)), materialize)


USER_DEVICE_ACTIVITY_SQL = "WITH " + _ENRICHED_SQL_BODY + """,
u AS (SELECT DISTINCT e.user_id, e.device_id, e.device_type, e.session_start, e.session_end, e.session_duration,
             e.device_status, g.country, g.city, e.device_age_days, e.session_hour, e.session_day, e.is_weekend,
             e.activity_level
      FROM e JOIN geo_location g ON g.location_id = e.location_id WHERE e.session_duration > 0),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id, device_id, session_start) AS n FROM u)
SELECT user_id, device_id, device_type, session_start, session_end, session_duration, device_status, country, city,
       device_age_days, session_hour, session_day, is_weekend, activity_level
FROM k WHERE n = 1 AND device_age_days >= 0
"""


def engagement_by_location(activity: DataFrame) -> DataFrame:
    """Sessions, users and minutes per (country, city) of the activity table."""
    return activity.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("session_duration").cast("long").alias("total_minutes"),
        (F.sum("session_duration") / F.count(F.lit(1))).cast("double").alias("avg_minutes"),
        F.count(F.when(F.col("is_weekend"), 1)).alias("weekend_sessions"))


ENGAGEMENT_BY_LOCATION_SQL = "WITH " + _ENRICHED_SQL_BODY[:-1] + """,
u AS (SELECT DISTINCT e.user_id, e.device_id, e.device_type, e.session_start, e.session_end, e.session_duration,
             e.device_status, g.country, g.city, e.device_age_days, e.session_hour, e.session_day, e.is_weekend,
             e.activity_level
      FROM e JOIN geo_location g ON g.location_id = e.location_id WHERE e.session_duration > 0),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id, device_id, session_start) AS n FROM u),
v AS (SELECT * FROM k WHERE n = 1 AND device_age_days >= 0)
SELECT country, city, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users,
       sum(session_duration)::BIGINT AS total_minutes, sum(session_duration) / count(*) AS avg_minutes,
       count(*) FILTER (WHERE is_weekend)::BIGINT AS weekend_sessions
FROM v GROUP BY country, city
"""


def session_activity_profile(activity: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sessions, users and minutes per (weekday, hour, activity level).

    Nearly every session is the only one of its user in its group, so telling
    users apart takes memory for each; ``tasks`` is the number of tasks that
    share this (default: as adaptive execution has it)."""
    group = ["session_day", "session_hour", "activity_level"]
    rows = activity.repartition(tasks, *group, "user_id") if tasks else activity
    return rows.groupBy(*group).agg(
        F.max("is_weekend").alias("weekend"),
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("session_duration").cast("long").alias("total_minutes"),
    ).select("session_day", "session_hour", "activity_level", "weekend", "sessions", "users", "total_minutes")


SESSION_ACTIVITY_PROFILE_SQL = ENGAGEMENT_BY_LOCATION_SQL.split("SELECT country, city, count(*)")[0] + """
SELECT session_day, session_hour, activity_level, bool_or(is_weekend) AS weekend, count(*)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS users, sum(session_duration)::BIGINT AS total_minutes
FROM v GROUP BY session_day, session_hour, activity_level
"""


def device_daily_usage(sessions: DataFrame) -> DataFrame:
    """Per device and calendar day of session start, over de-duplicated
    sessions of all dates: sessions, distinct users, total and longest minutes."""
    minutes = minutes_crossed("session_start", "session_end")
    base = dedup_sessions(sessions).select("device_id", "user_id", F.to_date("session_start").alias("day"),
                                           minutes.alias("_m"))
    return base.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("_m").cast("long").alias("total_minutes"),
        F.max("_m").alias("max_minutes"))


DEVICE_DAILY_USAGE_SQL = """
WITH d AS (SELECT DISTINCT device_id, user_id, session_start, session_end FROM device_sessions)
SELECT device_id, CAST(session_start AS DATE) AS day, count(*)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS users,
       sum(datediff('minute', TIMESTAMP '1900-01-01', session_end) - datediff('minute', TIMESTAMP '1900-01-01', session_start))::BIGINT AS total_minutes,
       CAST(max(datediff('minute', TIMESTAMP '1900-01-01', session_end) - datediff('minute', TIMESTAMP '1900-01-01', session_start)) AS INT) AS max_minutes
FROM d GROUP BY device_id, CAST(session_start AS DATE)
"""


def approx_daily_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per session day: the exact row count and a HyperLogLog++ estimate of
    distinct users (relative standard deviation ``rsd``)."""
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"))


def approx_session_duration_quantiles(sessions: DataFrame, devices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes per
    device type (rank error at most n / ``accuracy``)."""
    dev = devices.filter(F.col("device_type").isNotNull()).select("device_id", "device_type")
    mins = dedup_sessions(sessions).select("device_id", minutes_crossed("session_start", "session_end").alias("_m"))
    q = F.percentile_approx("_m", [0.5, 0.9, 0.99], accuracy)
    return mins.join(dev, "device_id").groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "device_type", "sessions", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
