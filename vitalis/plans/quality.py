"""Data-quality checks over the declared constraints, and the combined report.

Each check returns the violating rows; :func:`quality_report` unites them as
(table_name, row_key, rule).  The reports use the raw tables, so they see the
repeats, orphans and out-of-range values that the cleaning stages set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.expressions import iso_text
from vitalis.operators.constraints import Rule, key_violations, null_violations, orphans, rule_violations
from vitalis.plans.common import distinct_records
from vitalis.plans.engagement import (CLEAN_CUSTOMER_LENGTH_VIOLATIONS_SQL, CUSTOMER_RULE_VIOLATIONS_SQL, DEVICE_COLUMNS,
                                      clean_customer_length_violations, customer_rule_violations)


def customer_key_violations(customers: DataFrame) -> DataFrame:
    """user_id values on two or more customer rows, with the row count."""
    return key_violations(customers, ["user_id"])


CUSTOMER_KEY_VIOLATIONS_SQL = """
SELECT user_id, count(*)::BIGINT AS rows FROM customers GROUP BY user_id HAVING count(*) > 1
"""


def device_null_violations(devices: DataFrame) -> DataFrame:
    """One row per (device row, declared NOT NULL column that is null)."""
    return null_violations(devices, "device_id", DEVICE_COLUMNS)


DEVICE_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT device_id, '{c}' AS column_name FROM devices WHERE {c} IS NULL" for c in DEVICE_COLUMNS)


def device_orphans(devices: DataFrame, customers: DataFrame) -> DataFrame:
    """Devices whose owner is not a customer."""
    return orphans(devices, "user_id", customers, "user_id").select("device_id", "user_id")


DEVICE_ORPHANS_SQL = """
SELECT device_id, user_id FROM devices d WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.user_id = d.user_id)
"""


def session_orphans(sessions: DataFrame, devices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (session, missing parent): session_id, parent, missing_id."""
    no_device = orphans(sessions, "device_id", devices, "device_id").select(
        "session_id", F.lit("device").alias("parent"), F.col("device_id").alias("missing_id"))
    no_user = orphans(sessions, "user_id", customers, "user_id").select(
        "session_id", F.lit("user").alias("parent"), F.col("user_id").alias("missing_id"))
    return no_device.unionByName(no_user)


SESSION_ORPHANS_SQL = """
SELECT session_id, 'device' AS parent, device_id AS missing_id FROM device_sessions s
WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = s.device_id)
UNION ALL
SELECT session_id, 'user', user_id FROM device_sessions s
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.user_id = s.user_id)
"""


def session_key_violations(sessions: DataFrame) -> DataFrame:
    """(user_id, device_id, session_start) groups of two or more sessions,
    with the row count and the number of distinct end times."""
    return (sessions.groupBy("user_id", "device_id", "session_start")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("session_end").alias("distinct_ends"))
            .filter(F.col("rows") > 1))


SESSION_KEY_VIOLATIONS_SQL = """
SELECT user_id, device_id, session_start, count(*)::BIGINT AS rows, count(DISTINCT session_end)::BIGINT AS distinct_ends
FROM device_sessions GROUP BY user_id, device_id, session_start HAVING count(*) > 1
"""

METRIC_RULE_COLUMNS = ("avg_heart_rate", "avg_daily_steps", "avg_sleep_hours")


def metric_rule_violations(metrics: DataFrame) -> DataFrame:
    """One row per (distinct record, negative heart rate, steps or sleep)."""
    rules = [Rule(c, F.col(c) < 0, F.col(c)) for c in METRIC_RULE_COLUMNS]
    records = distinct_records(metrics, ("record_id", *METRIC_RULE_COLUMNS))
    return rule_violations(records, ["record_id"], rules)


METRIC_RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{c}' AS rule, CAST({c} AS VARCHAR) AS value "
    f"FROM (SELECT DISTINCT record_id, {c} FROM health_metrics) WHERE {c} < 0" for c in METRIC_RULE_COLUMNS)


def metric_orphans(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct records whose user is not a customer."""
    return orphans(distinct_records(metrics, ("record_id", "user_id")), "user_id", customers, "user_id").select(
        "record_id", "user_id")


METRIC_ORPHANS_SQL = """
SELECT DISTINCT record_id, user_id FROM health_metrics m
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.user_id = m.user_id)
"""


def quality_report(customers: DataFrame, devices: DataFrame, metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every violation of every declared constraint: table_name, row_key, rule."""
    def rows(df: DataFrame, table: str, key, rule) -> DataFrame:
        k = F.col(key).cast("string") if isinstance(key, str) else key
        return df.select(F.lit(table).alias("table_name"), k.alias("row_key"), rule.alias("rule"))

    parts = [
        rows(customer_key_violations(customers), "customers", "user_id", F.lit("key")),
        rows(customer_rule_violations(customers), "customers", "user_id", F.col("rule")),
        rows(device_null_violations(devices), "devices", "device_id", F.concat(F.lit("not_null:"), "column_name")),
        rows(device_orphans(devices, customers), "devices", "device_id", F.lit("fk_user")),
        rows(session_orphans(sessions, devices, customers), "device_sessions", "session_id",
             F.concat(F.lit("fk_"), "parent")),
        rows(session_key_violations(sessions), "device_sessions",
             F.concat_ws("|", "user_id", "device_id", iso_text("session_start")), F.lit("activity_key")),
        rows(metric_rule_violations(metrics), "health_metrics", "record_id", F.col("rule")),
        rows(metric_orphans(metrics, customers), "health_metrics", "record_id", F.lit("fk_user")),
        rows(clean_customer_length_violations(customers), "customers", "user_id",
             F.concat(F.lit("length:"), "column_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_REPORT_SQL = f"""
SELECT 'customers' AS table_name, user_id AS row_key, 'key' AS rule FROM ({CUSTOMER_KEY_VIOLATIONS_SQL})
UNION ALL SELECT 'customers', user_id, rule FROM ({CUSTOMER_RULE_VIOLATIONS_SQL})
UNION ALL SELECT 'devices', device_id, 'not_null:' || column_name FROM ({DEVICE_NULL_VIOLATIONS_SQL})
UNION ALL SELECT 'devices', device_id, 'fk_user' FROM ({DEVICE_ORPHANS_SQL})
UNION ALL SELECT 'device_sessions', CAST(session_id AS VARCHAR), 'fk_' || parent FROM ({SESSION_ORPHANS_SQL})
UNION ALL SELECT 'device_sessions',
       user_id || '|' || device_id || '|' || strftime(session_start, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN strftime(session_start, '%f') = '000000' THEN '' ELSE '.' || strftime(session_start, '%f') END,
       'activity_key' FROM ({SESSION_KEY_VIOLATIONS_SQL})
UNION ALL SELECT 'health_metrics', record_id, rule FROM ({METRIC_RULE_VIOLATIONS_SQL})
UNION ALL SELECT 'health_metrics', record_id, 'fk_user' FROM ({METRIC_ORPHANS_SQL})
UNION ALL SELECT 'customers', user_id, 'length:' || column_name FROM ({CLEAN_CUSTOMER_LENGTH_VIOLATIONS_SQL})
"""
