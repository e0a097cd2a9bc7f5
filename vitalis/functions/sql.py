"""The health score and the daily trend as functions that SQL queries of a session can call.

After ``register_functions(spark, health_metrics)``::

    SELECT health_score(8000, 7.5, 60)
    SELECT * FROM user_daily_trend('U000000035')
    SELECT c.user_id, t.date, t.health_score FROM customers c, LATERAL user_daily_trend(c.user_id) t

For one user the filter reaches the files.  With ``LATERAL`` Spark turns the calls into one
join, so the records are read once, however many users there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.functions.expressions import health_score_sql

RECORDS_VIEW = "vitalis_health_metrics"

_HEALTH_SCORE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION health_score(steps INT, sleep_hours DECIMAL(3,1), heart_rate INT) RETURNS INT
COMMENT 'Health score of a day, 0 to 100; null if a value is missing'
RETURN {health_score_sql('steps', 'sleep_hours', 'heart_rate')}
"""

_USER_DAILY_TREND = f"""
CREATE OR REPLACE TEMPORARY FUNCTION user_daily_trend(wanted_user STRING)
RETURNS TABLE(user_id STRING, record_id STRING, date DATE, avg_daily_steps INT, avg_sleep_hours DECIMAL(3,1), avg_heart_rate INT,
              prev_day_steps INT, step_difference INT, health_score INT)
COMMENT 'Records of a user with the steps of the one before, the difference and the health score'
RETURN SELECT *, avg_daily_steps - prev_day_steps, health_score(avg_daily_steps, avg_sleep_hours, avg_heart_rate)
       FROM (SELECT *, CAST(lag(avg_daily_steps, 1, avg_daily_steps) OVER (PARTITION BY user_id ORDER BY date, record_id) AS INT)
                         AS prev_day_steps
             FROM (SELECT DISTINCT user_id, record_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate FROM {RECORDS_VIEW})
             WHERE user_id = wanted_user)
"""


def register_functions(spark: SparkSession, metrics: DataFrame) -> None:
    """Make ``health_score`` and ``user_daily_trend`` available to the session's SQL, the latter over these records."""
    metrics.createOrReplaceTempView(RECORDS_VIEW)
    spark.sql(_HEALTH_SCORE)
    spark.sql(_USER_DAILY_TREND)
