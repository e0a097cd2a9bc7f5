"""Health by place."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitalis.functions.sql import register_functions
from vitalis.plans.common import distinct_customers
from vitalis.plans.scoring import USER_DAILY_TREND_SQL

_LOCATION_HEALTH = """
WITH latest AS (
    SELECT p.user_id, max_by(struct(t.health_score, t.step_difference), struct(t.date, t.record_id)) AS last
    FROM {people} p, LATERAL user_daily_trend(p.user_id) t GROUP BY p.user_id)
SELECT g.location_id, g.country, g.city, count(p.user_id) AS customers, count(last.health_score) AS scored,
       avg(last.health_score) AS avg_health_score, count_if(last.step_difference > 0) AS rising
FROM {places} g LEFT JOIN {people} p ON p.location_id = g.location_id LEFT JOIN latest l ON l.user_id = p.user_id
GROUP BY g.location_id, g.country, g.city
"""


def location_health(customers: DataFrame, metrics: DataFrame, places: DataFrame) -> DataFrame:
    """Per place: its customers, how many have a health score on their latest record, the mean of those scores, and how many
    took more steps then than on the record before.  Written with the session's SQL functions, which it registers."""
    spark = metrics.sparkSession
    register_functions(spark, metrics)
    people = distinct_customers(customers, ("user_id", "location_id")).filter("location_id IS NOT NULL")
    return spark.sql(_LOCATION_HEALTH, people=people, places=places)


LOCATION_HEALTH_SQL = f"""
WITH t AS ({USER_DAILY_TREND_SQL}),
latest AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC, record_id DESC) = 1),
c AS (SELECT DISTINCT user_id, location_id FROM customers)
SELECT g.location_id, g.country, g.city, count(c.user_id) AS customers, count(l.health_score) AS scored,
       avg(l.health_score) AS avg_health_score, count(*) FILTER (l.step_difference > 0) AS rising
FROM geo_location g LEFT JOIN c USING (location_id) LEFT JOIN latest l ON l.user_id = c.user_id
GROUP BY g.location_id, g.country, g.city
"""
