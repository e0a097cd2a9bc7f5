"""Customer behaviour over time: retention, effects of purchases, wearing time, and households that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.expressions import date_lit, to_datetime
from vitalis.operators.graph import connected_components
from vitalis.operators.tasks import task_count
from vitalis.plans.common import distinct_customers


def retention_cohorts(customers: DataFrame, metrics: DataFrame, as_of=None) -> DataFrame:
    """Per registration month and calendar month since: the cohort's size and how many of it recorded metrics."""
    last = date_lit(to_datetime(as_of).date().replace(day=1))
    people = (distinct_customers(customers, ("user_id", "registration_date"))
              .select("user_id", F.trunc("registration_date", "MM").alias("cohort_month")).filter(F.col("cohort_month") <= last))
    months = metrics.select("user_id", F.trunc("date", "MM").alias("month")).distinct()
    active = (months.join(people, "user_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    grid = people.groupBy("cohort_month").agg(F.count("*").alias("customers")).withColumn(
        "month", F.explode(F.expr(f"sequence(cohort_month, DATE'{to_datetime(as_of).date().replace(day=1)}', INTERVAL 1 MONTH)")))
    count = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers",
        count.alias("active"), (count / F.col("customers")).alias("retention"))


RETENTION_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM customers),
c AS (SELECT cohort_month, count(*) AS customers FROM p WHERE cohort_month <= DATE '2025-12-01' GROUP BY 1),
g AS (SELECT cohort_month, customers, unnest(generate_series(cohort_month, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month FROM c),
a AS (SELECT p.cohort_month, date_trunc('month', m.date)::DATE AS month, count(DISTINCT m.user_id) AS active
      FROM health_metrics m JOIN p USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.month)::INT AS months_since, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM g LEFT JOIN a USING (cohort_month, month)
"""


def purchase_effect(purchases: DataFrame, metrics: DataFrame, days: int = 30) -> DataFrame:
    """Per product: the buyers' mean daily steps in the ``days`` before and after each sale, sales weighing the same.

    Records and sales meet by user and stretch of ``days`` days, so a sale sees the
    records around it rather than the buyer's whole history.
    """
    def stretch(date):
        return F.floor(F.datediff(date, F.lit("1970-01-01")) / days)

    sales = purchases.select("sale_id", "product_name", "user_id", "sale_date")
    sides = sales.withColumn("stretch", F.explode(F.sequence(
        stretch(F.date_sub("sale_date", days)), stretch(F.date_add("sale_date", days)))))
    records = (metrics.select("record_id", "user_id", "date", "avg_daily_steps").filter("avg_daily_steps IS NOT NULL").distinct()
               .withColumn("stretch", stretch(F.col("date"))))
    away = F.datediff("date", "sale_date")
    means = (sides.join(records, ["user_id", "stretch"]).groupBy("sale_id").agg(
        F.avg(F.when(away.between(-days, -1), F.col("avg_daily_steps"))).alias("before"),
        F.avg(F.when(away.between(1, days), F.col("avg_daily_steps"))).alias("after")))
    measured = F.col("before").isNotNull() & F.col("after").isNotNull()
    return sales.join(means, "sale_id", "left").groupBy("product_name").agg(
        F.count("*").alias("sales"), F.count_if(measured).alias("measured_sales"),
        F.avg(F.when(measured, F.col("before"))).alias("steps_before"),
        F.avg(F.when(measured, F.col("after"))).alias("steps_after"))


PURCHASE_EFFECT_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps FROM health_metrics),
m AS (SELECT s.sale_id, s.product_name, avg(avg_daily_steps) FILTER (WHERE date < sale_date) AS b,
             avg(avg_daily_steps) FILTER (WHERE date > sale_date) AS a
      FROM purchases s LEFT JOIN r ON r.user_id = s.user_id AND abs(r.date - s.sale_date::DATE) <= 30 GROUP BY 1, 2)
SELECT product_name, count(*) AS sales, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS measured_sales,
       avg(b) FILTER (WHERE a IS NOT NULL) AS steps_before, avg(a) FILTER (WHERE b IS NOT NULL) AS steps_after
FROM m GROUP BY product_name
"""


def daily_wear_time(sessions: DataFrame) -> DataFrame:
    """Seconds per user and day that sessions cover, overlaps counted once, and the devices worn."""
    start, end = F.col("session_start"), F.col("session_end")
    parts = (sessions.filter(end > start).select("user_id", "device_id", "session_start", "session_end").distinct()
             .withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end - F.expr("INTERVAL 0.000001 SECOND")))))
             .withColumn("start", F.greatest(start, F.col("day").cast("timestamp_ntz")))
             .withColumn("end", F.least(end, F.date_add("day", 1).cast("timestamp_ntz")))
             .repartition(task_count(sessions), "user_id", "day"))
    earlier = (Window.partitionBy("user_id", "day").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = (parts.withColumn("start", F.greatest("start", F.max("end").over(earlier)))
             .withColumn("added", F.greatest(F.lit(0), F.expr("timestampdiff(MICROSECOND, start, end)"))))
    return fresh.groupBy("user_id", "day").agg(F.floor(F.sum("added") / 1_000_000).cast("int").alias("worn_seconds"),
                                               F.countDistinct("device_id").alias("devices"))


DAILY_WEAR_TIME_SQL = """
WITH s AS (SELECT DISTINCT user_id, device_id, session_start AS a, session_end AS b FROM device_sessions WHERE session_end > session_start),
d AS (SELECT user_id, device_id, a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM s),
p AS (SELECT user_id, device_id, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
f AS (SELECT *, greatest(a, max(b) OVER (PARTITION BY user_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS c FROM p)
SELECT user_id, day::DATE AS day, (sum(greatest(0, epoch_us(b) - epoch_us(c))) // 1000000)::INT AS worn_seconds,
       count(DISTINCT device_id) AS devices
FROM f GROUP BY 1, 2
"""


def shared_device_groups(sessions: DataFrame, max_users: int = 10) -> DataFrame:
    """Every user's group: users are linked by devices with at most ``max_users`` users, directly or through others."""
    used = sessions.select("user_id", "device_id").distinct()
    private = (used.groupBy("device_id").agg(F.count("*").alias("users"), F.min("user_id").alias("first_user"))
               .filter(F.col("users").between(2, max_users)))
    links = used.join(private, "device_id").select("user_id", "first_user")
    groups = connected_components(links, "user_id", "first_user")
    members = (used.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
               .select("user_id", F.coalesce("component", "user_id").alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_id").select("user_id", "group_id", "group_size")
