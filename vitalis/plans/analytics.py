"""Numeric screens and window reports over the daily health records.

The overtraining screen compares each record with whole-table statistics.
The statistics are one aggregate with map-side partial aggregation; its single
row comes back to the driver and the thresholds become literals, so the final
filter reaches the parquet scan as pushed filters instead of a join.

The window reports compute per-user figures with Spark's windows; a user has one
record a day, so a user's records always fit a task.  The original form of the
report also ranks records within partitions of date, workout frequency, sleep and
steps, some of which have only a handful of values.  These rankings use
range-partitioned numbering (``vitalis.operators.ordering``), all in one pass, so no
task ever holds a whole partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.expressions import avg_decimal6, avg_int, mean_decimal6_sql
from vitalis.operators.ordering import rank_columns
from vitalis.operators.selection import percentile
from vitalis.plans.common import distinct_records

OVERTRAINING_COLUMNS = ("record_id", "user_id", "avg_daily_steps", "avg_exercise_minutes", "avg_stress_level",
                        "avg_sleep_hours", "workout_frequency", "achievement_rate")


def overtraining_thresholds(metrics: DataFrame, approximate: bool = False, accuracy: int = 10000) -> dict:
    """Mean steps (integer), mean sleep (6 decimals) and the 0.75 exercise
    percentile over distinct records, as Python values.  The exact percentile
    interpolates between ranks; the approximate one is the value whose share of
    smaller or equal records is nearest to 0.75, but for an error of 1/``accuracy``."""
    records = distinct_records(metrics, ("avg_daily_steps", "avg_sleep_hours", "avg_exercise_minutes"))
    means = [avg_int("avg_daily_steps").alias("mean_steps"), avg_decimal6("avg_sleep_hours").alias("mean_sleep")]
    if not approximate:
        return records.agg(*means).first().asDict() | {"p75": percentile(records, "avg_exercise_minutes", 0.75)}
    p75 = F.percentile_approx("avg_exercise_minutes", 0.75, accuracy)
    found = records.agg(*means, p75.alias("p75")).first().asDict()
    if found["p75"] is not None:
        # Many records may share the value; the next smaller one is then nearer to the share.
        minutes = F.col("avg_exercise_minutes")
        below = records.agg(F.max(F.when(minutes < found["p75"], minutes)).alias("value"), F.count(minutes).alias("n"),
                            F.count_if(minutes < found["p75"]).alias("less"),
                            F.count_if(minutes <= found["p75"]).alias("up_to")).first()
        if below.value is not None and abs(below.less / below.n - 0.75) < abs(below.up_to / below.n - 0.75):
            found["p75"] = below.value
    return found


def overtraining(metrics: DataFrame, approximate: bool = False, stress_above: str = "7.0", workouts_above: int = 4,
                 achievement_between=(80, 100)) -> DataFrame:
    """Records with steps above the mean, exercise at or above the 75th
    percentile, high stress, sleep below the mean, frequent workouts and high
    achievement.  A null in a tested column drops the record."""
    t = overtraining_thresholds(metrics, approximate)
    if t["mean_steps"] is None or t["mean_sleep"] is None or t["p75"] is None:
        return distinct_records(metrics, OVERTRAINING_COLUMNS).limit(0).select(*OVERTRAINING_COLUMNS)
    lo, hi = achievement_between
    cond = ((F.col("avg_daily_steps") > F.lit(int(t["mean_steps"])))
            & (F.col("avg_exercise_minutes") >= F.lit(float(t["p75"])))
            & (F.col("avg_stress_level") > F.lit(Decimal(stress_above)))
            & (F.col("avg_sleep_hours") < F.lit(Decimal(t["mean_sleep"])))
            & (F.col("workout_frequency") > F.lit(workouts_above))
            & F.col("achievement_rate").between(lo, hi))
    return distinct_records(metrics.filter(cond), OVERTRAINING_COLUMNS).select(*OVERTRAINING_COLUMNS)


OVERTRAINING_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, avg_daily_steps, avg_exercise_minutes, avg_stress_level,
                  avg_sleep_hours, workout_frequency, achievement_rate FROM health_metrics),
s AS (SELECT sum(avg_daily_steps) // count(avg_daily_steps) AS ms,
             CAST((CAST(sum(avg_sleep_hours) * 10 AS BIGINT) * 100000) // count(avg_sleep_hours) AS DECIMAL(38,0)) / 1000000 AS msl,
             quantile_cont(avg_exercise_minutes, 0.75) AS p75
      FROM (SELECT DISTINCT record_id, avg_daily_steps, avg_sleep_hours, avg_exercise_minutes FROM health_metrics))
SELECT r.* FROM r, s
WHERE avg_daily_steps > ms AND avg_exercise_minutes >= p75 AND avg_stress_level > 7.0
  AND avg_sleep_hours < msl AND workout_frequency > 4 AND achievement_rate BETWEEN 80 AND 100
"""


# Window reports ------------------------------------------------------------------------------------------

_PROFILE_INPUT = ("record_id", "user_id", "date", "avg_daily_steps", "avg_sleep_hours", "avg_heart_rate",
                  "avg_daily_calories", "workout_frequency")


def _user_aggregates(records: DataFrame) -> DataFrame:
    """Per-user aggregates attached to each record, as windows over the user's rows.

    The calorie variance is exact: with count n, sum t and sum of squares q (as
    integers), the variance in hundredths rounded half up is
    (200 (n q - t²) + n (n - 1)) div (2 n (n - 1)).
    """
    user = Window.partitionBy("user_id")
    c = F.col("avg_daily_calories").cast("long")
    per_user = records.withColumns({
        "TotalStepsPerUser": F.sum(F.col("avg_daily_steps").cast("long")).over(user),
        "_sleep": F.sum("avg_sleep_hours").over(user),
        "_nights": F.count("avg_sleep_hours").over(user),
        "MinHeartRatePerUser": F.min("avg_heart_rate").over(user),
        "MaxHeartRatePerUser": F.max("avg_heart_rate").over(user),
        "TotalRecordsPerUser": F.count(F.lit(1)).over(user),
        "_cn": F.count(c).over(user).cast("decimal(38,0)"),
        "_ct": F.sum(c).over(user).cast("decimal(38,0)"),
        "_cq": F.sum(c * c).over(user).cast("decimal(38,0)"),
    }).withColumn("AvgSleepPerUser", F.expr(mean_decimal6_sql("_sleep", "_nights")))
    num, den = "(_cn * _cq - _ct * _ct)", "(_cn * (_cn - 1))"
    per_user = (per_user
                .withColumn("CalorieVariancePerUser", F.expr(
                    f"CASE WHEN _cn >= 2 THEN CAST(CAST((200 * {num} + {den}) div (2 * {den}) AS DECIMAL(38,0))"
                    " * 0.01 AS DECIMAL(10,2)) END"))
                .withColumn("CalorieStdDevPerUser", F.expr(
                    f"CASE WHEN _cn >= 2 THEN CAST(round(sqrt(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE)), 2)"
                    " AS DECIMAL(10,2)) END"))
                .drop("_cn", "_ct", "_cq", "_sleep", "_nights"))
    return per_user


_AGG_COLUMNS = ("TotalStepsPerUser", "AvgSleepPerUser", "MinHeartRatePerUser", "MaxHeartRatePerUser",
                "TotalRecordsPerUser", "CalorieStdDevPerUser", "CalorieVariancePerUser")


def user_window_profile(metrics: DataFrame) -> DataFrame:
    """Per record: seven per-user aggregates and four rankings partitioned as
    the report first defined them: row number within date (by user, record),
    rank within workout frequency (by user), dense rank within sleep (by
    user) and quartile within steps (by user, record)."""
    specs = [
        ("RowNumByDate", "date", ["user_id", "record_id"], "row_number"),
        ("RowNumByWorkoutFrequency", "workout_frequency", ["user_id"], "rank"),
        ("SleepRankByDate", "avg_sleep_hours", ["user_id"], "dense_rank"),
        ("QuartileBySteps", "avg_daily_steps", ["user_id", "record_id"], "ntile:4"),
    ]
    # A user's copies lie together once the rows are placed for ranking, so telling them apart takes no shuffle of its own.
    prof = rank_columns(metrics.select(*_PROFILE_INPUT), specs, unique_key="record_id",
                        first=lambda rows: distinct_records(rows, _PROFILE_INPUT), last=_user_aggregates)
    return prof.select("record_id", "user_id", *_AGG_COLUMNS, "RowNumByDate", "workout_frequency",
                       "RowNumByWorkoutFrequency", "avg_sleep_hours", "SleepRankByDate", "avg_daily_steps",
                       "QuartileBySteps")


def user_window_profile_intended(metrics: DataFrame) -> DataFrame:
    """The window report with all four rankings computed within each user
    (ascending, nulls first; record_id breaks ties for the row number and the
    quartile)."""
    prof = _user_aggregates(distinct_records(metrics, _PROFILE_INPUT, by_user=True))

    def user(*order: str):
        return Window.partitionBy("user_id").orderBy(*[F.col(o).asc_nulls_first() for o in order])

    prof = prof.withColumns({
        "RowNumByDate": F.row_number().over(user("date", "record_id")).cast("long"),
        "StepRankByDate": F.rank().over(user("avg_daily_steps")).cast("long"),
        "SleepRankByDate": F.dense_rank().over(user("avg_sleep_hours")).cast("long"),
        "QuartileBySteps": F.ntile(4).over(user("avg_daily_steps", "record_id")).cast("long"),
    })
    return prof.select("record_id", "user_id", "date", *_AGG_COLUMNS, "RowNumByDate", "StepRankByDate",
                       "SleepRankByDate", "QuartileBySteps", "avg_sleep_hours", "avg_daily_steps")


_AGG_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate,
                  avg_daily_calories, workout_frequency FROM health_metrics),
g AS (SELECT user_id, sum(avg_daily_steps)::BIGINT AS TotalStepsPerUser,
             CAST(CAST((CAST(sum(avg_sleep_hours) * 10 AS BIGINT) * 100000) // count(avg_sleep_hours) AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6)) AS AvgSleepPerUser,
             min(avg_heart_rate) AS MinHeartRatePerUser, max(avg_heart_rate) AS MaxHeartRatePerUser,
             count(*)::BIGINT AS TotalRecordsPerUser,
             count(avg_daily_calories)::HUGEINT AS n, sum(avg_daily_calories)::HUGEINT AS t,
             sum(avg_daily_calories::HUGEINT * avg_daily_calories) AS q
      FROM r GROUP BY user_id),
a AS (SELECT user_id, TotalStepsPerUser, AvgSleepPerUser, MinHeartRatePerUser, MaxHeartRatePerUser, TotalRecordsPerUser,
             CASE WHEN n >= 2 THEN CAST(round(sqrt((n * q - t * t)::DOUBLE / (n * (n - 1))::DOUBLE), 2) AS DECIMAL(10,2)) END AS CalorieStdDevPerUser,
             CASE WHEN n >= 2 THEN CAST(CAST((200 * (n * q - t * t) + n * (n - 1)) // (2 * n * (n - 1)) AS DECIMAL(38,2)) / 100 AS DECIMAL(10,2)) END AS CalorieVariancePerUser
      FROM g)
"""

USER_WINDOW_PROFILE_SQL = _AGG_SQL + """
SELECT r.record_id, r.user_id, a.TotalStepsPerUser, a.AvgSleepPerUser, a.MinHeartRatePerUser, a.MaxHeartRatePerUser,
       a.TotalRecordsPerUser, a.CalorieStdDevPerUser, a.CalorieVariancePerUser,
       row_number() OVER (PARTITION BY r.date ORDER BY r.user_id, r.record_id)::BIGINT AS RowNumByDate,
       r.workout_frequency,
       rank() OVER (PARTITION BY r.workout_frequency ORDER BY r.user_id)::BIGINT AS RowNumByWorkoutFrequency,
       r.avg_sleep_hours,
       dense_rank() OVER (PARTITION BY r.avg_sleep_hours ORDER BY r.user_id)::BIGINT AS SleepRankByDate,
       r.avg_daily_steps,
       ntile(4) OVER (PARTITION BY r.avg_daily_steps ORDER BY r.user_id, r.record_id)::BIGINT AS QuartileBySteps
FROM r JOIN a USING (user_id)
"""

USER_WINDOW_PROFILE_INTENDED_SQL = _AGG_SQL + """
SELECT r.record_id, r.user_id, r.date, a.TotalStepsPerUser, a.AvgSleepPerUser, a.MinHeartRatePerUser,
       a.MaxHeartRatePerUser, a.TotalRecordsPerUser, a.CalorieStdDevPerUser, a.CalorieVariancePerUser,
       row_number() OVER (PARTITION BY r.user_id ORDER BY r.date, r.record_id)::BIGINT AS RowNumByDate,
       rank() OVER (PARTITION BY r.user_id ORDER BY r.avg_daily_steps NULLS FIRST)::BIGINT AS StepRankByDate,
       dense_rank() OVER (PARTITION BY r.user_id ORDER BY r.avg_sleep_hours NULLS FIRST)::BIGINT AS SleepRankByDate,
       ntile(4) OVER (PARTITION BY r.user_id ORDER BY r.avg_daily_steps NULLS FIRST, r.record_id)::BIGINT AS QuartileBySteps,
       r.avg_sleep_hours, r.avg_daily_steps
FROM r JOIN a USING (user_id)
"""


def _navigation(metrics: DataFrame) -> DataFrame:
    records = distinct_records(metrics, ("record_id", "user_id", "date", "avg_daily_steps", "avg_sleep_hours"), by_user=True)
    w = Window.partitionBy("user_id").orderBy("date", "record_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (records
            .withColumn("PrevDaySteps", F.lag("avg_daily_steps", 1, 0).over(w).cast("int"))
            .withColumn("NextDaySteps", F.lead("avg_daily_steps", 1).over(w).cast("int"))
            .withColumn("FirstSleepRecord", F.first("avg_sleep_hours").over(whole))
            .withColumn("LastSleepRecord", F.last("avg_sleep_hours").over(whole))
            .withColumn("SevenDayRollingSteps",
                        F.sum("avg_daily_steps").over(w.rowsBetween(-6, 0)).cast("decimal(10,2)")))


def user_window_navigation(metrics: DataFrame) -> DataFrame:
    """Per record: previous steps (0 first), the user's first and last sleep,
    and the seven-row rolling sum of steps; sorted by user."""
    return (_navigation(metrics)
            .select("record_id", "user_id", "date", "PrevDaySteps", "FirstSleepRecord", "LastSleepRecord",
                    "SevenDayRollingSteps")
            .orderBy("user_id"))


def user_window_navigation_intended(metrics: DataFrame) -> DataFrame:
    """The navigation report with the next record's steps, sorted by user,
    date and record."""
    return (_navigation(metrics)
            .select("record_id", "user_id", "date", "PrevDaySteps", "NextDaySteps", "FirstSleepRecord",
                    "LastSleepRecord", "SevenDayRollingSteps")
            .orderBy("user_id", "date", "record_id"))


_NAV_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours FROM health_metrics)
SELECT record_id, user_id, date, CAST(lag(avg_daily_steps, 1, 0) OVER w AS INT) AS PrevDaySteps, {next}
       first_value(avg_sleep_hours) OVER wa AS FirstSleepRecord, last_value(avg_sleep_hours) OVER wa AS LastSleepRecord,
       CAST(sum(avg_daily_steps) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(10,2)) AS SevenDayRollingSteps
FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date, record_id),
       wa AS (PARTITION BY user_id ORDER BY date, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

USER_WINDOW_NAVIGATION_SQL = _NAV_SQL.format(next="")
USER_WINDOW_NAVIGATION_INTENDED_SQL = _NAV_SQL.format(next="CAST(lead(avg_daily_steps) OVER w AS INT) AS NextDaySteps,")
