"""Health score, daily trend and the health score report.

The score of a daily record is ``steps div 200 + sleep * 5 - heart_rate div 3``
truncated and clamped to 0..100.  The trend adds each record's previous steps
within its user, and the report summarises the trend per user.

A user has one record a day, so every per-user step is a Spark window, and they all
share one hash partitioning on user_id (one shuffle of the metrics).  The fanned-out
report sorts only its n-row record table and generates the n² copies in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.expressions import avg_decimal6, avg_int, health_score
from vitalis.plans.common import distinct_records
from vitalis.session import written

# The rolling mean covers a row and this many rows before it.
_WINDOW_ROWS = 7

# Output rows the fanned-out report generates per task, at most (about).
FANOUT_ROWS_PER_TASK = 4_000_000

_TREND_INPUT = ("record_id", "user_id", "date", "avg_daily_steps", "avg_sleep_hours", "avg_heart_rate")


def _by_user():
    return Window.partitionBy("user_id").orderBy("date", "record_id")


def _whole_user():
    return Window.partitionBy("user_id")


def record_health_scores(metrics: DataFrame) -> DataFrame:
    """The health score of every distinct record."""
    records = distinct_records(metrics, ("record_id", "user_id", "date", "avg_daily_steps",
                                         "avg_sleep_hours", "avg_heart_rate"))
    return records.select("record_id", "user_id", "date", health_score().alias("health_score"))


HEALTH_SCORE_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate
           FROM health_metrics),
s AS (SELECT *, CAST(trunc((avg_daily_steps // 200) + avg_sleep_hours * 5 - (avg_heart_rate // 3)) AS INT) AS raw
      FROM r)
SELECT record_id, user_id, date,
       CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS health_score
FROM s
"""


def _trend(records: DataFrame) -> DataFrame:
    w = _by_user()
    prev = F.expr("lag(avg_daily_steps, 1, avg_daily_steps)").over(w).cast("int")
    return (records
            .withColumn("prev_day_steps", prev)
            .withColumn("step_difference", (F.col("avg_daily_steps") - F.col("prev_day_steps")).cast("int"))
            .withColumn("health_score", health_score()))


def user_daily_trend(metrics: DataFrame) -> DataFrame:
    """For every record: the previous record's steps (the record's own on a
    user's first record), the step difference and the health score."""
    trend = _trend(distinct_records(metrics, _TREND_INPUT, by_user=True))
    return trend.select(
        "user_id", "record_id", "date", "avg_daily_steps", "avg_sleep_hours", "avg_heart_rate",
        "prev_day_steps", "step_difference", "health_score")


USER_DAILY_TREND_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate
           FROM health_metrics),
t AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN avg_daily_steps
                     ELSE lag(avg_daily_steps) OVER w END AS prev_day_steps,
             CAST(trunc((avg_daily_steps // 200) + avg_sleep_hours * 5 - (avg_heart_rate // 3)) AS INT) AS raw
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date, record_id))
SELECT user_id, record_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate,
       CAST(prev_day_steps AS INT) AS prev_day_steps,
       CAST(avg_daily_steps - prev_day_steps AS INT) AS step_difference,
       CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS health_score
FROM t
"""


def with_int_mean_over(df: DataFrame, col: str, window, name: str) -> DataFrame:
    """Adds the truncated integer mean of the non-null ``col`` over ``window``."""
    return (df.withColumn("_mean_sum", F.sum(col).over(window))
            .withColumn("_mean_cnt", F.count(col).over(window))
            .withColumn(name, F.expr("CAST(_mean_sum div _mean_cnt AS INT)"))
            .drop("_mean_sum", "_mean_cnt"))


def _per_user_figures(trend: DataFrame) -> DataFrame:
    whole = _whole_user()
    in_order = _by_user().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    figures = (trend
               .withColumn("_n", F.count(F.lit(1)).over(whole))
               .withColumn("_i", F.row_number().over(_by_user()))
               .withColumn("latest_health_score", F.last("health_score").over(in_order))
               .withColumn("max_health_score", F.max("health_score").over(whole)))
    return with_int_mean_over(figures, "step_difference", whole, "avg_step_difference")


def _report_inputs(metrics: DataFrame) -> DataFrame:
    """Per distinct record: the trend, the per-user figures, the record's
    position ``_i`` among the user's ``_n`` records, and ``_s0`` .. ``_s7``,
    the steps of the record and of the seven records before it (null where
    there is no such record or its steps are null)."""
    figures = _per_user_figures(_trend(distinct_records(metrics, _TREND_INPUT, by_user=True)))
    return figures.withColumns({f"_s{d}": F.lag("avg_daily_steps", d).over(_by_user()) if d else F.col("avg_daily_steps")
                                for d in range(_WINDOW_ROWS + 1)})


def _lag_arrays(df: DataFrame) -> DataFrame:
    """Arrays over e = 0 .. 7: ``_lv`` steps e records back (0 when null or
    missing), ``_lc`` 1 when those steps exist; ``_cv`` and ``_cc`` their
    sums over e = 1 .. m at index m."""
    rows = range(_WINDOW_ROWS + 1)
    v = [F.coalesce(F.col(f"_s{e}").cast("long"), F.lit(0).cast("long")) for e in rows]
    c = [F.col(f"_s{e}").isNotNull().cast("long") for e in rows]
    cum_v, cum_c = [F.lit(0).cast("long")], [F.lit(0).cast("long")]
    for e in range(1, _WINDOW_ROWS + 1):
        cum_v.append(cum_v[-1] + v[e])
        cum_c.append(cum_c[-1] + c[e])
    return (df.withColumn("_lv", F.array(*v)).withColumn("_lc", F.array(*c))
            .withColumn("_cv", F.array(*cum_v)).withColumn("_cc", F.array(*cum_c)))


def health_score_report_per_user(metrics: DataFrame) -> DataFrame:
    """The health score report with each record counted once.

    Per record: the user's latest score, mean step difference (integer),
    maximum score and record count, and the truncated mean of the non-null
    steps over the record and the six before it.

    The rows are written before they are sorted: a sort first samples its rows to find
    ranges of equal size, and would work out every user's windows twice.
    """
    rows = _lag_arrays(_report_inputs(metrics))
    last = _WINDOW_ROWS - 1
    out = rows.withColumn("_tot", F.expr(f"element_at(_lv, 1) + element_at(_cv, {last + 1})")).withColumn(
        "_cnt", F.expr(f"element_at(_lc, 1) + element_at(_cc, {last + 1})"))
    rolling = F.expr("CAST(CASE WHEN _cnt > 0 THEN _tot div _cnt END AS INT)")
    report = out.select("record_id", "user_id", "date", "latest_health_score", "avg_step_difference",
                        "max_health_score", rolling.alias("seven_day_rolling_steps"),
                        F.col("_n").cast("long").alias("total_records_for_user"))
    return written(report, "score_report").orderBy(
        F.col("latest_health_score").desc_nulls_last(), "user_id", "date", "record_id")


def health_score_report(metrics: DataFrame, num_partitions: int | None = None, chunk_rows: int = 64) -> DataFrame:
    """The health score report in its original, fanned-out form.

    The per-user trend is applied once per record of the user, so a user with
    n records contributes n copies of each of their n records (n² rows) in
    date order, copies adjacent.  The per-user figures are the same over the
    copies; the seven-row rolling mean of steps is computed per copy from the
    record's six predecessors: copy k of record i sees min(k, 7) copies of
    record i and the rest from the records before it.

    Plan: one per-user window over the n-row record table computes everything a
    copy needs: its position, the user's figures and the steps of the seven records
    before it.  The copies of each record are then cut into chunks of at most ``chunk_rows``, and the chunk table, whose rows stand for equal
    amounts of output, is range-partitioned on the report order over
    ``num_partitions`` tasks (default: enough for about
    ``FANOUT_ROWS_PER_TASK`` output rows each, and at least the shuffle
    partition count).  Each
    task generates its chunks' copies in place, so the n² rows are spread
    evenly, come out in report order, and are never shuffled or sorted.
    """
    # The output size, sum of n² (counted before de-duplication: an upper bound), sets the number of tasks.
    output_rows = metrics.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    figures = _lag_arrays(_report_inputs(metrics))
    keep = ["user_id", "latest_health_score", "avg_step_difference", "max_health_score", "_n", "_i",
            "_lv", "_lc", "_cv", "_cc"]
    chunk = int(chunk_rows)
    chunks = figures.select(*keep).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"), F.lit(chunk))))
    order = [F.col("latest_health_score").desc_nulls_last(), F.col("user_id"), F.col("_i"), F.col("_from")]
    # An explicit partition count: adaptive execution would otherwise coalesce
    # this small shuffle into a few tasks that then generate all n² rows.
    shuffle_partitions = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = num_partitions or max(shuffle_partitions, -(-output_rows // FANOUT_ROWS_PER_TASK))
    ordered = chunks.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    copies = ordered.withColumn("_k", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + chunk - 1, F.col("_n").cast("int")))))
    # Copy k of record i sits at position p = (i - 1) n + k of the expanded
    # sequence; the window ends at p and starts after q = p - 7.  Position q
    # lies in record j = ceil(q / n), e = i - j records back, at offset
    # q - (j - 1) n.  The window holds the copies of records j .. i - 1 (n
    # each) and k copies of record i, minus the part of record j up to q.
    p = "((_i - 1) * _n + _k)"
    q = f"({p} - {_WINDOW_ROWS})"
    j = f"(({q} + _n - 1) div _n)"
    back = f"CAST(CASE WHEN {q} <= 0 THEN _i - 1 ELSE _i - {j} END AS INT)"
    off = f"(CASE WHEN {q} <= 0 THEN 0 ELSE {q} - ({j} - 1) * _n END)"
    total = f"_n * element_at(_cv, {back} + 1) + _k * element_at(_lv, 1) - {off} * element_at(_lv, {back} + 1)"
    count = f"_n * element_at(_cc, {back} + 1) + _k * element_at(_lc, 1) - {off} * element_at(_lc, {back} + 1)"
    copies = copies.withColumn("_tot", F.expr(total)).withColumn("_cnt", F.expr(count))
    n = F.col("_n").cast("long")
    return copies.select(
        "user_id", "latest_health_score", "avg_step_difference", "max_health_score",
        F.expr("CAST(CASE WHEN _cnt > 0 THEN _tot div _cnt END AS INT)").alias("seven_day_rolling_steps"),
        (n * n).alias("total_records_for_user"))


HEALTH_SCORE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate
           FROM health_metrics),
t AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN avg_daily_steps
                     ELSE lag(avg_daily_steps) OVER w END AS prev_day_steps,
             CAST(trunc((avg_daily_steps // 200) + avg_sleep_hours * 5 - (avg_heart_rate // 3)) AS INT) AS raw,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date, record_id)),
s AS (SELECT *, avg_daily_steps - prev_day_steps AS step_difference,
             CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS health_score
      FROM t),
f AS (SELECT s.*, k.k FROM s, LATERAL (SELECT unnest(range(1, s.n + 1)) AS k) k),
g AS (SELECT *,
        first_value(health_score) OVER (PARTITION BY user_id ORDER BY date DESC, record_id DESC) AS latest,
        sum(step_difference) OVER (PARTITION BY user_id) AS sd, count(step_difference) OVER (PARTITION BY user_id) AS cd,
        max(health_score) OVER (PARTITION BY user_id) AS mx,
        count(*) OVER (PARTITION BY user_id) AS tot,
        sum(avg_daily_steps) OVER rw AS rs, count(avg_daily_steps) OVER rw AS rc
      FROM f WINDOW rw AS (PARTITION BY user_id ORDER BY date, record_id, k ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT user_id, CAST(latest AS INT) AS latest_health_score,
       CAST(CASE WHEN cd > 0 THEN sd // cd END AS INT) AS avg_step_difference,
       CAST(mx AS INT) AS max_health_score,
       CAST(CASE WHEN rc > 0 THEN rs // rc END AS INT) AS seven_day_rolling_steps,
       CAST(tot AS BIGINT) AS total_records_for_user
FROM g
"""

HEALTH_SCORE_REPORT_PER_USER_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, date, avg_daily_steps, avg_sleep_hours, avg_heart_rate
           FROM health_metrics),
t AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN avg_daily_steps
                     ELSE lag(avg_daily_steps) OVER w END AS prev_day_steps,
             CAST(trunc((avg_daily_steps // 200) + avg_sleep_hours * 5 - (avg_heart_rate // 3)) AS INT) AS raw
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date, record_id)),
s AS (SELECT *, avg_daily_steps - prev_day_steps AS step_difference,
             CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS health_score
      FROM t),
g AS (SELECT *,
        first_value(health_score) OVER (PARTITION BY user_id ORDER BY date DESC, record_id DESC) AS latest,
        sum(step_difference) OVER (PARTITION BY user_id) AS sd, count(step_difference) OVER (PARTITION BY user_id) AS cd,
        max(health_score) OVER (PARTITION BY user_id) AS mx,
        count(*) OVER (PARTITION BY user_id) AS tot,
        sum(avg_daily_steps) OVER rw AS rs, count(avg_daily_steps) OVER rw AS rc
      FROM s WINDOW rw AS (PARTITION BY user_id ORDER BY date, record_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT record_id, user_id, date, CAST(latest AS INT) AS latest_health_score,
       CAST(CASE WHEN cd > 0 THEN sd // cd END AS INT) AS avg_step_difference,
       CAST(mx AS INT) AS max_health_score,
       CAST(CASE WHEN rc > 0 THEN rs // rc END AS INT) AS seven_day_rolling_steps,
       CAST(tot AS BIGINT) AS total_records_for_user
FROM g
"""


def monthly_user_metrics(metrics: DataFrame) -> DataFrame:
    """Per user and stored month: record count and the mean steps, sleep,
    heart rate and health score of the month's distinct records."""
    # De-duplicated on all columns (balanced even with a very active user),
    # then grouped with map-side partial aggregation.
    records = distinct_records(metrics, ("record_id", "user_id", "month_date", "avg_daily_steps",
                                         "avg_sleep_hours", "avg_heart_rate"))
    scored = records.withColumn("_score", health_score())
    return scored.groupBy("user_id", "month_date").agg(
        F.count(F.lit(1)).alias("records"),
        avg_int("avg_daily_steps").alias("avg_daily_steps"),
        avg_decimal6("avg_sleep_hours").alias("avg_sleep_hours"),
        avg_int("avg_heart_rate").alias("avg_heart_rate"),
        avg_int("_score").alias("avg_health_score"),
    )


MONTHLY_USER_METRICS_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, month_date, avg_daily_steps, avg_sleep_hours, avg_heart_rate
           FROM health_metrics),
s AS (SELECT *, CAST(trunc((avg_daily_steps // 200) + avg_sleep_hours * 5 - (avg_heart_rate // 3)) AS INT) AS raw FROM r),
c AS (SELECT *, CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS sc FROM s)
SELECT user_id, month_date, count(*)::BIGINT AS records,
       CAST(sum(avg_daily_steps) // count(avg_daily_steps) AS INT) AS avg_daily_steps,
       CAST(CAST((CAST(sum(avg_sleep_hours) * 10 AS BIGINT) * 100000) // count(avg_sleep_hours) AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6)) AS avg_sleep_hours,
       CAST(sum(avg_heart_rate) // count(avg_heart_rate) AS INT) AS avg_heart_rate,
       CAST(sum(sc) // count(sc) AS INT) AS avg_health_score
FROM c GROUP BY user_id, month_date
"""
