"""Lapse-risk model: how likely a customer is to stop recording.

Features describe a customer's history up to a cut-off date: records and
health scores in the last 90 days, days since the latest record, sessions and
session minutes in the last 30 days, purchases and spending in the last 365
days, age and plan.  The label of a training example is whether a customer
who had records before the cut-off recorded nothing in the ``horizon`` days
after it.  Training uses a cut-off ``horizon`` days before as_of, so the label
is known; scoring recomputes the features at as_of for every customer.

Every feature is one grouped aggregate per source table joined on user_id,
and the model is Spark ML's logistic regression, so training and scoring run
on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.expressions import date_lit, health_score, label, to_datetime, ts_lit
from vitalis.plans.common import distinct_customers, distinct_records

FEATURES = ("records_90d", "records_all", "days_since_last_record", "avg_steps_90d", "avg_score_90d",
            "avg_sleep_90d", "sessions_30d", "session_minutes_30d", "purchases_365d", "amount_365d", "age",
            "is_paid_plan")


def lapse_features(customers: DataFrame, metrics: DataFrame, sessions: DataFrame, purchases: DataFrame,
                   cutoff: dt.datetime) -> DataFrame:
    """One feature row per distinct customer, from history before ``cutoff``."""
    day = cutoff.date()
    records = distinct_records(metrics, ("record_id", "user_id", "date", "avg_daily_steps", "avg_sleep_hours",
                                         "avg_heart_rate")).filter(F.col("date") < date_lit(day))
    recent = F.col("date") >= date_lit(day - dt.timedelta(days=90))
    rec = records.withColumn("_score", health_score()).groupBy("user_id").agg(
        F.count(F.when(recent, 1)).alias("records_90d"),
        F.count(F.lit(1)).alias("records_all"),
        F.datediff(date_lit(day), F.max("date")).alias("days_since_last_record"),
        F.avg(F.when(recent, F.col("avg_daily_steps"))).alias("avg_steps_90d"),
        F.avg(F.when(recent, F.col("_score"))).alias("avg_score_90d"),
        F.avg(F.when(recent, F.col("avg_sleep_hours"))).cast("double").alias("avg_sleep_90d"))
    start = ts_lit(cutoff - dt.timedelta(days=30))
    ses = (sessions.filter((F.col("session_start") >= start) & (F.col("session_start") < ts_lit(cutoff)))
           .groupBy("user_id").agg(
               F.count(F.lit(1)).alias("sessions_30d"),
               F.sum(F.greatest(F.expr("timestampdiff(MINUTE, session_start, session_end)"), F.lit(0)))
               .alias("session_minutes_30d")))
    buy = (purchases.filter((F.col("sale_date") < date_lit(day))
                            & (F.col("sale_date") >= date_lit(day - dt.timedelta(days=365))))
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases_365d"),
                                   F.sum("amount").cast("double").alias("amount_365d")))
    people = distinct_customers(customers, ("user_id", "age", "subscription_type")).withColumn(
        "is_paid_plan", (~label("subscription_type").isin("basic", "free")).cast("double"))
    joined = people.join(rec, "user_id", "left").join(ses, "user_id", "left").join(buy, "user_id", "left")
    filled = {c: 0 for c in FEATURES if c not in ("days_since_last_record",)}
    return (joined.select("user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
            .fillna(filled).fillna({"days_since_last_record": 2000.0}))


def lapse_labels(metrics: DataFrame, cutoff: dt.datetime, horizon_days: int) -> DataFrame:
    """user_id and ``lapsed`` (1.0 when no record in the horizon after the cut-off)."""
    day = cutoff.date()
    after = (F.col("date") >= date_lit(day)) & (F.col("date") < date_lit(day + dt.timedelta(days=horizon_days)))
    return metrics.groupBy("user_id").agg(
        F.when(F.count(F.when(after, 1)) > 0, 0.0).otherwise(1.0).alias("lapsed"),
        F.count(F.when(F.col("date") < date_lit(day), 1)).alias("_before")).filter("_before > 0").drop("_before")


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="lapsed", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def train_lapse_model(customers: DataFrame, metrics: DataFrame, sessions: DataFrame, purchases: DataFrame,
                      as_of=None, horizon_days: int = 30, holdout_share: float = 0.0
                      ) -> tuple[PipelineModel, float | None]:
    """Fit the model on customers with history before the training cut-off.

    With a ``holdout_share``, that share of the customers (a repeatable split by
    hashed user_id) is held out; the second value is then the model's area under
    the ROC curve on them, and None otherwise."""
    cutoff = to_datetime(as_of) - dt.timedelta(days=horizon_days)
    # The fitting steps pass over the rows many times; they are worked out once.
    data = (lapse_features(customers, metrics, sessions, purchases, cutoff)
            .join(lapse_labels(metrics, cutoff, horizon_days), "user_id")).persist()
    try:
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(100))
        model = _pipeline().fit(data.filter(bucket >= int(holdout_share * 100)))
        if not holdout_share:
            return model, None
        evaluator = BinaryClassificationEvaluator(labelCol="lapsed", rawPredictionCol="rawPrediction")
        return model, evaluator.evaluate(model.transform(data.filter(bucket < int(holdout_share * 100))))
    finally:
        data.unpersist()


def score_lapse_risk(model: PipelineModel, customers: DataFrame, metrics: DataFrame, sessions: DataFrame,
                     purchases: DataFrame, as_of=None) -> DataFrame:
    """Every customer's lapse probability from features at as_of."""
    feats = lapse_features(customers, metrics, sessions, purchases, to_datetime(as_of))
    scored = model.transform(feats)
    return scored.select("user_id", vector_to_array("probability")[1].alias("lapse_probability"),
                         F.col("prediction").cast("int").alias("predicted_lapse"),
                         *[F.col(c) for c in ("records_90d", "days_since_last_record", "sessions_30d",
                                              "purchases_365d")])


def lapse_risk_model(customers: DataFrame, metrics: DataFrame, sessions: DataFrame, purchases: DataFrame,
                     as_of=None, horizon_days: int = 30) -> DataFrame:
    """Train on the recent past and score every customer now."""
    model, _ = train_lapse_model(customers, metrics, sessions, purchases, as_of, horizon_days)
    return score_lapse_risk(model, customers, metrics, sessions, purchases, as_of)
