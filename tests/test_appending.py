import datetime as dt

import pytest
from pyspark.sql import functions as F
from vitalis.plans.appending import METRICS_APPEND_SQL, append_rows
from vitalis.plans.loading import load_tables
from vitalis.sources import keys
from vitalis.sources.tables import SCHEMAS

DAY, NOON = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 12)


def customers(spark, *ids, age=30):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["customers"])  # all may be null
    return spark.createDataFrame([(i, age, "F", None, None, DAY, "Basic", None) for i in ids], columns)


def devices(spark, *pairs):
    schema = SCHEMAS["devices"]
    rows = [(d, u, "t", DAY, DAY, "v1", 1, 1, 1, 1, 1, True, True, True, True, "Active") for d, u in pairs]
    text = spark.createDataFrame([tuple(map(str, row)) for row in rows], schema.names)
    return text.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def sessions(spark, *rows):
    columns = SCHEMAS["device_sessions"]
    frame = spark.createDataFrame([(str(k), d, u) for k, d, u in rows], "session_id string, device_id string, user_id string")
    frame = frame.withColumns({name: F.lit(NOON) for name in columns.names[3:]})
    return frame.select(*[F.col(f.name).cast(f.dataType) for f in columns])


def metrics(spark, *pairs):
    frame = spark.createDataFrame(list(pairs), "record_id string, user_id string")
    return frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["health_metrics"]])


def counts(report):
    return tuple(report.first())[1:]


def test_filter_holds_all_keys_and_few_others(spark):
    held, blocks = spark.range(0, 40_000, 2).select(F.col("id").cast("string").alias("k")), 16
    both = keys.filter_blocks(held.limit(0), blocks)
    for part in held.randomSplit([0.5, 0.5], 1):
        both = both.unionByName(keys.filter_blocks(part, blocks))
    found = {int(r.k) for r in keys.passing_keys(spark.range(40_000).select(F.col("id").cast("string").alias("k")), both, blocks).collect()}
    assert set(range(0, 40_000, 2)) <= found and len(found) < 20_400
