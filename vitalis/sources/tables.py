"""Declared schemas of the platform's tables and the parquet reader.

A warehouse folder holds one parquet dataset per table, named
``<table>.parquet``.  Reads use the declared schema, so no footer inference
runs and column pruning and filter pushdown reach the scan.  Declared text
lengths and NOT NULL flags are kept in the field metadata: parquet does not
enforce them, so the constraint checks in ``vitalis.operators.constraints``
and the column catalog read them from here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalis.sources.warehouse import TableFiles, Warehouse, is_warehouse


def _text(name: str, length: int, nullable: bool = True) -> T.StructField:
    return T.StructField(name, T.StringType(), nullable, {"max_length": length})


def _col(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


_INT, _LONG, _DATE, _TS, _BOOL = T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        _text("user_id", 10, False),
        _col("age", _INT, False),
        _text("gender", 1, False),
        _text("occupation", 100),
        _text("income_bracket", 20),
        _col("registration_date", _DATE, False),
        _text("subscription_type", 50, False),
        _col("location_id", _INT),
    ]),
    "coaches": T.StructType([
        _col("coach_id", _LONG, False),
        _text("first_name", 50, False),
        _text("last_name", 50, False),
        _col("experience_years", _INT),
    ]),
    "devices": T.StructType([
        _text("device_id", 10, False),
        _text("user_id", 10, False),
        _text("device_type", 100, False),
        _col("purchase_date", _DATE, False),
        _col("last_sync_date", _DATE, False),
        _text("firmware_version", 10, False),
        _col("battery_life_days", _dec(3, 1), False),
        _col("sync_frequency_daily", _INT, False),
        _col("active_hours_daily", _dec(3, 1), False),
        _col("total_steps_recorded", _LONG, False),
        _col("total_workouts_recorded", _INT, False),
        _col("sleep_tracking_enabled", _BOOL, False),
        _col("heart_rate_monitoring_enabled", _BOOL, False),
        _col("gps_enabled", _BOOL, False),
        _col("notification_enabled", _BOOL, False),
        _text("device_status", 50, False),
    ]),
    "health_metrics": T.StructType([
        _text("record_id", 10, False),
        _text("user_id", 10, False),
        _col("date", _DATE, False),
        _col("month_date", _DATE, False),
        _col("avg_heart_rate", _INT),
        _col("avg_daily_steps", _INT),
        _col("avg_sleep_hours", _dec(3, 1)),
        _col("avg_daily_calories", _INT),
        _col("avg_exercise_minutes", _INT),
        _col("avg_stress_level", _dec(3, 1)),
        _col("workout_frequency", _INT),
        _col("achievement_rate", _dec(5, 2)),
    ]),
    "device_sessions": T.StructType([
        _col("session_id", _LONG, False),
        _text("device_id", 10, False),
        _text("user_id", 10, False),
        _col("session_start", _TS, False),
        _col("session_end", _TS, False),
        _col("uploaded_at", _TS, False),
    ]),
    "device_sync_log": T.StructType([
        _text("device_id", 10),
        _col("sync_date", _TS),
        _text("sync_status", 20),
    ]),
    "purchases": T.StructType([
        _col("sale_id", _LONG, False),
        _text("user_id", 10, False),
        _col("sale_date", _DATE, False),
        _text("product_name", 100, False),
        _col("quantity", _INT, False),
        _col("amount", _dec(10, 2)),
    ]),
    "workout_update_requests": T.StructType([
        _col("request_id", _LONG, False),
        _text("user_id", 10, False),
        _col("workout_increment", _INT),
        _text("new_device_status", 50),
        _col("requested_at", _TS, False),
    ]),
    "summary_requests": T.StructType([
        _col("request_id", _LONG, False),
        _text("user_id", 10, False),
        _col("min_steps", _INT),
        _col("start_date", _DATE),
        _col("end_date", _DATE),
        _col("requested_at", _TS, False),
    ]),
    "geo_location": T.StructType([
        _col("location_id", _INT, False),
        _text("country", 50, False),
        _text("city", 50),
    ]),
}

TABLES: tuple[str, ...] = (
    "customers",
    "coaches",
    "devices",
    "health_metrics",
    "device_sessions",
    "device_sync_log",
    "purchases",
    "workout_update_requests",
    "summary_requests",
    "geo_location",
)


def declared_schema(name: str) -> T.StructType:
    """The declared schema of a platform table."""
    return SCHEMAS[name]


def table_path(root: str, name: str) -> str:
    """Location of a table inside a warehouse folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (every column comes back nullable).

    In a folder with a commit log (see ``vitalis.sources.warehouse``), that is the table's newest version.
    """
    if is_warehouse(spark, root) and name in (warehouse := Warehouse(spark, root)).tables():
        return warehouse.read(name).select(*SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, name: str) -> TableFiles:
    """The data files of a table, for a warehouse to start from without a copy."""
    if is_warehouse(spark, root) and name in (warehouse := Warehouse(spark, root)).tables():
        return warehouse.table(name)
    return Warehouse(spark, root).adopt(table_path(root, name), SCHEMAS[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
