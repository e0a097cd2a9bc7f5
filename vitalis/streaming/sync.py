"""Streaming jobs over the device sync log: per-device sync health and the
last-sync merge into devices.

State tables are bucketed by a hash of device_id.  A micro-batch merges its rows into
the buckets it touched and publishes them as a new version of the table, so a run may
stop at any point without losing a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalis.functions.expressions import label
from vitalis.session import ensure_checkpoint_dir
from vitalis.sources.tables import SCHEMAS
from vitalis.streaming.common import bucket_of, touched_values
from vitalis.streaming.versions import VersionedTable

BUCKET = "_bucket"
STATUS_COLUMNS = ("device_id", "attempts", "successes", "failures", "last_attempt_at", "last_success_at")
STATUS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("successes", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("last_attempt_at", T.TimestampNTZType()),
    T.StructField("last_success_at", T.TimestampNTZType()),
    T.StructField("_bucket", T.IntegerType()),
])


_DEVICES_STORED = T.StructType([*SCHEMAS["devices"].fields, T.StructField(BUCKET, T.IntegerType())])


def sync_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["device_sync_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _upsert_buckets(table: VersionedTable, batch: DataFrame, key: str, buckets: int, merge, batch_id: int) -> None:
    """Merge ``batch`` into a bucketed table with ``merge(old, batch)``."""
    rows = batch.withColumn(BUCKET, bucket_of(key, buckets))
    touched = touched_values(rows, BUCKET)
    if touched:
        table.replace(merge(table.read(touched, before=batch_id), rows), touched, batch_id)


def sync_status(log: DataFrame) -> DataFrame:
    """Per device over distinct log rows: attempts, successes, failures and
    the latest attempt and success times (batch form of the stream)."""
    return _status_agg(log.filter(F.col("device_id").isNotNull()).distinct())


def _status_agg(rows: DataFrame) -> DataFrame:
    status = label("sync_status")
    success = status == "success"
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(success, 1)).alias("successes"),
        F.count(F.when(status.isin("failed", "timeout"), 1)).alias("failures"),
        F.max("sync_date").alias("last_attempt_at"),
        F.max(F.when(success, F.col("sync_date"))).alias("last_success_at"))


# Keeps large streaming state on local disk rather than in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_sync_status_stream(log: DataFrame, out_dir: str, checkpoint_dir: str, buckets: int = 16,
                             available_now: bool = True, state_partitions: int | None = None,
                             rocksdb_state: bool = True) -> StreamingQuery:
    """Keep ``out_dir/sync_status`` upserted by device_id with the running
    counts.  Repeated log rows are dropped by the stream's de-duplication
    state, and the per-device counts live in the aggregation state, so a
    restart continues from the checkpoint without double counting.

    ``state_partitions`` sets how many partitions the state is split into
    when the query first starts (later restarts keep the checkpoint's count);
    by default the session's shuffle partition count applies.  The
    de-duplication state grows with the distinct log rows, so it is kept in
    the RocksDB state store unless ``rocksdb_state`` is false; a checkpoint
    must be restarted with the store it was created with."""
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    table = VersionedTable(spark, f"{out_dir}/sync_status", STATUS_SCHEMA, BUCKET)
    counts = _status_agg(log.filter(F.col("device_id").isNotNull())
                         .dropDuplicates(["device_id", "sync_date", "sync_status"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new.select("device_id"), "device_id", "left_anti").unionByName(new)

        _upsert_buckets(table, batch.select(*STATUS_COLUMNS), "device_id", buckets, merge, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    return _start_with(spark, writer, settings)


def _start_with(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    """Start a query with ``settings``.  The query copies the session's
    settings when it starts, so the session's own values are restored right
    after."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_sync_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{out_dir}/sync_status", STATUS_SCHEMA, BUCKET).read().select(*STATUS_COLUMNS)


def start_device_last_sync_stream(log: DataFrame, devices: DataFrame, out_dir: str, checkpoint_dir: str,
                                  buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/devices`` equal to the devices with each last_sync_date
    moved forward to the latest successful sync read so far.

    The merge takes the later of two dates, which does not depend on order or
    batch boundaries and is unchanged by a replayed batch, so no stream state
    is needed.  The devices table is copied into the bucketed layout once.
    """
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    columns = devices.columns
    table = VersionedTable(spark, f"{out_dir}/devices", _DEVICES_STORED, BUCKET)
    if not table.exists():
        table.replace(devices.withColumn(BUCKET, bucket_of("device_id", buckets)), [], -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        ok = (F.col("device_id").isNotNull() & F.col("sync_date").isNotNull() & (label("sync_status") == "success"))
        latest = batch.filter(ok).groupBy("device_id").agg(F.max(F.to_date("sync_date")).alias("_synced"))

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            joined = old.join(new.select("device_id", "_synced"), "device_id", "left")
            return joined.withColumn("last_sync_date", F.greatest("last_sync_date", "_synced")).select(
                *columns, BUCKET)

        _upsert_buckets(table, latest, "device_id", buckets, merge, batch_id)

    writer = log.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_devices(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{out_dir}/devices", _DEVICES_STORED, BUCKET).read().drop(BUCKET)


DEVICE_SYNC_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT device_id, sync_date, sync_status FROM device_sync_log WHERE device_id IS NOT NULL)
SELECT device_id, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE lower(rtrim(sync_status)) = 'success')::BIGINT AS successes,
       count(*) FILTER (WHERE lower(rtrim(sync_status)) IN ('failed', 'timeout'))::BIGINT AS failures,
       max(sync_date) AS last_attempt_at,
       max(sync_date) FILTER (WHERE lower(rtrim(sync_status)) = 'success') AS last_success_at
FROM d GROUP BY device_id
"""
