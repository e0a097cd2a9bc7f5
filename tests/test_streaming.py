"""Streaming jobs against their batch forms, with a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from vitalis.plans import maintenance
from vitalis.sources.tables import read_table
from vitalis.streaming import sync as sy


def _land(df, order, folder, files):
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _split_landing(spark, df, order, tmp_path, files=6):
    """Lay a table out as landing files, then move half of them to a later folder."""
    staged = str(tmp_path / "all")
    names = _land(df, order, staged, files)
    first, later = str(tmp_path / "landing"), names[len(names) // 2:]
    os.makedirs(first)
    for n in names[: len(names) // 2]:
        os.link(os.path.join(staged, n), os.path.join(first, n))
    return staged, first, later


def _add(staged, landing, names):
    for n in names:
        os.link(os.path.join(staged, n), os.path.join(landing, n))


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sync_status_stream_restart(spark, request, tmp_path, which):
    log = read_table(spark, request.getfixturevalue(which), "device_sync_log")
    ordered = log.withColumn("_pos", F.monotonically_increasing_id())
    staged, landing, later = _split_landing(spark, ordered, [F.col("_pos")], tmp_path)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = lambda: sy.sync_log_stream(spark, landing, 1)
    sy.start_sync_status_stream(stream(), out, ck).awaitTermination()
    _add(staged, landing, later)
    sy.start_sync_status_stream(stream(), out, ck).awaitTermination()
    _same(sy.read_sync_status(spark, out), sy.sync_status(log))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_last_sync_stream_equals_upsert(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    log = read_table(spark, root, "device_sync_log")
    devices = read_table(spark, root, "devices")
    staged, landing, later = _split_landing(spark, log.withColumn("_pos", F.monotonically_increasing_id()),
                                            [F.col("_pos")], tmp_path)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sy.start_device_last_sync_stream(sy.sync_log_stream(spark, landing, 1), devices, out, ck).awaitTermination()
    _add(staged, landing, later)
    sy.start_device_last_sync_stream(sy.sync_log_stream(spark, landing, 1), devices, out, ck).awaitTermination()
    want = maintenance.device_last_sync_upsert(devices, log).select("device_id", "last_sync_date")
    _same(sy.read_devices(spark, out).select("device_id", "last_sync_date"), want)


def test_sync_health_matches_sql(spark, sf001, odd):
    from tests.oracle import assert_same
    from vitalis import jobs
    for root in (sf001, odd):
        assert_same(jobs.device_sync_health(spark, root), root, sy.DEVICE_SYNC_HEALTH_SQL)


def _stream_in_batches(spark, tmp_path, batches, start):
    """Land each batch of sessions as a file of its own and run the stream after each."""
    landing = str(tmp_path / "landing")
    for rows in batches:
        rows.coalesce(1).write.mode("append").parquet(landing)
        start(landing).awaitTermination()
