from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from vitalis import jobs
from vitalis.plans import maintenance
from vitalis.sources.tables import TABLES, read_table


def test_archive_rerun_adds_nothing(spark, sf001, tmp_path):
    m, c = read_table(spark, sf001, "health_metrics"), read_table(spark, sf001, "customers")
    path = str(tmp_path / "archive")
    first = maintenance.archive_metrics(m, c, path, quarantine_path=str(tmp_path / "q")).collect()
    again = maintenance.archive_metrics(m, c, path).collect()
    assert sorted(first) == sorted(again)
    ids = sorted(r.archive_id for r in first)
    assert ids == list(range(1, len(ids) + 1))
    assert all(r.month_date.isoformat() <= "2023-12-20" for r in first)
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert quarantined.filter(F.col("rule") == "fk_user").count() > 0
    later = maintenance.archive_metrics(m, c, path, as_of="2026-03-01 00:00:00").collect()
    new_ids = sorted(r.archive_id for r in later)
    assert new_ids == list(range(1, len(new_ids) + 1)) and len(new_ids) > len(ids)
    assert {r.record_id: r.archive_id for r in first}.items() <= {r.record_id: r.archive_id for r in later}.items()


def test_archive_layout_prunes_months(spark, sf001, tmp_path):
    path = str(tmp_path / "archive")
    maintenance.archive_metrics(read_table(spark, sf001, "health_metrics"), read_table(spark, sf001, "customers"),
                                path)
    one = spark.read.parquet(path).filter(F.col("month_date") == "2023-08-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month_date" in plan


def test_rename_and_backup_refuse_existing(spark, sf001, tmp_path):
    ns = maintenance.create_namespace(spark, "maint_test", str(tmp_path / "catalog"))
    backup = maintenance.copy_table(read_table(spark, sf001, "customers"), ns, "customers_backup")
    assert backup.count() == read_table(spark, sf001, "customers").count()
    with pytest.raises(maintenance.TableExists):
        maintenance.copy_table(read_table(spark, sf001, "customers"), ns, "customers_backup")
    maintenance.write_table(read_table(spark, sf001, "coaches"), str(tmp_path / "a"))
    maintenance.register_table(spark, ns, "first", str(tmp_path / "a"))
    maintenance.register_table(spark, ns, "taken", str(tmp_path / "a"))
    with pytest.raises(maintenance.TableExists):
        maintenance.rename_table(spark, ns, "first", "taken")
    renamed = maintenance.rename_table(spark, ns, "first", "second")
    assert renamed.count() == read_table(spark, sf001, "coaches").count()
    assert not spark.catalog.tableExists(f"{ns}.first")


def test_snapshot_never_overwrites(spark, sf001, tmp_path):
    root = str(tmp_path / "snap")
    rows = {r.table_name: r.rows for r in maintenance.snapshot_tables(spark, sf001, root, "2025-12-20 02:00:00").collect()}
    assert set(rows) == set(TABLES)
    for t in TABLES:
        assert rows[t] == read_table(spark, sf001, t).count()
        assert spark.read.parquet(f"{root}/20251220T020000/{t}").count() == rows[t]
    with pytest.raises(maintenance.TableExists):
        maintenance.snapshot_tables(spark, sf001, root, "2025-12-20 02:00:00")


def test_write_refuses_to_overwrite_its_input(spark, sf001, tmp_path):
    path = str(tmp_path / "devices")
    written = maintenance.write_table(read_table(spark, sf001, "devices"), path)
    with pytest.raises(ValueError):
        maintenance.write_table(written.drop("notification_enabled"), path, mode="overwrite")


def test_drop_column_and_catalog(spark, sf001):
    dropped = jobs.devices_drop_notification(spark, sf001)
    assert "notification_enabled" not in dropped.columns and len(dropped.columns) == 15
    cat = jobs.column_catalog(spark, sf001).collect()
    dev = [r for r in cat if r.table_name == "devices"]
    assert [r.ordinal_position for r in dev] == list(range(1, 17))
    assert {r.column_name: (r.data_type, r.max_length, r.is_nullable) for r in dev}["device_id"] == ("string", 10, "NO")
    sess = {r.column_name: r.data_type for r in cat if r.table_name == "device_sessions"}
    assert sess["session_start"] == "timestamp_ntz"
    assert maintenance.table_columns(spark, sf001, "no_such_table").count() == 0
    assert [r.column_name for r in jobs.table_columns(spark, sf001).collect()][:3] == ["record_id", "user_id", "date"]


def test_sync_upsert_idempotent(spark, sf001):
    d, log = read_table(spark, sf001, "devices"), read_table(spark, sf001, "device_sync_log")
    once = maintenance.device_last_sync_upsert(d, log)
    twice = maintenance.device_last_sync_upsert(once, log)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == d.count()


def test_inventory_column(spark, sf001):
    inv = jobs.inventory_add_restock_threshold(spark, sf001)
    assert inv.filter(F.col("restock_threshold") != 10).count() == 0
    assert inv.count() == read_table(spark, sf001, "purchases").select("product_name").distinct().count()


def test_insert_by_position_sets_aside_bad_rows(spark):
    import datetime as dt
    from vitalis.sources.tables import SCHEMAS
    # Made-up customer rows: one fits, one has a null NOT NULL column, one an over-long plan name.
    rows = spark.createDataFrame(
        [("U1", 30, "F", None, None, dt.date(2025, 1, 1), "Basic", 1),
         ("U2", None, "M", None, None, dt.date(2025, 1, 1), "Basic", 1),
         ("U3", 40, "M", None, None, dt.date(2025, 1, 1), "x" * 60, None)],
        "a string, b int, c string, d string, e string, f date, g string, h int")
    kept, rejected = maintenance.insert_by_position(rows, SCHEMAS["customers"])
    assert kept.columns == [f.name for f in SCHEMAS["customers"].fields]
    assert [r.user_id for r in kept.collect()] == ["U1"]
    assert {(r.user_id, r.rule) for r in rejected.collect()} == {("U2", "not_null:age"),
                                                                 ("U3", "length:subscription_type")}
    with pytest.raises(ValueError):
        maintenance.insert_by_position(rows.drop("h"), SCHEMAS["customers"])


def test_truncate_keeps_schema(spark, sf001, tmp_path):
    src = read_table(spark, sf001, "coaches")
    empty = maintenance.truncate_table(src, str(tmp_path / "coaches_v2"))
    assert empty.count() == 0 and empty.schema.simpleString() == src.schema.simpleString()


def test_archive_restart_after_stop(spark, sf001, tmp_path):
    m, c = read_table(spark, sf001, "health_metrics"), read_table(spark, sf001, "customers")
    path = str(tmp_path / "archive")
    # A run that stopped after staging and marking its rows ready, before publishing them.
    staged = maintenance.stage_archive_run(m, c, path)
    assert staged and spark.read.schema(maintenance.ARCHIVE_SCHEMA).parquet(path).count() == 0
    rows = maintenance.archive_metrics(m, c, path).collect()
    ids = sorted(r.archive_id for r in rows)
    assert ids == list(range(1, len(ids) + 1))
    assert len({r.record_id for r in rows}) == len(rows)
    assert sorted(maintenance.archive_metrics(m, c, path).collect()) == sorted(rows)


def test_two_archive_runs_at_once(spark, sf001, tmp_path):
    m, c = read_table(spark, sf001, "health_metrics"), read_table(spark, sf001, "customers")
    path = str(tmp_path / "archive")
    # They share most records; each also has some that the other lacks.
    halves = [m.filter(F.crc32("record_id") % 5 != k) for k in (0, 1)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda records: maintenance.archive_metrics(records, c, path), halves))
    rows = spark.read.schema(maintenance.ARCHIVE_SCHEMA).parquet(path).collect()
    whole = maintenance.archive_metrics(m, c, str(tmp_path / "other")).collect()
    assert sorted(r.archive_id for r in rows) == list(range(1, len(rows) + 1))
    assert sorted(r.record_id for r in rows) == sorted(r.record_id for r in whole)


def test_never_replaces_foreign_data(spark, sf001, tmp_path):
    foreign = tmp_path / "someone_elses"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("made up for the test")
    with pytest.raises(ValueError):
        maintenance.write_table(read_table(spark, sf001, "coaches"), str(foreign), mode="overwrite")
    assert (foreign / "notes.txt").read_text() == "made up for the test"
    ours = str(tmp_path / "ours")
    maintenance.write_table(read_table(spark, sf001, "coaches"), ours)
    assert maintenance.write_table(read_table(spark, sf001, "coaches"), ours, mode="overwrite").count() > 0


def test_empty_archive_can_be_renamed(spark, sf001, tmp_path):
    path, none = str(tmp_path / "archive"), read_table(spark, sf001, "health_metrics").limit(0)
    maintenance.archive_metrics(none, read_table(spark, sf001, "customers"), path)
    ns = maintenance.create_namespace(spark, "empty_archive_test", str(tmp_path / "catalog"))
    maintenance.register_table(spark, ns, "archive", path, maintenance.ARCHIVE_SCHEMA, "month_date")
    history = maintenance.rename_table(spark, ns, "archive", "history")
    assert history.count() == 0 and set(history.columns) == set(maintenance.ARCHIVE_COLUMNS)


def test_a_failed_move_is_finished_by_the_next_run(spark, odd, tmp_path, monkeypatch):
    m, c = read_table(spark, odd, "health_metrics"), read_table(spark, odd, "customers")
    path, real = str(tmp_path / "archive"), maintenance._fs

    class Stuck:
        def __init__(self, fs):
            self._fs = fs

        def __getattr__(self, name):
            return (lambda *a: False) if name == "rename" else getattr(self._fs, name)

    with monkeypatch.context() as broken:
        broken.setattr(maintenance, "_fs", lambda s, p: (Stuck(real(s, p)[0]), real(s, p)[1]))
        with pytest.raises(OSError):
            maintenance.archive_metrics(m, c, path)
    whole = maintenance.archive_metrics(m, c, str(tmp_path / "other"))
    assert sorted(map(tuple, maintenance.archive_metrics(m, c, path).collect())) == sorted(map(tuple, whole.collect()))
