"""Table maintenance: validated writes, the metrics archive, renames, backups,
snapshots, column changes, the column catalog and clustered layouts.

Parquet tables cannot be updated in place, so every change writes a new
location and never overwrites a path that the same plan reads from
(:func:`write_table` checks this).  Catalog operations (create, rename,
backup) go through Spark's session catalog; file-level steps (snapshot
folders) through the Hadoop FileSystem of the target path.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.expressions import add_years, label, last_date_before, to_datetime
from vitalis.operators.constraints import Rule, passing, rule_violations
from vitalis.operators.ordering import global_row_number
from vitalis.plans.common import METRIC_COLUMNS, distinct_records
from vitalis.sources.files import create_once, names_in, path_exists, read_text
from vitalis.sources.files import file_system as _fs
from vitalis.sources.tables import SCHEMAS, TABLES, table_path
from vitalis.sources.warehouse import Warehouse


class TableExists(Exception):
    """Raised when a job would replace a table or folder it must not touch."""


def _norm(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


# Every table this library writes carries this marker file (ignored by readers),
# and only such tables are ever replaced.
TABLE_MARKER = "_VITALIS_TABLE"


def mark_table(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, f"{path}/{TABLE_MARKER}")
    if not fs.exists(p):
        fs.create(p, False).close()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent or holds a table this library wrote."""
    if path_exists(spark, path) and not path_exists(spark, f"{path}/{TABLE_MARKER}"):
        raise ValueError(f"{path} exists and was not written by this library; refusing to replace it")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None,
                sort_within=None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table.

    Replacing (``mode="overwrite"``) is allowed only for a table this library
    wrote, and never for a location that ``df`` itself reads from.
    """
    spark = df.sparkSession
    target = _norm(path)
    if mode == "overwrite":
        check_replaceable(spark, path)
        if any(_norm(f).startswith(target + "/") for f in df.inputFiles()):
            raise ValueError(f"{path} is read by the plan that would overwrite it; write a new location")
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    mark_table(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def write_validated(kept: DataFrame, quarantined: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write a validated result and its quarantine; a rerun replaces both."""
    write_table(quarantined, quarantine_path, mode="overwrite")
    return write_table(kept, path, mode="overwrite")


# Inserts by position and truncation ---------------------------------------------------------------------

def declared_lengths(schema: T.StructType) -> dict[str, int]:
    """Text-length limits declared in a schema's field metadata."""
    return {f.name: int(f.metadata["max_length"]) for f in schema.fields if "max_length" in f.metadata}


def insert_by_position(rows: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Shape a query result for a table: columns are matched by position,
    renamed and cast to the declared types.  Returns (rows that fit, rows set
    aside) where a row is set aside for a null in a NOT NULL column or text
    longer than its declared length; the set-aside rows carry the rule."""
    if len(rows.columns) != len(schema.fields):
        raise ValueError(f"{len(rows.columns)} columns given for {len(schema.fields)} declared")
    shaped = rows.select(*[F.col(src).cast(f.dataType).alias(f.name)
                           for src, f in zip(rows.columns, schema.fields)])
    rules = [Rule(f"not_null:{f.name}", F.col(f.name).isNull()) for f in schema.fields if not f.nullable]
    rules += [Rule(f"length:{c}", F.length(F.rtrim(F.col(c))) > n, F.col(c))
              for c, n in declared_lengths(schema).items()]
    labelled = shaped.withColumn("_row", F.struct(*[F.col(f.name) for f in schema.fields]))
    rejected = rule_violations(labelled, ["_row"], rules).select("_row.*", "rule", "value")
    return passing(shaped, rules), rejected


def truncate_table(df: DataFrame, out_path: str) -> DataFrame:
    """A new, empty version of a table with the same schema."""
    return write_table(df.limit(0), out_path)


def empty_in_place(spark: SparkSession, path: str) -> tuple[int, int]:
    """Remove every row of a table that this library wrote; the table keeps its
    columns and can be appended to.  Returns the row counts before and after."""
    table = spark.read.parquet(path)
    before = table.count()
    write_table(_empty(spark, table.schema), path, mode="overwrite")
    return before, spark.read.schema(table.schema).parquet(path).count()


# Archive ----------------------------------------------------------------------------------------------

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType(), False),
    T.StructField("record_id", T.StringType(), False, {"max_length": 10}),
    T.StructField("user_id", T.StringType(), False, {"max_length": 10}),
    T.StructField("month_date", T.DateType(), False),
    T.StructField("avg_heart_rate", T.IntegerType(), True),
    T.StructField("avg_daily_steps", T.IntegerType(), True),
    T.StructField("avg_sleep_hours", T.DecimalType(3, 1), True),
])
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)


def archive_rules(known_user: str = "_known_user") -> list[Rule]:
    """Archive CHECK and FOREIGN KEY rules (a null metric passes)."""
    return [
        Rule("avg_heart_rate", F.col("avg_heart_rate") < 0, F.col("avg_heart_rate")),
        Rule("avg_daily_steps", F.col("avg_daily_steps") < 0, F.col("avg_daily_steps")),
        Rule("avg_sleep_hours", F.col("avg_sleep_hours") < 0, F.col("avg_sleep_hours")),
        Rule("fk_user", ~F.col(known_user), F.col("user_id")),
    ]


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _move(fs, source, target) -> None:
    """Move a file; one that another run has moved already is where it belongs."""
    try:
        moved = fs.rename(source, target)
    except Exception:
        if fs.exists(source):
            raise
        return
    if not moved and fs.exists(source):
        raise OSError(f"couldn't move {source.getName()} to {target.toString()}; the next run tries again")


def _publish_run(spark: SparkSession, archive_path: str, number: str) -> None:
    """Move the staged files of a numbered run into the archive's month folders and mark the run done.

    Files that an interrupted attempt or another run has moved are no longer in the staging
    folder, so this can be repeated."""
    fs, staged = _fs(spark, f"{archive_path}/_runs/{read_text(spark, f'{archive_path}/_runs/{number}')}")
    jvm = spark.sparkContext._jvm
    for month in fs.listStatus(staged):
        name = month.getPath().getName()
        if not month.isDirectory() or not name.startswith("month_date="):
            continue
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{archive_path}/{name}"))
        for f in fs.listStatus(month.getPath()):
            fname = f.getPath().getName()
            if not fname.startswith(("_", ".")):
                _move(fs, f.getPath(), jvm.org.apache.hadoop.fs.Path(f"{archive_path}/{name}/{fname}"))
    create_once(spark, f"{archive_path}/_runs/{number}.done", "")


def _finish_runs(spark: SparkSession, archive_path: str) -> int:
    """Publish every numbered run that was not finished; returns how many runs have a number."""
    names = names_in(spark, f"{archive_path}/_runs")
    numbers = [name for name in names if name.isdigit()]
    for number in sorted(set(numbers) - {name.removesuffix(".done") for name in names if name.endswith(".done")}):
        _publish_run(spark, archive_path, number)
    return len(numbers)


def stage_archive_run(metrics: DataFrame, customers: DataFrame, archive_path: str, as_of=None, years: int = 2,
                      quarantine_path: str | None = None) -> str | None:
    """Give ids to the records to archive, stage them in a hidden folder of the archive and take the
    next run number; returns that number (None if nothing is new).  :func:`archive_metrics` publishes it.

    Only one run can take a number.  If another one was faster, its records and ids are in the
    archive first, and this run looks again at what is left to archive.
    """
    spark = metrics.sparkSession
    fs, folder = _fs(spark, archive_path)
    fs.mkdirs(folder)
    create_once(spark, f"{archive_path}/{TABLE_MARKER}", "")
    while True:
        runs = _finish_runs(spark, archive_path)
        existing = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
        accepted = _to_archive(metrics, customers, existing, as_of, years, quarantine_path)
        top = existing.agg(F.max("archive_id")).first()[0] or 0
        numbered = global_row_number(accepted, [F.col("record_id")], name="archive_id", start=top + 1)
        if numbered.isEmpty():
            return None
        staged = uuid.uuid4().hex
        laid_out = numbered.select(*ARCHIVE_COLUMNS).repartitionByRange("month_date", "user_id")
        write_table(laid_out, f"{archive_path}/_runs/{staged}", partition_by=["month_date"], sort_within=["month_date", "user_id"])
        number = f"{runs + 1:012d}"
        if create_once(spark, f"{archive_path}/_runs/{number}", staged):
            return number


def _to_archive(metrics: DataFrame, customers: DataFrame, existing: DataFrame, as_of, years: int, quarantine_path: str | None) -> DataFrame:
    """Records old enough for the archive that are not in it and keep its rules."""
    cutoff = last_date_before(add_years(to_datetime(as_of), -years))
    records = (distinct_records(metrics, ARCHIVE_COLUMNS[1:])
               .filter(F.col("month_date") <= F.lit(cutoff.isoformat()).cast("date"))
               .join(existing.select("record_id"), "record_id", "left_anti"))
    known = customers.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    flagged = records.join(known, "user_id", "left").withColumn(
        "_known_user", F.coalesce(F.col("_known_user"), F.lit(False)))
    rules = archive_rules()
    if quarantine_path:
        write_table(rule_violations(flagged, ["record_id", "user_id"], rules), quarantine_path, mode="overwrite")
    return passing(flagged, rules).select(*ARCHIVE_COLUMNS[1:])


def archive_metrics(metrics: DataFrame, customers: DataFrame, archive_path: str, as_of=None, years: int = 2,
                    quarantine_path: str | None = None) -> DataFrame:
    """Copy records whose month (as midnight) is before as_of - ``years`` into
    the archive at ``archive_path`` and return the archive after the run.

    Records already archived are skipped, so a rerun adds nothing.  New rows
    get consecutive ``archive_id`` values in record_id order after the
    archive's largest id.  Records with a negative metric or an unknown user
    are set aside (written to ``quarantine_path`` with their rule when given).
    The archive is partitioned by month_date with rows sorted by user_id.
    Live records are never deleted.

    A run is staged in a hidden folder of the archive, takes the next run number,
    then is published by moving its files into place.  A run that stopped after it
    took its number is published by the next run before anything else, so a
    restart leaves neither gaps nor repeated ids; a run that stopped earlier
    published nothing.  Several runs may work at once: each archives what the
    others have left and goes on from their ids.
    """
    spark = metrics.sparkSession
    number = stage_archive_run(metrics, customers, archive_path, as_of, years, quarantine_path)
    if number:
        _publish_run(spark, archive_path, number)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(*ARCHIVE_COLUMNS)


ARCHIVE_METRICS_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, month_date, avg_heart_rate, avg_daily_steps, avg_sleep_hours
           FROM health_metrics WHERE month_date <= DATE '2023-12-20'),
ok AS (SELECT * FROM r WHERE coalesce(avg_heart_rate >= 0, true) AND coalesce(avg_daily_steps >= 0, true)
         AND coalesce(avg_sleep_hours >= 0, true) AND user_id IN (SELECT user_id FROM customers))
SELECT row_number() OVER (ORDER BY record_id)::BIGINT AS archive_id, record_id, user_id, month_date, avg_heart_rate,
       avg_daily_steps, avg_sleep_hours FROM ok
"""


# Catalog tables ------------------------------------------------------------------------------------------

def create_namespace(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def register_table(spark: SparkSession, namespace: str, name: str, path: str, schema: T.StructType | None = None,
                   partition_by: str | None = None) -> None:
    """Register parquet files at ``path`` as an external catalog table.  Give the
    declared ``schema`` where the table may be empty; else it is read from the files."""
    schema = schema or spark.read.parquet(path).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({columns}) USING parquet {partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"`{namespace}`.`{name}`")


def rename_table(spark: SparkSession, namespace: str, old: str, new: str) -> DataFrame:
    """Rename a catalog table; fails without change if ``new`` exists."""
    if spark.catalog.tableExists(f"`{namespace}`.`{new}`"):
        raise TableExists(f"{namespace}.{new} already exists")
    spark.sql(f"ALTER TABLE `{namespace}`.`{old}` RENAME TO `{namespace}`.`{new}`")
    return spark.table(f"`{namespace}`.`{new}`")


def copy_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """``SELECT * INTO``: a new managed table with every row; fails without
    change if the table exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(f"`{namespace}`.`{name}`"):
        raise TableExists(f"{namespace}.{name} already exists")
    df.write.format("parquet").mode("errorifexists").saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`")


# Snapshots -------------------------------------------------------------------------------------------------

def snapshot_stamp(as_of) -> str:
    return to_datetime(as_of).strftime("%Y%m%dT%H%M%S")


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("stamp", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def snapshot_tables(spark: SparkSession, source_root: str, target_root: str, as_of=None,
                    tables=TABLES) -> DataFrame:
    """Full copy of every table to ``target_root/<stamp>/<table>``.

    An existing stamp folder is never touched.  The copies are written under a
    hidden staging folder and renamed into place at the end, so a failed run
    leaves no partial snapshot under the stamp.
    """
    stamp = snapshot_stamp(as_of)
    final = f"{target_root.rstrip('/')}/{stamp}"
    if path_exists(spark, final):
        raise TableExists(f"snapshot {final} already exists")
    staging = f"{target_root.rstrip('/')}/_staging-{stamp}-{uuid.uuid4().hex}"
    counts = []
    for name in tables:
        src = spark.read.parquet(table_path(source_root, name))
        src.write.mode("errorifexists").parquet(f"{staging}/{name}")
        counts.append((name, stamp, spark.read.parquet(f"{staging}/{name}").count()))
    fs, staged = _fs(spark, staging)
    _, target = _fs(spark, final)
    if fs.exists(target) or not fs.rename(staged, target):
        raise TableExists(f"snapshot {final} appeared during the run; the copy stays at {staging}")
    return spark.createDataFrame(counts, SNAPSHOT_SCHEMA)


class NoSnapshot(Exception):
    """Raised when there is no complete snapshot to restore."""


def restore_snapshot(spark: SparkSession, snapshot_root: str, target: str, restore_to=None, tables=TABLES) -> DataFrame:
    """Bring back every table from the newest snapshot taken at or before ``restore_to``.

    The tables are copied into the warehouse folder ``target`` and become visible together, in one commit, in place of what
    its tables held.  A restore that fails or stops leaves the target as it was.  Read the result with
    :func:`vitalis.sources.tables.read_table` or :class:`Warehouse`.  One row per table: ``table_name``, ``stamp``, ``rows``.
    """
    root, latest = snapshot_root.rstrip("/"), snapshot_stamp(restore_to)
    stamps = [name for name in names_in(spark, root) if re.fullmatch(r"\d{8}T\d{6}", name) and name <= latest]
    if not stamps:
        raise NoSnapshot(f"{root} has no snapshot of {latest} or before")
    stamp = max(stamps)
    held = set(names_in(spark, f"{root}/{stamp}"))
    if missing := [name for name in tables if name not in held]:
        raise NoSnapshot(f"snapshot {stamp} lacks {', '.join(missing)}")
    warehouse, copies, counts = Warehouse(spark, target), {}, []
    for name in tables:
        source = spark.read.parquet(f"{root}/{stamp}/{name}")
        copies[name] = warehouse.write(name, source)
        rows = warehouse.load(copies[name]).count()
        if rows != (expected := source.count()):
            raise OSError(f"{name}: {rows} of {expected} rows were copied; {target} stays as it was")
        counts.append((name, stamp, rows))
    warehouse.commit(copies)
    return spark.createDataFrame(counts, SNAPSHOT_SCHEMA)


# Column changes and layouts ---------------------------------------------------------------------------------

def drop_column(df: DataFrame, column: str, out_path: str) -> DataFrame:
    """Rewrite a table without ``column`` to a new location."""
    return write_table(df.drop(column), out_path)


def add_column(df: DataFrame, column: str, dtype: str, default, out_path: str) -> DataFrame:
    """Rewrite a table with a new column whose existing rows get ``default``."""
    return write_table(df.withColumn(column, F.lit(default).cast(dtype)), out_path)


def product_inventory(purchases: DataFrame) -> DataFrame:
    """The product inventory as sales record it: one row per product with units
    sold, revenue and last sale date."""
    return purchases.groupBy("product_name").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.max("sale_date").alias("last_sale_date"))


def cluster_layout(df: DataFrame, out_path: str, partition_by: str, sort_by: list[str]) -> DataFrame:
    """Rewrite ``df`` partitioned by ``partition_by`` with rows sorted by
    ``sort_by`` inside each partition.  Range partitioning on (partition,
    sort keys) gives every file a narrow, non-overlapping key range, so the
    parquet min/max statistics let readers skip files by user as well."""
    ranged = df.repartitionByRange(partition_by, *sort_by)
    return write_table(ranged, out_path, partition_by=[partition_by], sort_within=[partition_by, *sort_by])


def metrics_cluster_layout(metrics: DataFrame, out_path: str) -> DataFrame:
    written = cluster_layout(distinct_records(metrics, METRIC_COLUMNS), out_path, "month_date", ["user_id", "date"])
    return written.select(*METRIC_COLUMNS)


# Column catalog ----------------------------------------------------------------------------------------------

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_schema", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("ordinal_position", T.IntegerType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("max_length", T.IntegerType(), True),
    T.StructField("is_nullable", T.StringType(), False),
])


def column_catalog(spark: SparkSession, root: str, tables=TABLES) -> DataFrame:
    """Every column of every table: stored type from the files, declared
    length and nullability from the table's declared schema.  Tables in a
    folder are listed under the session's current namespace."""
    rows, namespace = [], spark.catalog.currentDatabase()
    for name in sorted(tables):
        stored = spark.read.parquet(table_path(root, name)).schema
        declared = {f.name: f for f in SCHEMAS.get(name, T.StructType())}
        for pos, field in enumerate(stored.fields, start=1):
            d = declared.get(field.name)
            is_text = isinstance(field.dataType, T.StringType)
            length = d.metadata.get("max_length") if (d is not None and is_text) else None
            nullable = "YES" if d is None or d.nullable else "NO"
            rows.append((namespace, name.lower(), field.name.lower(), pos, field.dataType.simpleString(),
                         length, nullable))
    return spark.createDataFrame(rows, CATALOG_SCHEMA).orderBy("table_schema", "table_name", "ordinal_position")


def table_columns(spark: SparkSession, root: str, table: str = "health_metrics") -> DataFrame:
    """Column names of one table in stored order; no rows for an unknown table."""
    known = [t for t in TABLES if t == table.lower()]
    return column_catalog(spark, root, tables=known).select("column_name", "ordinal_position")


# Sync-date merge ---------------------------------------------------------------------------------------------

def latest_successful_sync(sync_log: DataFrame) -> DataFrame:
    """Per device: the date of its latest successful sync."""
    ok = (F.col("device_id").isNotNull() & F.col("sync_date").isNotNull() & (label("sync_status") == "success"))
    return sync_log.filter(ok).groupBy("device_id").agg(F.max(F.to_date("sync_date")).alias("_synced"))


def merge_last_sync(devices: DataFrame, synced: DataFrame) -> DataFrame:
    """Move each device's last_sync_date forward to its latest successful sync;
    devices without one keep theirs, and unknown devices are not inserted."""
    columns = devices.columns
    merged = devices.join(synced, "device_id", "left").withColumn(
        "last_sync_date", F.greatest(F.col("last_sync_date"), F.col("_synced")))
    return merged.select(*columns)


def device_last_sync_upsert(devices: DataFrame, sync_log: DataFrame) -> DataFrame:
    return merge_last_sync(devices, latest_successful_sync(sync_log))


DEVICE_LAST_SYNC_UPSERT_SQL = """
WITH s AS (SELECT device_id, max(CAST(sync_date AS DATE)) AS synced FROM device_sync_log
           WHERE device_id IS NOT NULL AND sync_date IS NOT NULL AND lower(rtrim(sync_status)) = 'success'
           GROUP BY device_id)
SELECT d.device_id, d.user_id, d.device_type, d.purchase_date,
       CASE WHEN s.synced > d.last_sync_date THEN s.synced ELSE d.last_sync_date END AS last_sync_date,
       d.firmware_version, d.battery_life_days, d.sync_frequency_daily, d.active_hours_daily, d.total_steps_recorded,
       d.total_workouts_recorded, d.sleep_tracking_enabled, d.heart_rate_monitoring_enabled, d.gps_enabled,
       d.notification_enabled, d.device_status
FROM devices d LEFT JOIN s USING (device_id)
"""


CUSTOMERS_BACKUP_SQL = "SELECT * FROM customers"

DEVICES_DROP_NOTIFICATION_SQL = "SELECT * EXCLUDE (notification_enabled) FROM devices"

METRICS_CLUSTER_LAYOUT_SQL = "SELECT DISTINCT * FROM health_metrics"
