"""First load of customers, devices, sessions and health records into their declared tables.

Parents load first.  A row that breaks a rule is set aside with the names of the rules,
and so is every row that points to it: a child is checked against what was loaded, not
against what was there to load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.operators.constraints import Rule
from vitalis.plans.engagement import CLEAN_CUSTOMERS_SQL, CLEAN_DEVICES_SQL, customer_rules, device_rules, standard_profile, with_copies
from vitalis.sources.tables import SCHEMAS
from vitalis.sources.warehouse import TableFiles, Warehouse

SET_ASIDE = "_set_aside"  # a table's rows that weren't loaded are in the table of this ending
LOAD_SCHEMA = "table_name string, rows_read long, repeats long, set_aside long, loaded long"


class DoesNotFit(Exception):
    """Raised when a source has other columns than its table."""


def by_position(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows with a table's columns, matched by position.

    Raises :class:`DoesNotFit` unless there are as many and each type can hold the source's values.
    """
    if len(rows.columns) != len(schema):
        raise DoesNotFit(f"{len(rows.columns)} columns for a table of {len(schema)}")
    try:
        return rows.toDF(*schema.names).to(T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
    except Exception as problem:
        raise DoesNotFit(str(problem)) from problem


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row of each key, the smallest; rows without a key all stay.  Copies are combined before they are shuffled."""
    own = F.struct(*rows.columns)
    spare = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return rows.groupBy(F.col(key).alias("_key"), spare.alias("_spare")).agg(F.min(own).alias("_row")).select("_row.*")


def _broken(rules: list[Rule]) -> Column:
    """Names of the rules that a row breaks; null if there are none."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(rule.broken, F.lit(False)), F.lit(rule.name)) for rule in rules]))
    return F.when(F.size(names) > 0, names)


class Load:
    """Writes checked rows once, those to load and those set aside in folders of their own."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.tables, self.report = warehouse, {}, []

    def add(self, name: str, source: DataFrame, rows: DataFrame, rules: list[Rule], clean: dict[str, Column] | None = None) -> None:
        """Load the ``rows`` left of a ``source``; ``clean`` changes columns of those that break no rule."""
        schema, folder = SCHEMAS[name], self.warehouse.new_folder(name)
        loads = F.col("rules").isNull()
        checked = rows.withColumn("rules", _broken(rules)).withColumns(
            {column: F.when(loads, value).otherwise(F.col(column)) for column, value in (clean or {}).items()})
        checked.select(*schema.names, "rules", loads.alias("loads")).write.partitionBy("loads").parquet(folder)
        aside = self.warehouse.adopt(f"{folder}/loads=false", T.StructType([*schema.fields, T.StructField("rules", T.ArrayType(T.StringType()))]))
        loaded = self.warehouse.adopt(f"{folder}/loads=true", schema)
        self.tables |= {name: loaded, f"{name}{SET_ASIDE}": aside}
        read, kept, left = source.count(), self.rows(loaded).count(), self.rows(aside).count()
        self.report.append((name, read, read - kept - left, left, kept))

    def rows(self, table: TableFiles) -> DataFrame:
        return self.warehouse.load(table)

    def keys(self, name: str, key: str) -> DataFrame:
        """The loaded keys of a parent, to be joined to its children."""
        return self.rows(self.tables[name]).select(F.col(key).alias(f"_{key}"))

    def orphans(self, rows: DataFrame, parent: str, key: str) -> tuple[DataFrame, Rule]:
        joined = rows.join(self.keys(parent, key), F.col(key) == F.col(f"_{key}"), "left")
        return joined, Rule(f"{key}_not_loaded", F.col(f"_{key}").isNull())


def load_tables(warehouse: Warehouse, customers: DataFrame, devices: DataFrame, sessions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Load the four tables and publish them in one commit, with the rows set aside and the rules that these break.

    Source columns are matched by position and must fit.  Of rows that share a customer's ``user_id`` or a health record's
    ``record_id`` one counts, the others are repeats.  Customers are stored as the clean stage writes them.  A run again
    replaces the tables with the same rows.  One row per table: rows read, repeats, set aside and loaded.
    """
    customers, devices, sessions, metrics = (by_position(rows, SCHEMAS[name]) for name, rows in (
        ("customers", customers), ("devices", devices), ("device_sessions", sessions), ("health_metrics", metrics)))
    load = Load(warehouse)
    known = [Rule("user_id_null", F.col("user_id").isNull()), *customer_rules()]
    load.add("customers", customers, one_per_key(customers, "user_id"), known, standard_profile())
    owned, owner = load.orphans(with_copies(devices), "customers", "user_id")
    load.add("devices", devices, owned, [*device_rules(), owner])
    used, user = load.orphans(sessions, "customers", "user_id")
    used, device = load.orphans(used, "devices", "device_id")
    load.add("device_sessions", sessions, used, [user, device])
    records, user = load.orphans(one_per_key(metrics, "record_id"), "customers", "user_id")
    load.add("health_metrics", metrics, records, [Rule("record_id_null", F.col("record_id").isNull()), user])
    warehouse.commit(load.tables)
    return warehouse.spark.createDataFrame(load.report, LOAD_SCHEMA)


DATABASE_LOAD_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}),
d AS (SELECT * FROM ({CLEAN_DEVICES_SQL}) WHERE user_id IN (SELECT user_id FROM c)),
s AS (SELECT * FROM device_sessions WHERE device_id IN (SELECT device_id FROM d) AND user_id IN (SELECT user_id FROM c)),
m AS (SELECT DISTINCT * FROM health_metrics),
counts AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS different, (SELECT count(*) FROM c) AS loaded
    UNION ALL SELECT 'devices', (SELECT count(*) FROM devices), (SELECT count(*) FROM devices), (SELECT count(*) FROM d)
    UNION ALL SELECT 'device_sessions', (SELECT count(*) FROM device_sessions), (SELECT count(*) FROM device_sessions),
                     (SELECT count(*) FROM s)
    UNION ALL SELECT 'health_metrics', (SELECT count(*) FROM health_metrics), (SELECT count(*) FROM m),
                     (SELECT count(*) FROM m WHERE user_id IN (SELECT user_id FROM c)))
SELECT table_name, rows_read, rows_read - different AS repeats, different - loaded AS set_aside, loaded FROM counts
"""
