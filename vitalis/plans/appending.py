"""New rows for loaded tables, held to the same keys and rules as the first load.

Only the new rows are checked.  Whether a table has a key already, or a parent has the key that a row points to, is
looked up through key filters (see ``sources.keys``), so a day's rows cost about the same however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.operators.constraints import Rule
from vitalis.plans.engagement import CLEAN_CUSTOMERS_SQL, customer_rules, device_rules, standard_profile, with_copies
from vitalis.plans.loading import LOAD_SCHEMA, Load, by_position, one_per_key
from vitalis.sources.keys import SUFFIX, extended_filter, held_keys
from vitalis.sources.tables import SCHEMAS
from vitalis.sources.warehouse import TableFiles, Warehouse

KEYS = {"customers": "user_id", "devices": "device_id", "health_metrics": "record_id"}
PARENTS = {"customers": {}, "devices": {"user_id": "customers"}, "health_metrics": {"user_id": "customers"},
           "device_sessions": {"user_id": "customers", "device_id": "devices"}}


def _own_checks(name: str, rows: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """The rows that count and the rules that need no other table."""
    if name == "devices":
        return with_copies(rows), device_rules()
    if name == "device_sessions":
        return rows, []
    key = KEYS[name]
    return one_per_key(rows, key), [Rule(f"{key}_null", F.col(key).isNull()), *(customer_rules() if name == "customers" else [])]


def _marked(warehouse: Warehouse, rows: DataFrame, key: str, table: str, mark: str, base: int) -> DataFrame:
    """The rows with a column ``mark``, true where ``table`` has their key and null elsewhere."""
    asked = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    return rows.join(held_keys(warehouse, table, asked, base).withColumn(mark, F.lit(True)), key, "left")


def append_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Add rows to ``customers``, ``devices``, ``device_sessions`` or ``health_metrics`` after :func:`loading.load_tables`.

    Columns are matched by position and must fit.  Set aside, with the rules they break, are rows that the first load
    would set aside and rows whose key is loaded already (``<key>_loaded``); so the same rows sent again change nothing.
    Parents go first: a row that arrives before its parent is set aside and has to be sent again.  Table, set-aside rows
    and key filter change in one commit.  One row is returned: rows read, repeats, set aside and loaded.
    """
    rows, report = by_position(rows, SCHEMAS[name]), []

    def work(base: int) -> dict[str, TableFiles]:
        checked, rules = _own_checks(name, rows)
        if key := KEYS.get(name):
            checked = _marked(warehouse, checked, key, name, "_loaded", base)
            rules.append(Rule(f"{key}_loaded", F.col("_loaded")))
        for parent_key, parent in PARENTS[name].items():
            checked = _marked(warehouse, checked, parent_key, parent, f"_has_{parent}", base)
            rules.append(Rule(f"{parent_key}_not_loaded", F.col(f"_has_{parent}").isNull()))
        load = Load(warehouse)
        load.add(name, rows, checked, rules, standard_profile() if name == "customers" else None)
        report[:] = load.report
        changes = {table: _longer(warehouse, table, new, base) for table, new in load.tables.items()}
        if key:
            changes[f"{name}{SUFFIX}"] = extended_filter(warehouse, name, key, load.tables[name], changes[name], base)
        return changes

    warehouse.change(work)
    return warehouse.spark.createDataFrame(report, LOAD_SCHEMA)


def _longer(warehouse: Warehouse, name: str, new: TableFiles, base: int) -> TableFiles:
    old = warehouse.table(name, base)
    return TableFiles(old.schema, old.files + new.files)


# Counts of the records from 2025 on, added after all others.
METRICS_APPEND_SQL = f"""
WITH late AS (SELECT * FROM health_metrics WHERE date IS NULL OR date >= DATE '2025-01-01'),
once AS (SELECT DISTINCT * FROM late),
c AS ({CLEAN_CUSTOMERS_SQL}),
n AS (SELECT (SELECT count(*) FROM late) AS rows_read, (SELECT count(*) FROM once) AS different,
             (SELECT count(*) FROM once WHERE user_id IN (SELECT user_id FROM c)) AS loaded)
SELECT 'health_metrics' AS table_name, rows_read, rows_read - different AS repeats, different - loaded AS set_aside, loaded FROM n
"""
