"""Reading and writing the platform's tables."""

from vitalis.sources.tables import SCHEMAS, TABLES, declared_schema, read_table, read_tables, table_path

__all__ = ["SCHEMAS", "TABLES", "declared_schema", "read_table", "read_tables", "table_path"]
