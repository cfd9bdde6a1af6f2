"""Table sources: declared schemas, readers for Parquet, CSV and JDBC, and repeatable table loads."""

from tablelab.sources.tables import SCHEMAS, read_table, read_csv_table

__all__ = ["SCHEMAS", "read_table", "read_csv_table"]
