"""Parallel extraction of database tables over JDBC into Parquet files.

Each table is read with a declared schema (``customSchema``) and split into ``partitions``
key ranges on its integer key, so the reads run in parallel and no single connection streams
the whole table.  The database is only read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablelab.sources.tables import SCHEMAS

# The integer column each sales table is split on.
SALES_KEYS = {
    "products": "product_id",
    "employees": "employee_id",
    "order_headers": "order_id",
    "order_details": "order_detail_id",
}


def custom_schema(schema: T.StructType) -> str:
    """The schema as a JDBC ``customSchema`` string ("name TYPE, ...")."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest key, read by a one-row query on the database."""
    row = (spark.read.format("jdbc").options(url=url, **properties)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                    properties: Mapping[str, str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``key``.

    Spark turns the bounds into one range predicate per partition (the first and last also
    take keys outside the bounds, and rows with a null key), so every row is read exactly once
    whatever the number of ranges.
    """
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    reader = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
              .option("partitionColumn", key).option("lowerBound", lo).option("upperBound", hi + 1)
              .option("numPartitions", max(1, partitions)).option("fetchsize", 10000))
    if schema is not None:
        reader = reader.option("customSchema", custom_schema(schema))
    return reader.load()


def extract_sales_database(spark: SparkSession, url: str, out_dir: str, partitions: int = 8,
                           properties: Mapping[str, str] | None = None,
                           tables: Sequence[str] = tuple(SALES_KEYS)) -> dict[str, DataFrame]:
    """Land the sales tables as Parquet folders under ``out_dir`` and return them read back."""
    landed = {}
    for name in tables:
        df = read_jdbc_table(spark, url, name, SALES_KEYS[name], partitions, properties, SCHEMAS[name])
        folder = f"{out_dir.rstrip('/')}/{name}"
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(folder)
        landed[name] = spark.read.schema(SCHEMAS[name]).parquet(folder)
    return landed
