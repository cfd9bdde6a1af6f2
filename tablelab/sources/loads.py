"""Parquet tables that loads and streams add to, and may add to again after a stop.

Spark's own writer does all the work.  A load appends the rows whose keys the table lacks, so running
it again completes what a stopped run left out.  A stream's batch has a partition of its own, which a
replay of the batch replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators.rows import materialize

BATCH = "batch"


def open_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``; without rows if nothing was written there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_new(rows: DataFrame, keys: Sequence[str], path: str, span: str | None = None) -> DataFrame:
    """Append those of ``rows`` whose ``keys`` the table at ``path`` lacks, and return the table.

    ``rows`` has each key once.  ``span`` may name a column in which copies of a row agree, a date say:
    then only stored rows between the least and the greatest new one are looked at, so that a day's load
    doesn't read the whole history.
    """
    table = open_table(rows.sparkSession, path, rows.schema)
    if not table.isEmpty():
        rows = materialize(rows, "delivery")
        stored = table
        if span:
            ends = [rows.agg(end(span)).scalar() for end in (F.min, F.max)]
            stored = table.filter(F.col(span).isNull() | F.col(span).between(*ends))
        rows = rows.join(stored.select(*keys), list(keys), "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return open_table(rows.sparkSession, path, rows.schema)


def passed(checked: DataFrame) -> DataFrame:
    """The clean rows of a table whose ``reason`` names the first check that a row fails."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a stream's batch as a partition of the table at ``path``, in place of an earlier try at it."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.partitionBy(BATCH).option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches that a stream wrote to ``path``, with their number in the column ``batch``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path)
