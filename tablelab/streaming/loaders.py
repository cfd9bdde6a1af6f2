"""Streaming loads.

Each loader reads Parquet deliveries as a file stream with a declared schema until no new files
remain.  ``foreachBatch`` writes every batch into a partition of its own, so a batch replayed after a
failure is there once.  The stream's checkpoint (source offsets and operator state) lies beside the
partitions, so a stopped loader resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators.rows import latest_per_key
from tablelab.plans.passengers import SCORED_COLUMNS, survival_scores
from tablelab.plans.sales import LINE_COLUMNS, REVENUE, classify_lines, product_totals
from tablelab.sources import SCHEMAS
from tablelab.sources.loads import BATCH, batches, write_batch

CHECKED_LINES = T.StructType([*SCHEMAS["order_details"].fields, T.StructField("reason", T.StringType())])
REVENUES = T.StructType().add("product_id", "long").add("product_name", "string").add("revenue", REVENUE).add("total_quantity", "long")


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or one file (then its folder
    is watched for files of that name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(source)


def run_batches(stream: DataFrame, table_path: str, result: Callable[[DataFrame], DataFrame], mode: str = "append") -> None:
    """Run ``stream`` to its end and write ``result`` of each batch to the table at ``table_path``."""
    query = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: write_batch(result(batch), batch_id, table_path)).option(
        "checkpointLocation", f"{table_path}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def stream_order_lines(spark: SparkSession, source: str, products: DataFrame, headers: DataFrame,
                       table_path: str, max_files: int | None = None) -> DataFrame:
    """Load order-line deliveries from ``source`` and return all checked lines (``checked_lines``).

    Lines already seen in earlier batches are dropped by the stream's de-duplication state; the
    others are checked (quantity present and positive, known product, known order).
    """
    lines = file_stream(spark, source, SCHEMAS["order_details"], max_files).dropDuplicates(["order_detail_id"])
    run_batches(lines, table_path, lambda batch: classify_lines(batch, products, headers))
    return checked_lines(spark, table_path, products, headers)


def checked_lines(spark: SparkSession, table_path: str, products: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines that ``stream_order_lines`` loaded, each with the first check it fails (null: clean).

    A line may come before its order or product.  Those whose order or product was unknown are
    checked again, against ``products`` and ``headers`` as they are now.
    """
    lines = batches(spark, table_path, CHECKED_LINES).drop(BATCH)
    orphan = F.coalesce(F.col("reason").isin("unknown_product", "unknown_order"), F.lit(False))
    again = classify_lines(lines.filter(orphan).select(*LINE_COLUMNS), products, headers)
    return lines.filter(~orphan).unionByName(again)


def stream_product_revenue(spark: SparkSession, source: str, products: DataFrame, table_path: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep revenue and units per product current as order lines stream in, and return them.

    Lines are de-duplicated by order_detail_id across batches and their units summed per product
    in a streaming aggregate.  Each batch writes the totals of all products, so readers need the
    last one alone.
    """
    lines = file_stream(spark, source, SCHEMAS["order_details"], max_files).dropDuplicates(["order_detail_id"])
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    run_batches(units, table_path, lambda batch: product_totals(batch, products), "complete")
    return product_revenue_table(spark, table_path)


def product_revenue_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current totals: those of the last batch."""
    totals = batches(spark, table_path, REVENUES)
    return totals.filter(F.col(BATCH) == totals.agg(F.max(BATCH)).scalar()).drop(BATCH)


def stream_survival_scores(spark: SparkSession, source: str, model_path: str, table_path: str,
                           max_files: int | None = None) -> DataFrame:
    """Score passengers by the model saved at ``model_path`` as they arrive, each once, and return all scores."""
    schema = T.StructType([SCHEMAS["passengers"][name] for name in SCORED_COLUMNS])
    arriving = file_stream(spark, source, schema, max_files).dropDuplicates(["passenger_id"])
    scores = survival_scores(PipelineModel.load(model_path), arriving)
    run_batches(scores, table_path, lambda batch: batch)
    return batches(spark, table_path, scores.schema).drop(BATCH)


def stream_quotes(spark: SparkSession, source: str, table_path: str, max_files: int | None = None) -> DataFrame:
    """Load quote deliveries, and return the current quotes (``quote_table``)."""
    deliveries = file_stream(spark, source, SCHEMAS["daily_quotes"], max_files)
    run_batches(deliveries, table_path, lambda batch: latest_per_key(batch, ["symbol", "quote_date"], "loaded_at"))
    return quote_table(spark, table_path)


def quote_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current quotes: for each symbol and day the delivery with the latest loaded_at, in whatever
    batch it came.  Few deliveries are replaced, so there is little to read beyond the result."""
    return latest_per_key(batches(spark, table_path, SCHEMAS["daily_quotes"]).drop(BATCH), ["symbol", "quote_date"], "loaded_at")
