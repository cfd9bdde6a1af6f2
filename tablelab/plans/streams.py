"""Streaming jobs over a folder of tables: each runs its stream over the table's files until
they are all processed, then returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans.passengers import save_survival_model
from tablelab.session import run_dir
from tablelab.sources import read_table
from tablelab.sources.tables import table_path
from tablelab.sources.loads import passed
from tablelab.streaming.loaders import stream_order_lines, stream_product_revenue, stream_quotes, stream_survival_scores


def order_lines_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order-line deliveries into a fresh clean table and return it."""
    products, headers = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "order_headers")
    return passed(stream_order_lines(spark, table_path(data_dir, "order_details"), products, headers, run_dir(spark, "order_lines_stream")))


def product_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into continuously maintained product revenue and return it."""
    return stream_product_revenue(spark, table_path(data_dir, "order_details"),
                                  read_table(spark, data_dir, "products"), run_dir(spark, "revenue_stream"))


def daily_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote deliveries into the current quote table and return it."""
    return stream_quotes(spark, table_path(data_dir, "daily_quotes"), run_dir(spark, "quote_stream"))


def survival_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the survival tree, then score all passengers as a stream by the saved model."""
    model = f"{run_dir(spark, 'survival_model')}/pipeline"
    save_survival_model(spark, data_dir, model)
    return stream_survival_scores(spark, table_path(data_dir, "passengers"), model, run_dir(spark, "survival_scores"))
