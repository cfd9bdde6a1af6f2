"""The revenue ranking expressed as layered Spark SQL views (views over views).

Registers replaceable temporary views, so running twice never fails and the source tables are
only read; Catalyst inlines the views into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators.rows import drop_copies
from tablelab.sources import read_table

PRICED_LINES_VIEW = """
SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity, p.product_name,
       CAST(p.price * d.quantity AS DECIMAL(38,2)) AS line_revenue
FROM order_details_once d JOIN products p ON d.product_id = p.product_id"""

PRODUCT_TOTALS_VIEW = """
SELECT product_id, product_name, CAST(SUM(line_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM priced_lines GROUP BY product_id, product_name"""

PRODUCTS_ABOVE_MEAN_QUERY = """
SELECT product_id, product_name, revenue, total_quantity
FROM product_totals
WHERE revenue * (SELECT COUNT(revenue) FROM product_totals) > (SELECT SUM(revenue) FROM product_totals)"""


def register_sales_views(spark: SparkSession, data_dir: str) -> None:
    """Temporary views over the sales tables: distinct order lines, priced lines, product totals."""
    for name in ("products", "order_headers", "employees"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    drop_copies(read_table(spark, data_dir, "order_details"), "order_detail_id").createOrReplaceTempView(
        "order_details_once")
    spark.sql(PRICED_LINES_VIEW).createOrReplaceTempView("priced_lines")
    spark.sql(PRODUCT_TOTALS_VIEW).createOrReplaceTempView("product_totals")


def products_above_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products strictly above the mean product revenue, through the SQL views."""
    register_sales_views(spark, data_dir)
    return spark.sql(PRODUCTS_ABOVE_MEAN_QUERY)
