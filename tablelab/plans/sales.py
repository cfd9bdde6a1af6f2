"""Sales database jobs: line pricing, revenue per product, order and employee, above-mean
rankings, a headline scorecard and a combined report, products bought together, a monthly roll-up,
plus the validated order-line load.

Revenue is quantity times the product's list price in exact decimals (no discount or tax).
Order lines delivered more than once count once; lines of unknown products drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions import full_name
from tablelab.operators.baskets import affinity
from tablelab.operators.rows import (
    above_mean,
    consecutive_position,
    drop_copies,
    first_failing_check,
    materialize,
    with_membership,
)
from tablelab.plans._io import write_and_read
from tablelab.session import run_dir
from tablelab.sources import read_table
from tablelab.sources.loads import append_new, passed, quarantined

REVENUE = "decimal(38,2)"

# ---------------------------------------------------------------------------------------------
# building blocks over DataFrames
# ---------------------------------------------------------------------------------------------


def price_lines(details: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line of a known product with its list price and line revenue."""
    lines = drop_copies(details, "order_detail_id")
    prices = products.select("product_id", "price")
    priced = lines.join(prices, "product_id", "inner")
    return priced.select(
        "order_detail_id", "order_id", "product_id", "quantity", "price",
        (F.col("price") * F.col("quantity")).cast(REVENUE).alias("line_revenue"),
    )


def product_totals(units: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and name of known products, given ``total_quantity`` per product_id.

    A product has one price, so its units are summed before the join, which then sees one row
    per product however many lines it has.
    """
    joined = units.join(products.select("product_id", "product_name", "price"), "product_id", "inner")
    revenue = (F.col("price") * F.col("total_quantity")).cast(REVENUE)
    return joined.select("product_id", "product_name", revenue.alias("revenue"), "total_quantity")


def revenue_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product id, named after the product (names repeat, ids do not)."""
    sums = lines.groupBy("product_id").agg(
        F.sum("line_revenue").cast(REVENUE).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    named = sums.join(products.select("product_id", "product_name"), "product_id", "inner")
    return named.select("product_id", "product_name", "revenue", "total_quantity")


def revenue_by_order(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Revenue and units per order with a header; lines are summed before the join."""
    sums = lines.groupBy("order_id").agg(
        F.sum("line_revenue").cast(REVENUE).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    joined = sums.join(headers.select("order_id", "employee_id"), "order_id", "inner")
    return joined.select("order_id", "employee_id", "revenue", "total_quantity")


def revenue_by_employee(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Order totals summed per known employee, with first name, a space and last name."""
    sums = orders.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
    )
    names = employees.select("employee_id", full_name("first_name", "last_name").alias("name"))
    joined = sums.join(names, "employee_id", "inner")
    return joined.select("employee_id", "name", "revenue", "total_quantity")


def ranked(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``position`` 1.. by revenue descending, then ``id_col`` ascending."""
    out = consecutive_position(df, [F.col("revenue").desc_nulls_last(), F.col(id_col).asc()],
                               name="position", base=1)
    return out.withColumn("position", F.col("position").cast("int"))


def scorecard_row(df: DataFrame, entity: str, id_col: str, name_col: str | None) -> DataFrame:
    """One headline row: rows listed, mean revenue, and the top earner (lowest id on ties)."""
    name = F.col(name_col) if name_col else F.lit(None).cast("string")
    top = F.struct(F.col(id_col).alias("id"), name.alias("name"),
                   F.col("total_quantity").alias("qty"), F.col("revenue").alias("rev"))
    rank_key = F.struct(F.col("revenue").isNotNull(), F.col("revenue"), -F.col(id_col))
    agg = df.agg(
        F.count(F.lit(1)).alias("listed"),
        F.avg("revenue").cast("double").alias("mean_of_listed"),
        F.max_by(top, rank_key).alias("top"),
    )
    return agg.select(
        F.lit(entity).alias("entity"), "listed", "mean_of_listed",
        F.col("top.id").cast("bigint").alias("top_id"), F.col("top.name").alias("top_name"),
        F.col("top.qty").cast("bigint").alias("top_quantity"),
        F.col("top.rev").cast(REVENUE).alias("top_revenue"),
    )


def scorecard(products_listed: DataFrame, orders_listed: DataFrame, employees: DataFrame) -> DataFrame:
    return (
        scorecard_row(products_listed, "product", "product_id", "product_name")
        .unionByName(scorecard_row(orders_listed, "order", "order_id", None))
        .unionByName(scorecard_row(employees, "employee", "employee_id", "name"))
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------------------------


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order line of a known product, priced at list price."""
    details, products = _tables(spark, data_dir, "order_details", "products")
    return price_lines(details, products)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units sold per product."""
    details, products = _tables(spark, data_dir, "order_details", "products")
    lines = drop_copies(details.select("order_detail_id", "product_id", "quantity"), "order_detail_id")
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return product_totals(units, products)


def products_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with revenue strictly above the mean product revenue, ranked."""
    return ranked(above_mean(product_revenue(spark, data_dir), "revenue"), "product_id")


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per order, with the order's employee."""
    details, products, headers = _tables(spark, data_dir, "order_details", "products", "order_headers")
    return revenue_by_order(price_lines(details, products), headers)


def orders_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with revenue strictly above the mean order revenue, ranked; employee not shown."""
    listed = above_mean(order_revenue(spark, data_dir), "revenue").drop("employee_id")
    return ranked(listed, "order_id")


def employee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per employee over their orders."""
    (employees,) = _tables(spark, data_dir, "employees")
    return revenue_by_employee(order_revenue(spark, data_dir), employees)


def revenue_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows listed, mean revenue and top earner for products, orders and employees.

    The order lines are de-duplicated and priced once (written once) and all three entities
    are derived from them.
    """
    details, products, headers, employees = _tables(
        spark, data_dir, "order_details", "products", "order_headers", "employees")
    lines = materialize(price_lines(details, products), "priced_lines")
    by_order = materialize(revenue_by_order(lines, headers), "order_revenue")
    listed_products = above_mean(revenue_by_product(lines, products), "revenue")
    listed_orders = above_mean(by_order, "revenue", written=True).drop("employee_id")
    return scorecard(listed_products, listed_orders, revenue_by_employee(by_order, employees))


def revenue_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales revenue report.

    Reads the four tables once, lands the product, order and employee revenue tables and the
    scorecard under ``out_dir`` (a new run folder by default), and returns the ranked rows of
    all three entities.
    """
    out = out_dir or run_dir(spark, "revenue_report")
    details, products, headers, employees = _tables(
        spark, data_dir, "order_details", "products", "order_headers", "employees")
    lines = price_lines(details, products)
    by_product = write_and_read(revenue_by_product(lines, products), f"{out}/product_revenue")
    by_order = write_and_read(revenue_by_order(lines, headers), f"{out}/order_revenue")
    by_employee = write_and_read(revenue_by_employee(by_order, employees), f"{out}/employee_revenue")
    top_products = ranked(above_mean(by_product, "revenue", written=True), "product_id")
    top_orders = ranked(above_mean(by_order, "revenue", written=True).drop("employee_id"), "order_id")
    staff = ranked(by_employee, "employee_id")
    write_and_read(scorecard(top_products, top_orders, by_employee), f"{out}/revenue_scorecard")
    cols = ["entity", "entity_id", "name", "revenue", "total_quantity", "position"]
    return (
        top_products.select(F.lit("product").alias("entity"), F.col("product_id").alias("entity_id"),
                            F.col("product_name").alias("name"), "revenue", "total_quantity", "position")
        .unionByName(top_orders.select(F.lit("order").alias("entity"), F.col("order_id").alias("entity_id"),
                                       F.lit(None).cast("string").alias("name"), "revenue",
                                       "total_quantity", "position"))
        .unionByName(staff.select(F.lit("employee").alias("entity"), F.col("employee_id").alias("entity_id"),
                                  "name", "revenue", "total_quantity", "position"))
        .select(*cols)
    )


# ---------------------------------------------------------------------------------------------
# validated order-line load
# ---------------------------------------------------------------------------------------------

LINE_COLUMNS = ["order_detail_id", "order_id", "product_id", "quantity", "recorded_at"]


def classify_lines(details: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct order lines with ``reason``: the first failing check, or null for a clean line.

    Checks in order: quantity present, quantity positive, known product, known order.
    """
    lines = drop_copies(details.select(*LINE_COLUMNS), "order_detail_id")
    lines = with_membership(lines, "product_id", products, "product_id", "__known_product")
    lines = with_membership(lines, "order_id", headers, "order_id", "__known_order")
    reason = first_failing_check([
        ("null_quantity", F.col("quantity").isNotNull()),
        ("non_positive_quantity", F.col("quantity") > 0),
        ("unknown_product", F.col("__known_product")),
        ("unknown_order", F.col("__known_order")),
    ])
    return lines.select(*LINE_COLUMNS, reason.alias("reason"))


def load_order_lines(details: DataFrame, products: DataFrame, headers: DataFrame, table_path: str) -> DataFrame:
    """Add order lines not yet in the table at ``table_path``, and return all lines in it.

    ``reason`` keeps lines that failed a check apart.  Loading the same files again, or rerunning
    after a stop, adds nothing twice.
    """
    return append_new(classify_lines(details, products, headers), ["order_detail_id"], table_path, span="recorded_at")


def _load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir, "order_details", "products", "order_headers")
    return load_order_lines(*tables, run_dir(spark, "order_lines"))


def order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines into a fresh table and return the clean ones."""
    return passed(_load(spark, data_dir))


def order_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines into a fresh table and return the quarantined lines with reasons."""
    return quarantined(_load(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# baskets and roll-up
# ---------------------------------------------------------------------------------------------


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in one order: how often, and how much more often than chance."""
    tables = _tables(spark, data_dir, "order_details", "products", "order_headers")
    names = {"item_a": "product_a", "item_b": "product_b", "together": "orders_together"}
    return affinity(passed(classify_lines(*tables)), "order_id", "product_id").withColumnsRenamed(names)


def revenue_rollup(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders by month, category and country, with subtotals.

    ``level`` is the number of columns grouped by, from 3 down to 0.  An order has one month and one
    country, so only categories can repeat it: one of its rows stands for it in each category, and one
    where categories are merged.  The finest level thus counts orders by counting such rows, and all
    others are sums of its few rows.

    A product has one price, so units are summed per order and product first.  An order of any number
    of lines is then a row per product, and these meet its header without being summed and dealt out again.
    """
    units = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    priced = units.join(products.select("product_id", "category", "price"), "product_id")
    order = Window.partitionBy("order_id").orderBy("category")
    sold = priced.select("order_id", "category", "price", "units", (F.rank().over(order) == F.row_number().over(order)).alias("first"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("order_date") / 86400).cast("int"))  # in UTC, whatever the session's zone
    orders = headers.select("order_id", F.trunc(day, "month").alias("month"), F.lower(F.trim("ship_country")).alias("country"))
    finest = sold.join(orders, "order_id").withColumn("one", F.row_number().over(order) == 1).groupBy("month", "category", "country").agg(
        F.count_if("first").alias("rows"), F.count_if("one").alias("orders"),
        F.sum(F.col("price") * F.col("units")).cast(REVENUE).alias("revenue"), F.sum("units").alias("units"))
    level = F.lit(3) - F.bit_count(F.grouping_id())
    return finest.rollup("month", "category", "country").agg(
        level.cast("int").alias("level"), F.when(level >= 2, F.sum("rows")).otherwise(F.sum("orders")).alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").cast("bigint").alias("total_quantity"),
    ).select("level", "month", "category", "country", "orders", "revenue", "total_quantity")


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders by month, product category and destination country."""
    details, products, headers = _tables(spark, data_dir, "order_details", "products", "order_headers")
    return revenue_rollup(drop_copies(details, "order_detail_id"), products, headers)
