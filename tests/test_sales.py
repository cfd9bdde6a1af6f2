import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablelab.operators.baskets import affinity
from tablelab.plans import sales, sales_sql
from tablelab.sources import read_table
from tests.oracle import assert_matches

CASES = [
    (sales.line_revenue, sales_sql.LINE_REVENUE_SQL),
    (sales.product_revenue, sales_sql.PRODUCT_REVENUE_SQL),
    (sales.products_above_average, sales_sql.PRODUCTS_ABOVE_AVERAGE_SQL),
    (sales.order_revenue, sales_sql.ORDER_REVENUE_SQL),
    (sales.orders_above_average, sales_sql.ORDERS_ABOVE_AVERAGE_SQL),
    (sales.employee_revenue, sales_sql.EMPLOYEE_REVENUE_SQL),
    (sales.revenue_scorecard, sales_sql.REVENUE_SCORECARD_SQL),
    (sales.revenue_report, sales_sql.REVENUE_REPORT_SQL),
    (sales.order_lines_load, sales_sql.ORDER_LINES_LOAD_SQL),
    (sales.order_lines_quarantine, sales_sql.ORDER_LINES_QUARANTINE_SQL),
    (sales.product_affinity, sales_sql.PRODUCT_AFFINITY_SQL),
    (sales.monthly_revenue_rollup, sales_sql.MONTHLY_REVENUE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


ODD_CASES = [*CASES[:3], *CASES[-2:]]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, data_root, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert_matches(job(spark, odd), sql, odd)


def test_affinity_example(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 3), (2, 2), (2, 1), (3, 1), (4, 3), (None, 3), (4, None)]
    pairs = {(r.item_a, r.item_b): r for r in affinity(spark.createDataFrame(lines, "o long, p long"), "o", "p").collect()}
    row = pairs[1, 2]
    assert set(pairs) == {(1, 2), (1, 3), (2, 3)}
    assert (row.together, row.support, row.confidence_ba) == (2, 0.5, 1.0)
    assert (round(row.confidence_ab, 6), round(row.lift, 6)) == (0.666667, 1.333333)


def test_every_pair_of_a_basket_counts(spark, tiny):
    """The pairs add up to k(k-1)/2 over baskets of k products, and quantities or repeats change nothing."""
    details, products, headers = (read_table(spark, tiny, t) for t in ("order_details", "products", "order_headers"))
    lines = sales.passed(sales.classify_lines(details, products, headers))
    sizes = [len({r.product_id for r in rows}) for rows in _by_order(lines.collect()).values()]
    pairs = sales.product_affinity(spark, tiny).collect()
    assert sum(r.orders_together for r in pairs) == sum(k * (k - 1) // 2 for k in sizes)
    twice = affinity(lines.withColumn("quantity", F.lit(7)).union(lines), "order_id", "product_id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, pairs))
    assert affinity(lines.limit(0), "order_id", "product_id").count() == 0


def _by_order(rows):
    orders = {}
    for row in rows:
        orders.setdefault(row.order_id, []).append(row)
    return orders


def test_rollup_levels(spark):
    """An order in two categories counts once where they are merged; a null category is no subtotal."""
    products = spark.createDataFrame([(1, "tea", 2), (2, None, 3), (3, "tea", None)], "product_id long, category string, price int")
    headers = spark.createDataFrame([(1, datetime(2020, 1, 31, 12), " Peru "), (2, datetime(2020, 1, 2), "PERU"), (3, datetime(2020, 2, 2), None)],
                                    "order_id long, order_date timestamp, ship_country string")
    lines = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 4), (2, 1, None), (3, 3, 1), (9, 1, 1), (3, 9, 1)],
                                  "order_id long, product_id long, quantity int")
    got = {(r.level, r.month and r.month.month, r.category, r.country): (r.orders, r.revenue and int(r.revenue), r.total_quantity)
           for r in sales.revenue_rollup(lines, products, headers).collect()}
    assert got == {
        (3, 1, "tea", "peru"): (2, 2, 5), (3, 1, None, "peru"): (1, 3, 1), (3, 2, "tea", None): (1, None, 1),
        (2, 1, "tea", None): (2, 2, 5), (2, 1, None, None): (1, 3, 1), (2, 2, "tea", None): (1, None, 1),
        (1, 1, None, None): (2, 5, 6), (1, 2, None, None): (1, None, 1), (0, None, None, None): (3, 5, 7)}


def test_rollup_of_repeated_rows(spark):
    """Made-up rows: a product twice in an order is summed, and a header that comes twice doubles its order."""
    products = spark.createDataFrame([(1, "tea", 2), (2, "tea", 3), (3, None, 5)], "product_id long, category string, price int")
    header = (1, datetime(2020, 1, 31, 12), "Peru")
    headers = spark.createDataFrame([header, header, (2, datetime(2020, 1, 2), None)], "order_id long, order_date timestamp, ship_country string")
    lines = spark.createDataFrame([(1, 1, 1), (1, 1, 4), (1, 1, None), (1, 2, 1), (2, 3, None), (2, 3, None), (None, 1, 1), (2, None, 1)],
                                  "order_id long, product_id long, quantity int")
    got = {(r.level, r.category, r.country): (r.orders, r.revenue and int(r.revenue), r.total_quantity)
           for r in sales.revenue_rollup(lines, products, headers).collect() if r.level in (0, 3)}
    assert got == {(3, "tea", "peru"): (2, 26, 12), (3, None, None): (1, None, None), (0, None, None): (2, 26, 12)}
    assert not sales.revenue_rollup(lines.limit(0), products, headers).filter("level > 0").collect()


def test_rollup_deals_out_order_sums_once(spark, tiny):
    """Revenue per order and category is summed where the order's header is, not dealt out by both before."""
    plan = sales.monthly_revenue_rollup(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and not re.search(r"hashpartitioning\(order_id#\w+, category", plan)


def test_every_level_has_all_revenue(spark, tiny):
    total = sum(r.revenue for r in sales.order_revenue(spark, tiny).collect() if r.revenue is not None)
    rows = sales.monthly_revenue_rollup(spark, tiny).collect()
    for level in range(4):
        assert sum(r.revenue for r in rows if r.level == level and r.revenue is not None) == total
