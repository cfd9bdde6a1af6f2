"""DuckDB SQL stating what each sales job returns, over views named after the tables.

Used by the tests to check the Spark jobs value for value.
"""

_LINES = """
lines AS (
  SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity, p.price,
         CAST(p.price * d.quantity AS DECIMAL(38,2)) AS line_revenue
  FROM (SELECT DISTINCT * FROM order_details) d JOIN products p ON d.product_id = p.product_id)"""

_PRODUCTS = _LINES + """,
by_product AS (
  SELECT l.product_id, p.product_name, CAST(SUM(l.line_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
  FROM lines l JOIN products p ON l.product_id = p.product_id
  GROUP BY l.product_id, p.product_name)"""

_ORDERS = _LINES + """,
by_order AS (
  SELECT l.order_id, h.employee_id, CAST(SUM(l.line_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
  FROM lines l JOIN order_headers h ON l.order_id = h.order_id
  GROUP BY l.order_id, h.employee_id)"""

_EMPLOYEES = _ORDERS + """,
by_employee AS (
  SELECT o.employee_id, e.first_name || ' ' || e.last_name AS name,
         CAST(SUM(o.revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(o.total_quantity) AS BIGINT) AS total_quantity
  FROM by_order o JOIN employees e ON o.employee_id = e.employee_id
  GROUP BY o.employee_id, e.first_name, e.last_name)"""

LINE_REVENUE_SQL = "WITH" + _LINES + "\nSELECT * FROM lines"

PRODUCT_REVENUE_SQL = "WITH" + _PRODUCTS + "\nSELECT * FROM by_product"

PRODUCTS_ABOVE_AVERAGE_SQL = "WITH" + _PRODUCTS + """,
listed AS (
  SELECT * FROM by_product
  WHERE revenue * (SELECT COUNT(revenue) FROM by_product) > (SELECT SUM(revenue) FROM by_product))
SELECT product_id, product_name, revenue, total_quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position
FROM listed"""

ORDER_REVENUE_SQL = "WITH" + _ORDERS + "\nSELECT * FROM by_order"

ORDERS_ABOVE_AVERAGE_SQL = "WITH" + _ORDERS + """,
listed AS (
  SELECT * FROM by_order
  WHERE revenue * (SELECT COUNT(revenue) FROM by_order) > (SELECT SUM(revenue) FROM by_order))
SELECT order_id, revenue, total_quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, order_id) AS INTEGER) AS position
FROM listed"""

EMPLOYEE_REVENUE_SQL = "WITH" + _EMPLOYEES + "\nSELECT * FROM by_employee"

_LISTED_ALL = _EMPLOYEES + _PRODUCTS[len(_LINES):] + """,
p_listed AS (
  SELECT * FROM by_product
  WHERE revenue * (SELECT COUNT(revenue) FROM by_product) > (SELECT SUM(revenue) FROM by_product)),
o_listed AS (
  SELECT * FROM by_order
  WHERE revenue * (SELECT COUNT(revenue) FROM by_order) > (SELECT SUM(revenue) FROM by_order))"""

REVENUE_SCORECARD_SQL = "WITH" + _LISTED_ALL + """,
entities AS (
  SELECT 'product' AS entity, product_id AS id, product_name AS name, revenue, total_quantity FROM p_listed
  UNION ALL SELECT 'order', order_id, NULL, revenue, total_quantity FROM o_listed
  UNION ALL SELECT 'employee', employee_id, name, revenue, total_quantity FROM by_employee),
tops AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entity ORDER BY revenue DESC NULLS LAST, id) AS rk FROM entities)
SELECT e.entity, CAST(COUNT(*) AS BIGINT) AS listed, CAST(AVG(e.revenue) AS DOUBLE) AS mean_of_listed,
       CAST(t.id AS BIGINT) AS top_id, t.name AS top_name, CAST(t.total_quantity AS BIGINT) AS top_quantity,
       CAST(t.revenue AS DECIMAL(38,2)) AS top_revenue
FROM entities e JOIN tops t ON e.entity = t.entity AND t.rk = 1
GROUP BY e.entity, t.id, t.name, t.total_quantity, t.revenue"""

REVENUE_REPORT_SQL = "WITH" + _LISTED_ALL + """,
rows AS (
  SELECT 'product' AS entity, product_id AS entity_id, product_name AS name, revenue, total_quantity FROM p_listed
  UNION ALL SELECT 'order', order_id, NULL, revenue, total_quantity FROM o_listed
  UNION ALL SELECT 'employee', employee_id, name, revenue, total_quantity FROM by_employee)
SELECT entity, entity_id, name, revenue, total_quantity,
       CAST(ROW_NUMBER() OVER (PARTITION BY entity ORDER BY revenue DESC NULLS LAST, entity_id) AS INTEGER) AS position
FROM rows"""

_CHECKED = """
d AS (SELECT DISTINCT order_detail_id, order_id, product_id, quantity, recorded_at FROM order_details),
checked AS (
  SELECT d.*,
         CASE WHEN d.quantity IS NULL THEN 'null_quantity'
              WHEN d.quantity <= 0 THEN 'non_positive_quantity'
              WHEN d.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
              WHEN d.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
         END AS reason
  FROM d)"""

ORDER_LINES_LOAD_SQL = "WITH" + _CHECKED + """
SELECT order_detail_id, order_id, product_id, quantity, recorded_at FROM checked WHERE reason IS NULL"""

ORDER_LINES_QUARANTINE_SQL = "WITH" + _CHECKED + """
SELECT * FROM checked WHERE reason IS NOT NULL"""

PRODUCT_AFFINITY_SQL = "WITH" + _CHECKED + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM checked WHERE reason IS NULL),
sold AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM baskets),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id)
SELECT product_a, product_b, orders_together, orders_together / t.n AS support,
       orders_together / a.n AS confidence_ab, orders_together / b.n AS confidence_ba,
       CAST(orders_together AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b CROSS JOIN total t"""

MONTHLY_REVENUE_ROLLUP_SQL = "WITH" + _LINES + """,
placed AS (
  SELECT l.*, CAST(DATE_TRUNC('month', h.order_date) AS DATE) AS month, p.category, LOWER(TRIM(h.ship_country)) AS country
  FROM lines l JOIN order_headers h ON l.order_id = h.order_id JOIN products p ON l.product_id = p.product_id)
SELECT CAST(3 - BIT_COUNT(GROUPING(month, category, country)) AS INTEGER) AS level, month, category, country,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(line_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM placed GROUP BY ROLLUP (month, category, country)"""
