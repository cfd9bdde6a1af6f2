"""DuckDB SQL stating what the bill jobs return, over a view named ``restaurant_bills``."""

_LONG = """long AS (
  SELECT bill_id, 'total_bill' AS measure, total_bill AS value FROM restaurant_bills
  UNION ALL SELECT bill_id, 'tip', tip FROM restaurant_bills)"""

_PAIR = """pair AS (
  SELECT COUNT(*) AS n, AVG(total_bill) AS mx, AVG(tip) AS my, VAR_POP(total_bill) AS vx, VAR_POP(tip) AS vy,
         COVAR_POP(total_bill, tip) AS cxy
  FROM restaurant_bills WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
line AS (
  SELECT n, my, CASE WHEN n >= 2 AND vx <> 0 AND vy <> 0 THEN cxy / sqrt(vx * vy) END AS r,
         CASE WHEN vx <> 0 THEN cxy / vx END AS slope,
         my - (CASE WHEN vx <> 0 THEN cxy / vx END) * mx AS intercept
  FROM pair),
fit AS (
  SELECT l.n, l.r, l.slope, l.intercept,
         CASE WHEN l.slope IS NOT NULL THEN 1 - SUM(POWER(b.tip - l.intercept - l.slope * b.total_bill, 2))
              / NULLIF(SUM(POWER(b.tip - l.my, 2)), 0) END AS r2
  FROM line l, restaurant_bills b WHERE b.total_bill IS NOT NULL AND b.tip IS NOT NULL
  GROUP BY l.n, l.r, l.slope, l.intercept, l.my)"""

BILL_TIP_STATS_SQL = f"""
WITH {_LONG}, {_PAIR}
SELECT measure, CAST(COUNT(value) AS BIGINT) AS present, AVG(value) AS mean, MEDIAN(value) AS median,
       VAR_SAMP(value) AS variance, (SELECT r FROM line) AS pearson_r
FROM long GROUP BY measure"""

_Z = """m AS (SELECT AVG(total_bill) AS mb, STDDEV_POP(total_bill) AS sb, AVG(tip) AS mt, STDDEV_POP(tip) AS st
      FROM restaurant_bills),
z AS (SELECT bill_id, total_bill, tip, (total_bill - mb) / NULLIF(sb, 0) AS total_bill_z,
             (tip - mt) / NULLIF(st, 0) AS tip_z FROM restaurant_bills, m)"""

BILL_ZSCORES_SQL = f"WITH {_Z}\nSELECT bill_id, total_bill_z, tip_z FROM z"

BILL_OUTLIERS_SQL = f"""
WITH {_Z}
SELECT bill_id, total_bill, tip FROM z WHERE abs(total_bill_z) > 3 OR abs(tip_z) > 3"""

BILL_ECDF_SQL = f"""
WITH {_LONG}
SELECT measure, bill_id, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY measure ORDER BY value, bill_id) - 1 AS BIGINT) AS position,
       100.0 * (ROW_NUMBER() OVER (PARTITION BY measure ORDER BY value, bill_id) - 1)
             / COUNT(*) OVER (PARTITION BY measure) AS pct
FROM long WHERE value IS NOT NULL"""

BILL_HISTOGRAM_SQL = f"""
WITH {_LONG},
span AS (SELECT measure, MIN(value) AS lo, MAX(value) AS hi, (MAX(value) - MIN(value)) / 20.0 AS w,
                AVG(value) AS mean, MEDIAN(value) AS median,
                CASE WHEN MAX(value) = MIN(value) THEN 1 ELSE 20 END AS nb
         FROM long WHERE value IS NOT NULL GROUP BY measure),
grid AS (SELECT s.*, CAST(g.bin AS INTEGER) AS bin FROM span s, range(0, 20) g(bin) WHERE g.bin < s.nb),
counts AS (
  SELECT l.measure, CASE WHEN s.nb = 1 THEN 0 ELSE LEAST(CAST(floor((l.value - s.lo) / s.w) AS INTEGER), 19) END AS bin,
         COUNT(*) AS c
  FROM long l JOIN span s ON l.measure = s.measure WHERE l.value IS NOT NULL GROUP BY 1, 2)
SELECT g.measure, g.bin, g.lo + g.bin * g.w AS lower,
       CASE WHEN g.nb = 1 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS upper,
       CAST(COALESCE(c.c, 0) AS BIGINT) AS count, g.mean, g.median
FROM grid g LEFT JOIN counts c ON g.measure = c.measure AND g.bin = c.bin"""

TIP_LINEAR_FIT_SQL = f"WITH {_PAIR}\nSELECT CAST(n AS BIGINT) AS n, slope, intercept, r2 FROM fit"

TIP_PREDICTIONS_SQL = f"""
WITH {_PAIR}
SELECT b.total_bill, intercept + slope * b.total_bill AS predicted_tip
FROM fit, (SELECT CAST(v AS DOUBLE) AS total_bill
           FROM (VALUES (28.15), (12.5), (3.8), (8.25), (19.5), (32.7), (40.9), (45.0)) t(v)) b"""

TIP_REGRESSION_REPORT_SQL = f"""
WITH {_PAIR}, {_Z},
v AS (SELECT VAR_SAMP(total_bill) AS vb, VAR_SAMP(tip) AS vt FROM restaurant_bills),
o AS (SELECT CAST(COUNT(*) AS DOUBLE) AS n_out FROM z WHERE abs(total_bill_z) > 3 OR abs(tip_z) > 3)
SELECT * FROM (
  SELECT 'pearson_r' AS statistic, r AS value FROM fit
  UNION ALL SELECT 'var_total_bill', vb FROM v
  UNION ALL SELECT 'var_tip', vt FROM v
  UNION ALL SELECT 'outlier_rows', n_out FROM o
  UNION ALL SELECT 'slope', slope FROM fit
  UNION ALL SELECT 'intercept', intercept FROM fit
  UNION ALL SELECT 'r2', r2 FROM fit
  UNION ALL SELECT 'pred_28.15', intercept + slope * 28.15 FROM fit
  UNION ALL SELECT 'pred_12.5', intercept + slope * 12.5 FROM fit
  UNION ALL SELECT 'pred_3.8', intercept + slope * 3.8 FROM fit
  UNION ALL SELECT 'pred_8.25', intercept + slope * 8.25 FROM fit
  UNION ALL SELECT 'pred_19.5', intercept + slope * 19.5 FROM fit
  UNION ALL SELECT 'pred_32.7', intercept + slope * 32.7 FROM fit
  UNION ALL SELECT 'pred_40.9', intercept + slope * 40.9 FROM fit
  UNION ALL SELECT 'pred_45', intercept + slope * 45.0 FROM fit)"""
