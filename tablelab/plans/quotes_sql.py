"""DuckDB SQL stating what the quote jobs return, over a view named ``daily_quotes``."""

_MERGED = """merged AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, quote_date ORDER BY loaded_at DESC) AS rk
                 FROM daily_quotes) WHERE rk = 1)"""

DAILY_QUOTE_MERGE_SQL = f"""
WITH {_MERGED}
SELECT symbol, quote_date, open_usd, high_usd, low_usd, close_usd, volume, loaded_at FROM merged"""

QUOTE_SERIES_PROFILE_SQL = """
SELECT symbol, CAST(COUNT(DISTINCT quote_date) AS BIGINT) AS days, MIN(quote_date) AS first_date,
       MAX(quote_date) AS last_date,
       CAST((MAX(quote_date) - MIN(quote_date) + 1) - COUNT(DISTINCT quote_date) AS BIGINT) AS missing_days,
       CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(*) - COUNT(DISTINCT quote_date) AS BIGINT) AS superseded
FROM daily_quotes GROUP BY symbol"""

_SERIES = f"""{_MERGED},
span AS (SELECT symbol, MIN(quote_date) AS first_date, MAX(quote_date) AS last_date FROM merged GROUP BY symbol),
days AS (SELECT s.symbol, s.first_date, CAST(d.day AS DATE) AS quote_date
         FROM span s, generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) d(day)),
series AS (
  SELECT d.symbol, d.quote_date, CAST(d.quote_date - d.first_date AS INTEGER) AS t,
         LAST_VALUE(m.open_usd IGNORE NULLS) OVER w AS open_usd, LAST_VALUE(m.high_usd IGNORE NULLS) OVER w AS high_usd,
         LAST_VALUE(m.low_usd IGNORE NULLS) OVER w AS low_usd, LAST_VALUE(m.close_usd IGNORE NULLS) OVER w AS close_usd,
         LAST_VALUE(m.volume IGNORE NULLS) OVER w AS volume, m.symbol IS NULL AS filled
  FROM days d LEFT JOIN merged m ON d.symbol = m.symbol AND d.quote_date = m.quote_date
  WINDOW w AS (PARTITION BY d.symbol ORDER BY d.quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

DAILY_PRICE_SERIES_SQL = f"WITH {_SERIES}\nSELECT * FROM series"

PRICE_STRIDE_TREND_SQL = f"""
WITH {_SERIES},
x AS (SELECT symbol, t, quote_date, close_usd,
             LEAD(close_usd, 5) OVER (PARTITION BY symbol ORDER BY t) AS ahead,
             COUNT(*) OVER (PARTITION BY symbol) AS n FROM series)
SELECT symbol, t, quote_date, (close_usd + ahead) / 2 AS trend FROM x WHERE t % 5 = 0 AND t + 5 <= n - 1"""

PRICE_CORRELOGRAM_SQL = f"""
WITH {_SERIES},
n AS (SELECT symbol, COUNT(*) AS n FROM series GROUP BY symbol),
lags AS (SELECT n.symbol, CAST(k.lag AS INTEGER) AS lag FROM n, range(0, n.n - 1) k(lag)),
pairs AS (
  SELECT l.symbol, l.lag, a.close_usd AS a, b.close_usd AS b
  FROM lags l JOIN series a ON a.symbol = l.symbol JOIN series b ON b.symbol = l.symbol AND b.t = a.t - l.lag
  WHERE a.close_usd IS NOT NULL AND b.close_usd IS NOT NULL)
SELECT l.symbol, l.lag, CAST(COUNT(p.a) AS BIGINT) AS pairs,
       CASE WHEN COUNT(p.a) >= 2 AND VAR_POP(p.a) > 0 AND VAR_POP(p.b) > 0 THEN CORR(p.a, p.b) END AS r
FROM lags l LEFT JOIN pairs p ON l.symbol = p.symbol AND l.lag = p.lag
GROUP BY l.symbol, l.lag"""

# Fixed-weight additive Holt-Winters on close_usd (season 230; alpha 0.3, beta 0.1, gamma 0.1),
# run as a recursive query carrying level, trend and the season's m terms as a list.
HOLT_WINTERS_FIXED_FORECAST_SQL = f"""
WITH RECURSIVE {_SERIES},
params AS (SELECT 230 AS m, 0.3 AS alpha, 0.1 AS beta, 0.1 AS gamma, 30 AS horizon),
sizes AS (
  SELECT symbol, COUNT(*) AS n, COUNT(close_usd) AS present, MAX(quote_date) AS last_date FROM series GROUP BY symbol),
fit_symbols AS (
  SELECT s.* FROM sizes s, params p WHERE s.n >= 2 * p.m AND s.present = s.n),
x AS (SELECT s.symbol, s.t, s.close_usd AS v FROM series s JOIN fit_symbols f ON s.symbol = f.symbol),
starts AS (
  SELECT x.symbol,
         AVG(CASE WHEN x.t < p.m THEN x.v END) AS a1,
         AVG(CASE WHEN x.t >= p.m AND x.t < 2 * p.m THEN x.v END) AS a2
  FROM x, params p GROUP BY x.symbol),
init AS (
  SELECT st.symbol, (st.a2 - st.a1) / p.m AS b0,
         st.a1 - ((st.a2 - st.a1) / p.m) * (p.m + 1) / 2 AS l0
  FROM starts st, params p),
season0 AS (
  SELECT i.symbol, list(x.v - i.l0 - (x.t + 1) * i.b0 ORDER BY x.t) AS s
  FROM init i JOIN x ON x.symbol = i.symbol, params p WHERE x.t < p.m GROUP BY i.symbol),
run(symbol, t, l, b, s) AS (
  SELECT i.symbol, 0, i.l0, i.b0, s0.s FROM init i JOIN season0 s0 ON i.symbol = s0.symbol
  UNION ALL
  SELECT r.symbol, r.t + 1,
         p.alpha * (x.v - r.s[(r.t % p.m) + 1]) + (1 - p.alpha) * (r.l + r.b),
         p.beta * ((p.alpha * (x.v - r.s[(r.t % p.m) + 1]) + (1 - p.alpha) * (r.l + r.b)) - r.l) + (1 - p.beta) * r.b,
         list_concat(r.s[1:(r.t % p.m)],
                     [p.gamma * (x.v - r.l - r.b) + (1 - p.gamma) * r.s[(r.t % p.m) + 1]],
                     r.s[(r.t % p.m) + 2:])
  FROM run r JOIN x ON x.symbol = r.symbol AND x.t = r.t, params p),
final AS (
  SELECT r.symbol, r.l, r.b, r.s, f.n, f.last_date
  FROM run r JOIN fit_symbols f ON r.symbol = f.symbol AND r.t = f.n)
SELECT fi.symbol, CAST(h.h AS INTEGER) AS h, CAST(fi.n - 1 + h.h AS INTEGER) AS t,
       CAST(fi.last_date + CAST(h.h AS INTEGER) AS DATE) AS quote_date,
       fi.l + h.h * fi.b + fi.s[((fi.n + (h.h - 1) % p.m) % p.m) + 1] AS forecast
FROM final fi, params p, range(1, p.horizon + 1) h(h)"""
