import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tablelab.operators.timeseries import (
    WEIGHT_GRID,
    correlogram,
    forecast_from_states,
    holt_winters_states,
    hw_fit,
    hw_least_error,
    hw_run,
    hw_start,
    squared_error,
    stride_trend,
)
from tablelab.plans import quotes as Q
from tablelab.plans import quotes_sql as S
from tests.oracle import assert_matches

CASES = [
    (Q.daily_quote_merge, S.DAILY_QUOTE_MERGE_SQL),
    (Q.quote_series_profile, S.QUOTE_SERIES_PROFILE_SQL),
    (Q.daily_price_series, S.DAILY_PRICE_SERIES_SQL),
    (Q.price_stride_trend, S.PRICE_STRIDE_TREND_SQL),
    (Q.price_correlogram, S.PRICE_CORRELOGRAM_SQL),
    (Q.holt_winters_fixed_forecast, S.HOLT_WINTERS_FIXED_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches(job(spark, odd), sql, odd)


def _series(spark, values, key="S"):
    start = date(2020, 1, 1)
    rows = [(key, start + timedelta(days=t), t, float(v)) for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, quote_date date, t int, x double")


def test_stride_and_correlogram_examples(spark):
    s = _series(spark, [1, 3, 2, 5, 4, 7, 6, 9, 8, 12, 10, 13])
    trend = {r.t: r.trend for r in stride_trend(s, "symbol", "x", 5).collect()}
    assert trend == {0: 4.0, 5: 8.5}
    rows = sorted(correlogram(s, "symbol", "x").collect(), key=lambda r: r.lag)
    assert len(rows) == 11
    assert [round(r.r, 6) for r in rows[:3]] == [1.0, 0.797291, 0.986906]


def _loop_forecast(x, m, alpha, beta, gamma, horizon):
    a1, a2 = sum(x[:m]) / m, sum(x[m:2 * m]) / m
    b = (a2 - a1) / m
    lv = a1 - b * (m + 1) / 2
    s = [x[i] - lv - (i + 1) * b for i in range(m)]
    for t in range(len(x)):
        s_old = s[t]
        new_l = alpha * (x[t] - s_old) + (1 - alpha) * (lv + b)
        new_b = beta * (new_l - lv) + (1 - beta) * b
        s.append(gamma * (x[t] - lv - b) + (1 - gamma) * s_old)
        lv, b = new_l, new_b
    n = len(x)
    return [lv + h * b + s[n + (h - 1) % m] for h in range(1, horizon + 1)]


def test_fixed_weights_match_plain_loop(spark):
    rng = np.random.default_rng(3)
    x = list(50 + 0.3 * np.arange(60) + np.tile([4, -1, 2, -3, 0, 1], 10) + rng.normal(0, 1, 60))
    states = holt_winters_states(_series(spark, x), "symbol", "x", 6, weights=(0.4, 0.2, 0.3))
    got = [r.forecast for r in forecast_from_states(states, "symbol", 8).orderBy("h").collect()]
    assert np.allclose(got, _loop_forecast(x, 6, 0.4, 0.2, 0.3, 8), rtol=0, atol=1e-9)


def test_fitted_forecast_continues_clean_series_and_flags_short_ones(spark):
    x = [10 + 2 * t + [3, -1, -2, 0][t % 4] for t in range(40)]
    both = _series(spark, x).unionByName(_series(spark, x[:6], key="T"))
    states = holt_winters_states(both, "symbol", "x", 4)
    out = Q.forecast_table(states, 5).collect()
    ok = sorted((r.h, r.forecast) for r in out if r.symbol == "S")
    assert np.allclose([f for _, f in ok], [10 + 2 * t + [3, -1, -2, 0][t % 4] for t in range(40, 45)])
    short = [r for r in out if r.symbol == "T"]
    assert len(short) == 1 and short[0].status == "too_short" and short[0].h == 0


def test_merge_is_order_independent_and_idempotent(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    rows = Q.quotes(spark, odd)
    a, b = rows.randomSplit([0.5, 0.5], seed=1)
    Q.merge_into(rows, str(tmp_path / "one"))
    left = sorted(Q.merge_into(rows, str(tmp_path / "one")).collect())
    Q.merge_into(b, str(tmp_path / "two"))
    assert left == sorted(Q.merge_into(a, str(tmp_path / "two")).collect())
    assert len(left) == rows.select("symbol", "quote_date").distinct().count()


def test_forecast_query_shape(spark, sf001):
    out = Q.holt_winters_forecast(spark, sf001, measure="volume").collect()
    by_symbol = {}
    for r in out:
        by_symbol.setdefault(r.symbol, []).append(r)
    for symbol, rows in by_symbol.items():
        if rows[0].status == "ok":
            assert sorted(r.h for r in rows) == list(range(1, 31))
        else:
            assert len(rows) == 1 and rows[0].h == 0


def test_constant_series_has_no_correlation(spark):
    rows = [("A", t, 0.1) for t in range(8)]
    series = spark.createDataFrame(rows, "symbol string, t int, v double")
    assert all(r.r is None for r in correlogram(series, "symbol", "v").collect())


def _planted(weights, m=7, n=140, noise=1.0, seed=4):
    """A series that the model makes itself with these weights, so that no others explain it better."""
    rng, level, trend = np.random.default_rng(seed), 50.0, 0.2
    season, out = list(rng.normal(0, 5, m)), []
    for t in range(n):
        e = rng.normal(0, noise)
        out.append(level + trend + season[t] + e)
        level, trend = level + trend + weights[0] * e, trend + weights[0] * weights[1] * e
        season.append(season[t] + weights[2] * e)
    return np.array(out)


@pytest.mark.parametrize("weights", [(0.02, 0.02, 0.02), (0.98, 0.02, 0.02), (0.3, 0.1, 0.6)])
def test_fit_beats_every_weight_on_the_grid(weights):
    x = _planted(weights)
    grid = squared_error(*hw_run(x, 7, *np.meshgrid(WEIGHT_GRID, WEIGHT_GRID, WEIGHT_GRID)))
    fitted, start = hw_fit(x, 7)
    assert squared_error(*hw_run(x, 7, *fitted, start)) < 0.97 * grid.min()
    assert all(0 <= w <= 1 for w in fitted)


def test_fitted_start_state_is_a_minimum():
    x = _planted((0.2, 0.1, 0.1), noise=3.0)
    weights, start = hw_fit(x, 7)
    least = squared_error(*hw_run(x, 7, *weights, start))
    assert least < squared_error(*hw_run(x, 7, *weights, hw_start(x, 7)))
    for part in range(2):
        for step in (-0.5, 0.5):
            moved = [s + step if i == part else s for i, s in enumerate(start)]
            assert squared_error(*hw_run(x, 7, *weights, moved)) > least


def _backtest_table(spark, folder, days, change_after=None):
    """Quotes of one symbol that repeat every 230 days, with a gap and a null; later ones can be changed."""
    start, rows = date(2020, 1, 1), []
    for t in range(days):
        day = start + timedelta(days=t)
        price = 100 + 0.1 * t + 5 * np.sin(t % 230 / 9)
        if change_after is not None and day > change_after:
            price *= 3
        if t != days - 10:
            rows.append(("A", day, 1.0, 1.0, 1.0, float(price), None if t == days - 40 else 1.0, datetime(2023, 1, 1)))
    rows.append(("B", start, 1.0, 1.0, 1.0, 2.0, None, datetime(2023, 1, 1)))
    rows.append(("B", start + timedelta(days=31), 1.0, 1.0, 1.0, 5.0, None, datetime(2023, 1, 1)))
    from tablelab.sources import SCHEMAS
    spark.createDataFrame(rows, SCHEMAS["daily_quotes"]).write.parquet(f"{folder}/daily_quotes.parquet")
    return str(folder)


def test_backtest(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = Q.forecast_backtest(spark, _backtest_table(spark, tmp_path / "a", 560), out_dir=out).collect()
    assert {(r.symbol, r.fold, r.scored_days, r.status) for r in rows} == {
        *(("A", k, 29 if k == 1 else 30, "ok" if k < 4 else "too_short") for k in range(1, 6)), ("B", 1, 1, "too_short")}
    written = spark.read.parquet(f"{out}/forecasts").collect()
    for row in rows:
        days = [w for w in written if (w.symbol, w.fold) == (row.symbol, row.fold)]
        assert len(days) == 30 and min(w.quote_date for w in days) == row.cutoff + timedelta(days=1)
        errors = [abs(w.forecast - w.actual) for w in days if w.actual is not None and w.forecast is not None]
        assert (row.model_mae is None) if row.status != "ok" else np.isclose(row.model_mae, np.mean(errors))
        assert np.isclose(row.naive_mae, np.mean([abs(w.naive - w.actual) for w in days if w.actual is not None]))
        assert row.status != "ok" or row.model_mae < 1e-6 < row.naive_mae  # a series without noise is continued exactly


def test_backtest_never_looks_ahead(spark, tmp_path):
    cutoff = date(2020, 1, 1) + timedelta(days=559 - 30)
    results = []
    for name, change in (("a", None), ("b", cutoff)):
        Q.forecast_backtest(spark, _backtest_table(spark, tmp_path / name, 560, change), out_dir=str(tmp_path / f"{name}-out"))
        written = spark.read.parquet(str(tmp_path / f"{name}-out/forecasts")).filter("symbol = 'A' and fold = 1")
        results.append(sorted((r.quote_date, r.forecast) for r in written.collect()))
    assert results[0] == results[1]


@pytest.mark.parametrize("x", [np.full(30, 7.3), np.tile([1.0, 5, 2, 8, 3, 9, 4], 5), np.random.default_rng(4).normal(size=40).cumsum()])
def test_fast_search_finds_the_weights_of_the_plain_recurrences(x):
    grid = [g.ravel() for g in np.meshgrid(*[np.linspace(0, 1, 6)] * 3, indexing="ij")]
    start = hw_start(x, 7)
    assert hw_least_error(x, 7, *grid, start) == np.argmin(squared_error(*hw_run(x, 7, *grid, start)))
