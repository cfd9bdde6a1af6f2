"""Time series over long tables of gap-free series ``(key, t, value)``, t = 0..n-1 per key.

Day-grain series are bounded by their calendar span (one row per day), so each series fits in
one task.  Gap filling, numbering and the stride trend are window plans partitioned by key;
the correlogram and Holt-Winters smoothing are sequential per-series numerics, run per key with
``applyInPandas`` (NumPy inside the task, one task per series, series in parallel).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import ship_package


def fill_calendar(merged: DataFrame, key: str, date: str, measures: Sequence[str]) -> DataFrame:
    """One row per key and calendar day from its first to its last date, with day number
    ``t``; each measure carries the last non-null value forward; ``filled`` marks days
    without a row."""
    span = merged.groupBy(key).agg(F.min(date).alias("__first"), F.max(date).alias("__last"))
    days = span.select(key, "__first", F.explode(F.sequence("__first", "__last")).alias(date))
    joined = days.join(merged.withColumn("__present", F.lit(True)), [key, date], "left")
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {m: F.last(m, ignorenulls=True).over(w) for m in measures}
    out = joined.withColumns(filled).withColumn("t", F.datediff(F.col(date), F.col("__first")).cast("int"))
    return out.withColumn("filled", F.col("__present").isNull()).select(key, date, "t", *measures, "filled")


def stride_trend(series: DataFrame, key: str, value: str, stride: int = 5,
                 extra: Sequence[str] = ()) -> DataFrame:
    """For t = 0, stride, 2·stride, ... with t + stride <= n - 1: the mean of x[t] and
    x[t + stride] (only the two endpoints; null if either is null)."""
    w = Window.partitionBy(key).orderBy("t")
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    out = series.withColumn("__ahead", F.lead(value, stride).over(w)).withColumn("__n", n)
    keep = (F.col("t") % stride == 0) & (F.col("t") + stride <= F.col("__n") - 1)
    return out.filter(keep).select(key, "t", *extra, ((F.col(value) + F.col("__ahead")) / 2).alias("trend"))


def _lag_correlations(x: np.ndarray, max_lag: int | None) -> list[tuple[int, int, float | None]]:
    """Pearson r of x[k:] against x[:n-k] for each lag, each slice with its own mean and
    variance, skipping pairs with a missing side."""
    n = len(x)
    top = n - 2 if max_lag is None else min(max_lag, n - 2)
    out = []
    for k in range(0, top + 1):
        a, b = x[k:], x[: n - k]
        ok = ~(np.isnan(a) | np.isnan(b))
        a, b = a[ok], b[ok]
        pairs = int(ok.sum())
        r = None
        if pairs >= 2 and a.min() < a.max() and b.min() < b.max():
            da, db = a - a.mean(), b - b.mean()
            sa, sb = float(np.dot(da, da)), float(np.dot(db, db))
            if sa > 0 and sb > 0:
                r = float(np.dot(da, db) / np.sqrt(sa * sb))
        out.append((k, pairs, r))
    return out


def correlogram(series: DataFrame, key: str, value: str, max_lag: int | None = None) -> DataFrame:
    """Per key and lag k = 0..min(max_lag, n-2): pairs used and r (null when undefined)."""
    key_type = series.schema[key].dataType.simpleString()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        x = pdf["v"].to_numpy(dtype="float64", na_value=np.nan)
        rows = _lag_correlations(x, max_lag)
        return pd.DataFrame({key: [pdf[key].iloc[0]] * len(rows), "lag": [r[0] for r in rows],
                             "pairs": [r[1] for r in rows], "r": [r[2] for r in rows]})

    ship_package(series.sparkSession)
    data = series.select(key, "t", F.col(value).cast("double").alias("v"))
    return data.groupBy(key).applyInPandas(per_series, f"{key} {key_type}, lag int, pairs bigint, r double")


# --- Holt-Winters ---------------------------------------------------------------------------

def hw_start(x: np.ndarray, m: int):
    """Start state from the first two seasons: level, trend and m seasonal terms."""
    a1, a2 = x[:m].mean(), x[m: 2 * m].mean()
    b0 = (a2 - a1) / m
    l0 = a1 - b0 * (m + 1) / 2
    s0 = x[:m] - l0 - (np.arange(m) + 1) * b0
    return l0, b0, s0


def hw_run(x: np.ndarray, m: int, alpha, beta, gamma, start=None):
    """Additive Holt-Winters recurrences over x for one or many weight triples or start states at
    once (NumPy broadcasting over both).  Returns the final level and trend, the seasonal terms
    s[n-m..n-1] and the one-step-ahead errors, one row per step."""
    alpha, beta, gamma = (np.asarray(v, dtype="float64") for v in (alpha, beta, gamma))
    l0, b0, s0 = hw_start(x, m) if start is None else start
    shape = np.broadcast(alpha, beta, gamma, l0).shape
    level, trend = np.full(shape, l0), np.full(shape, b0)
    season = np.moveaxis(np.broadcast_to(s0, shape + (m,)), -1, 0).copy()
    errors = np.empty((len(x), *shape))
    if not shape:  # plain numbers take far less time than arrays of one
        alpha, beta, gamma, level, trend = map(float, (alpha, beta, gamma, level, trend))
        season, x = season.tolist(), x.tolist()
    for t in range(len(x)):
        slot = t % m
        s_old = season[slot]
        errors[t] = x[t] - (level + trend + s_old)
        new_level = alpha * (x[t] - s_old) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        season[slot] = gamma * (x[t] - level - trend) + (1 - gamma) * s_old
        level, trend = new_level, new_trend
    n = len(x)
    order = [(n + j) % m for j in range(m)]
    return level, trend, np.moveaxis(np.asarray(season)[order], 0, -1), errors


def hw_forecast(level: float, trend: float, season: np.ndarray, horizon: int) -> np.ndarray:
    """forecast(h) = l + h·b + s[n-m + (h-1) mod m] for h = 1..horizon."""
    m = len(season)
    h = np.arange(1, horizon + 1)
    return level + h * trend + season[(h - 1) % m]


#: Weights tried first, each with each; the search goes on around the best of them.
WEIGHT_GRID = np.round(np.arange(0.05, 1.0, 0.1), 2)
#: The search ends when its steps are this small.
WEIGHT_STEP = 1e-3


def squared_error(*run) -> float:
    return (run[-1] ** 2).sum(0)


def hw_grid_errors(x: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, start) -> np.ndarray:
    """The squared error of many weights, up to rounding.  Level, trend and season each move by a share of the
    step's error, which takes half as many operations as ``hw_run`` and none of its memory."""
    l0, b0, s0 = start
    level, trend = np.full(len(alpha), float(l0)), np.full(len(alpha), float(b0))
    season = np.repeat(np.asarray(s0, float)[:, None], len(alpha), axis=1)
    total, error, part, both = np.zeros(len(alpha)), np.empty(len(alpha)), np.empty(len(alpha)), alpha * beta
    for t, value in enumerate(x.tolist()):
        s = season[t % m]
        level += trend
        np.add(level, s, out=error)
        np.subtract(value, error, out=error)
        for weight, state in ((alpha, level), (both, trend), (gamma, s), (error, total)):
            np.multiply(weight, error, out=part)
            state += part
    return total


def hw_least_error(x: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, start) -> int:
    """The place of the weights with the least squared error.  Those that rounding could put first are
    run through the recurrences as they stand."""
    size = np.sqrt(hw_grid_errors(x, m, alpha, beta, gamma, start))
    near = np.flatnonzero(~(size > np.nanmin(size) + 1e-10 * np.sqrt(len(x)) * np.abs(x).max()))
    if len(near) > 1:
        near = near[[np.argmin(squared_error(*hw_run(x, m, alpha[near], beta[near], gamma[near], start)))]]
    return int(near[0])


def hw_best_weights(x: np.ndarray, m: int, start, centre=None) -> tuple[float, float, float]:
    """Weights in [0, 1] with the least squared error from the given start state.

    A grid of weights is tried in one pass, then finer ones around its best, which each contain it,
    so the error never grows.
    """
    reach, axes = 0.1, [WEIGHT_GRID] * 3
    while True:
        if centre is not None:
            axes = [np.unique(np.clip(c + np.linspace(-reach, reach, 11), 0, 1)) for c in centre]
            reach /= 5
        grid = [g.ravel() for g in np.meshgrid(*axes, indexing="ij")]
        best = hw_least_error(x, m, *grid, start)
        centre = tuple(float(g[best]) for g in grid)
        if reach < WEIGHT_STEP:
            return centre


def hw_best_start(x: np.ndarray, m: int, weights, start):
    """The start state with the least squared error at the given weights.

    Errors depend linearly on the start state, so running the recurrences on zeros, from one unit
    of each of its m + 2 parts, gives the equations of a least-squares problem.
    """
    units = np.eye(m + 2)
    slopes = hw_run(np.zeros(len(x)), m, *weights, (units[0], units[1], units[:, 2:]))[-1]
    errors = hw_run(x, m, *weights, start)[-1]
    change = np.linalg.lstsq(slopes, -errors, rcond=1e-9)[0]
    return start[0] + change[0], start[1] + change[1], start[2] + change[2:]


def hw_fit(x: np.ndarray, m: int, rounds: int = 3):
    """Weights and start state that make the squared one-step errors small, improved in turn while
    that helps; returns the weights and the start state."""
    start = hw_start(x, m)
    weights = hw_best_weights(x, m, start)
    error = squared_error(*hw_run(x, m, *weights, start))
    for _ in range(rounds):
        new_start = hw_best_start(x, m, weights, start)
        new_weights = hw_best_weights(x, m, new_start, weights)
        new_error = squared_error(*hw_run(x, m, *new_weights, new_start))
        if not new_error < 0.999 * error:
            break
        weights, start, error = new_weights, new_start, new_error
    return weights, start


def series_status(x: np.ndarray, m: int) -> str:
    if len(x) < 2 * m:
        return "too_short"
    if np.isnan(x).any():
        return "has_nulls"
    return "ok"


STATE_SCHEMA = ("n int, season_length int, status string, alpha double, beta double, gamma double, level double, "
                "trend double, season array<double>, sse double, last_t int, last_date date")


def holt_winters_states(series: DataFrame, keys: str | Sequence[str], value: str, m: int, date: str = "quote_date",
                        weights: tuple[float, float, float] | None = None) -> DataFrame:
    """One fitted-state row per series (each value of ``keys``): status, weights, final level, trend
    and the last m seasonal terms.

    Given ``weights`` are used with the start state that the first two seasons show; otherwise both
    are fitted (``hw_fit``).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        x = pdf["v"].to_numpy(dtype="float64", na_value=np.nan)
        status = series_status(x, m)
        row = {**{key: pdf[key].iloc[0] for key in keys}, "n": len(x), "season_length": m, "status": status,
               "alpha": None, "beta": None, "gamma": None, "level": None, "trend": None, "season": None,
               "sse": None, "last_t": int(pdf["t"].iloc[-1]), "last_date": pdf[date].iloc[-1]}
        if status == "ok":
            (alpha, beta, gamma), start = hw_fit(x, m) if weights is None else (weights, None)
            level, trend, season, errors = hw_run(x, m, alpha, beta, gamma, start)
            row.update(alpha=alpha, beta=beta, gamma=gamma, level=float(level), trend=float(trend),
                       season=season.tolist(), sse=float(squared_error(errors)))
        return pd.DataFrame([row])

    ship_package(series.sparkSession)
    data = series.select(*keys, "t", date, F.col(value).cast("double").alias("v"))
    types = dict(series.dtypes)
    # Few bytes but much work: a fixed number of partitions keeps the series from being put together.
    spread = data.repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    return spread.groupBy(*keys).applyInPandas(per_series, ", ".join([*(f"{k} {types[k]}" for k in keys), STATE_SCHEMA]))


def forecast_from_states(states: DataFrame, keys: str | Sequence[str], horizon: int = 30, date: str = "quote_date") -> DataFrame:
    """Rows h = 1..horizon per fitted series (t = n-1+h, date = last date + h), computed from
    the state table with built-in functions; any fitted horizon reuses the same states."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    ok = states.filter(F.col("status") == "ok")
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    rows = ok.select(*keys, "level", "trend", "season", "season_length", "last_t", "last_date", h)
    idx = ((F.col("h") - 1) % F.col("season_length") + 1).cast("int")
    value = F.col("level") + F.col("h") * F.col("trend") + F.element_at("season", idx)
    return rows.select(*keys, F.col("h").cast("int"), (F.col("last_t") + F.col("h")).cast("int").alias("t"),
                       F.date_add(F.col("last_date"), F.col("h")).alias(date), value.alias("forecast"))
