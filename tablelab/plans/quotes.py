"""Daily quote jobs: merging deliveries (latest load wins), per-symbol history profiles,
gap-free daily series, stride trend, correlogram, Holt-Winters forecasts and their backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.rows import latest_per_key
from tablelab.operators.timeseries import (
    correlogram,
    fill_calendar,
    forecast_from_states,
    holt_winters_states,
    stride_trend,
)
from tablelab.plans._io import write_and_read
from tablelab.session import run_dir
from tablelab.sources import read_table
from tablelab.sources.loads import append_new

KEY = ["symbol", "quote_date"]
MEASURES = ["open_usd", "high_usd", "low_usd", "close_usd", "volume"]
HORIZON = 30


def season_for(measure: str) -> int:
    """Season length in days: 100 for volume, 230 for prices."""
    return 100 if measure == "volume" else 230


def _check_measure(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; choose one of {', '.join(MEASURES)}")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quote deliveries."""
    return read_table(spark, data_dir, "daily_quotes")


def merge_latest(deliveries: DataFrame) -> DataFrame:
    """One row per symbol and day: the delivery with the latest loaded_at."""
    return latest_per_key(deliveries, KEY, "loaded_at")


def merge_into(deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge deliveries into the quote table at ``table_path`` and return the current quotes.

    The table keeps the deliveries that were the latest in their load; whoever reads it takes the
    latest of those, few of which are ever replaced.  So merging only appends: the same rows again, or
    batches in any order, give the same quotes, and a stopped merge is completed by the next.
    """
    return merge_latest(append_new(merge_latest(deliveries), [*KEY, "loaded_at"], table_path, span="quote_date"))


def daily_quote_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a fresh quote table and return it."""
    return merge_into(quotes(spark, data_dir), run_dir(spark, "quotes"))


def quote_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: days, date range, missing days, deliveries and superseded deliveries."""
    per_day = quotes(spark, data_dir).groupBy(*KEY).agg(F.count(F.lit(1)).alias("__d"))
    prof = per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"), F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"), F.sum("__d").cast("bigint").alias("deliveries"))
    span = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return prof.select("symbol", "days", "first_date", "last_date", (span - F.col("days")).alias("missing_days"),
                       "deliveries", (F.col("deliveries") - F.col("days")).alias("superseded"))


def price_series(deliveries: DataFrame) -> DataFrame:
    return fill_calendar(merge_latest(deliveries), "symbol", "quote_date", MEASURES)


def daily_price_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-free daily series per symbol, last known values carried over missing days; lands
    the series table under ``out_dir`` and returns it."""
    out = out_dir or run_dir(spark, "daily_series")
    return write_and_read(price_series(quotes(spark, data_dir)), f"{out}/daily_series")


def price_stride_trend(spark: SparkSession, data_dir: str, measure: str = "close_usd") -> DataFrame:
    """Every fifth day, the mean of that day's value and the value five days later."""
    _check_measure(measure)
    series = price_series(quotes(spark, data_dir))
    return stride_trend(series, "symbol", measure, 5, extra=["quote_date"]).select(
        "symbol", "t", "quote_date", "trend")


def price_correlogram(spark: SparkSession, data_dir: str, measure: str = "close_usd",
                      max_lag: int | None = None) -> DataFrame:
    """Correlation of each symbol's series with itself shifted by every lag."""
    _check_measure(measure)
    return correlogram(price_series(quotes(spark, data_dir)), "symbol", measure, max_lag)


def holt_winters_fit(spark: SparkSession, data_dir: str, measure: str = "close_usd") -> DataFrame:
    """Fitted additive Holt-Winters state per symbol (weights and start state chosen by one-step error)."""
    _check_measure(measure)
    states = holt_winters_states(price_series(quotes(spark, data_dir)), "symbol", measure, season_for(measure))
    return states.withColumn("measure", F.lit(measure))


def forecast_table(states: DataFrame, horizon: int = HORIZON) -> DataFrame:
    ok = forecast_from_states(states, "symbol", horizon).withColumn("status", F.lit("ok"))
    other = states.filter(F.col("status") != "ok").select(
        "symbol", F.lit(0).alias("h"), F.lit(None).cast("int").alias("t"),
        F.lit(None).cast("date").alias("quote_date"), F.lit(None).cast("double").alias("forecast"), "status")
    return ok.unionByName(other)


def holt_winters_forecast(spark: SparkSession, data_dir: str, measure: str = "close_usd",
                          horizon: int = HORIZON, out_dir: str | None = None) -> DataFrame:
    """Next ``horizon`` days per symbol from fitted smoothing, or a status row per symbol
    that cannot be fitted.  Lands the fitted-state table under ``out_dir``."""
    _check_measure(measure)
    out = out_dir or run_dir(spark, "holt_winters")
    series = price_series(quotes(spark, data_dir))
    states = write_and_read(holt_winters_states(series, "symbol", measure, season_for(measure)),
                            f"{out}/states")
    return forecast_table(states, horizon)


def holt_winters_fixed_forecast(spark: SparkSession, data_dir: str, measure: str = "close_usd",
                                alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.1,
                                season: int | None = None, horizon: int = HORIZON) -> DataFrame:
    """Forecasts at the given weights; symbols too short or with gaps give no rows."""
    _check_measure(measure)
    m = season or season_for(measure)
    states = holt_winters_states(price_series(quotes(spark, data_dir)), "symbol", measure, m,
                                 weights=(alpha, beta, gamma))
    return forecast_from_states(states, "symbol", horizon)


def price_series_report(spark: SparkSession, data_dir: str, measure: str = "close_usd",
                        out_dir: str | None = None) -> DataFrame:
    """Trend, correlogram and 30-day forecast of one measure for every symbol, as one long
    table: component ('trend', 'correlogram', 'forecast'), symbol, step (t, lag or h), date,
    value, and pairs or status where they apply.  The daily series is landed once and the
    three parts read it back."""
    _check_measure(measure)
    out = out_dir or run_dir(spark, "series_report")
    series = write_and_read(price_series(quotes(spark, data_dir)), f"{out}/daily_series")
    trend = stride_trend(series, "symbol", measure, 5, extra=["quote_date"]).select(
        F.lit("trend").alias("component"), "symbol", F.col("t").alias("step"), "quote_date",
        F.col("trend").alias("value"), F.lit(None).cast("bigint").alias("pairs"),
        F.lit(None).cast("string").alias("status"))
    corr = correlogram(series, "symbol", measure).select(
        F.lit("correlogram").alias("component"), "symbol", F.col("lag").alias("step"),
        F.lit(None).cast("date").alias("quote_date"), F.col("r").alias("value"), "pairs",
        F.lit(None).cast("string").alias("status"))
    states = write_and_read(holt_winters_states(series, "symbol", measure, season_for(measure)), f"{out}/states")
    fc = forecast_table(states).select(
        F.lit("forecast").alias("component"), "symbol", F.col("h").alias("step"), "quote_date",
        F.col("forecast").alias("value"), F.lit(None).cast("bigint").alias("pairs"), "status")
    return trend.unionByName(corr).unionByName(fc)


def forecast_backtest(spark: SparkSession, data_dir: str, measure: str = "close_usd", folds: int = 5,
                      horizon: int = HORIZON, out_dir: str | None = None) -> DataFrame:
    """How far fitted forecasts were off in the past: per symbol and fold the mean absolute error of the
    model and of repeating the last known value.

    Fold k ends ``k * horizon`` days before a symbol's last day.  The model sees the days up to there
    and forecasts the next ``horizon``; days without a value of their own are not scored.  Lands every
    forecast, with the actual value, under ``out_dir``.
    """
    _check_measure(measure)
    out = out_dir or run_dir(spark, "backtest")
    merged = merge_latest(quotes(spark, data_dir).select(*KEY, measure, "loaded_at"))
    filled = fill_calendar(merged, "symbol", "quote_date", [measure]).select(*KEY, "t", F.col(measure).alias("value"))
    ends = F.max("quote_date").over(Window.partitionBy("symbol"))
    series = write_and_read(filled.withColumn("last_date", ends), f"{out}/daily_series")
    past = series.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).withColumn(
        "cutoff", F.date_sub("last_date", F.col("fold") * horizon)).filter(F.col("quote_date") <= F.col("cutoff"))
    of = ["symbol", "fold"]
    states = write_and_read(holt_winters_states(past, of, "value", season_for(measure)), f"{out}/states")

    known = past.filter(F.col("quote_date") == F.col("cutoff")).select(*of, "cutoff", F.col("value").alias("naive"))
    days = known.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "quote_date", F.date_add("cutoff", F.col("h")))
    forecasts = forecast_from_states(states, of, horizon).select(*of, "h", "forecast")
    actual = merged.select(*KEY, F.col(measure).alias("actual"))
    judged = write_and_read(days.join(forecasts, [*of, "h"], "left").join(actual, KEY, "left").select(
        *of, "cutoff", "h", "quote_date", "forecast", "naive", "actual"), f"{out}/forecasts")
    scores = judged.groupBy(*of, "cutoff").agg(
        F.count("actual").alias("scored_days"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))
    return scores.join(states.select(*of, "status"), of).select(*of, "cutoff", "scored_days", "model_mae", "naive_mae", "status")
