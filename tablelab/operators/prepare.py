"""Cleaning and feature preparation: imputation, ordinal codes, z-scores, outlier masks, splits.

Learned statistics are computed by one aggregate and applied as scalar subqueries (computed
once, inlined into the expressions), so applying them never joins or shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions import hash_unit
from tablelab.operators.rows import consecutive_position, scalars


def mean_of(df: DataFrame, column: str, alias: str = "mean") -> DataFrame:
    """One-row table with the mean of the present values of ``column``."""
    return df.agg(F.avg(column).cast("double").alias(alias))


def mode_of(df: DataFrame, column: str, alias: str = "mode") -> DataFrame:
    """One-row table with the commonest non-null value of ``column`` (ties: smallest value).

    Counting is a distributed group-by; picking the winner is a distributed top-1, so a column
    with many distinct values never collects them in one place.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).select(F.col(column).alias(alias))


def fill_from(df: DataFrame, column: str, stat: DataFrame, stat_col: str, flag: str | None = None) -> DataFrame:
    """Replace nulls of ``column`` with the value of a table of at most one row (none: no fill)."""
    fill = stat.select(stat_col).scalar()
    if flag:
        df = df.withColumn(flag, F.col(column).isNull())
    return df.withColumn(column, F.coalesce(F.col(column), fill))


def impute_mean(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    return fill_from(df, column, mean_of(df, column), "mean", flag)


def mode_row(df: DataFrame, column: str, alias: str = "mode") -> DataFrame:
    """At most one row holding the mode of ``column`` (none when it has no values)."""
    return mode_of(df, column, alias)


def impute_mode(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Fill nulls with the mode; an all-null column stays null."""
    return fill_from(df, column, mode_row(df, column), "mode", flag)


def ordinal_dictionary(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """The distinct non-null values of ``column`` with codes 0..k-1 in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    coded = consecutive_position(values, [F.col(column).asc()], name=code, base=0)
    return coded.withColumn(code, F.col(code).cast("int"))


def encode_ordinal(df: DataFrame, column: str, code: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Add ``code``: the dictionary code of ``column`` (null for null or unknown values)."""
    dictionary = dictionary if dictionary is not None else ordinal_dictionary(df, column, code)
    d = dictionary.select(F.col(column).alias("__value"), F.col(code).alias("__code"))
    joined = df.join(d, df[column] == d["__value"], "left")
    return joined.withColumn(code, F.col("__code")).drop("__value", "__code")


def decode_ordinal(df: DataFrame, code: str, dictionary: DataFrame, column: str, out: str) -> DataFrame:
    """Map codes back to the dictionary's text."""
    d = dictionary.select(F.col(code).alias("__code"), F.col(column).alias(out))
    return df.join(d, df[code] == d["__code"], "left").drop("__code")


def deviation(column: str) -> Column:
    """Population deviation, exactly 0 for a constant column, whose mean may be off by rounding."""
    return F.when(F.min(column) == F.max(column), F.lit(0.0)).otherwise(F.stddev_pop(column)).cast("double")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: mean and population deviation of each column over its present values."""
    return df.agg(*[e for c in columns for e in (
        F.avg(c).cast("double").alias(f"{c}__mean"), deviation(c).alias(f"{c}__sd"))])


def with_zscores(df: DataFrame, columns: Sequence[str], suffix: str = "_z",
                 stats: DataFrame | None = None) -> DataFrame:
    """Add ``(x - mean) / population deviation`` per column; null for null x or zero deviation."""
    s = scalars(stats if stats is not None else moments(df, columns))
    zs = {f"{c}{suffix}": F.try_divide(F.col(c) - s[f"{c}__mean"], F.when(s[f"{c}__sd"] != 0, s[f"{c}__sd"]))
          for c in columns}
    return df.withColumns(zs)


def mask_outliers(df: DataFrame, columns: Sequence[str], z: float = 3.0) -> DataFrame:
    """Null every cell more than ``z`` population deviations from its column mean (strictly).

    All statistics come from the unmasked table in one aggregate, so columns are independent.
    A constant column is never masked; stored nulls stay null; column order is kept.
    """
    s = scalars(moments(df, columns))
    masked = {
        c: F.when((s[f"{c}__sd"] > 0) & (F.abs(F.col(c) - s[f"{c}__mean"]) > F.lit(z) * s[f"{c}__sd"]), F.lit(None))
        .otherwise(F.col(c)).cast(df.schema[c].dataType)
        for c in columns
    }
    return df.withColumns(masked).select(*df.columns)


def holdout_flag(key: str, seed: int, fraction: float):
    """True for the pseudo-random ``fraction`` of keys held out, decided by seed and key only."""
    return hash_unit(seed, key) < F.lit(fraction)


def fold_of(key: str, seed: int, folds: int):
    """Fold number 0..folds-1 of a key, independent of the holdout draw for another seed."""
    return F.floor(hash_unit(f"fold-{seed}", key) * F.lit(folds)).cast("int")


def exact_holdout(df: DataFrame, key: str, seed: int, fraction: float, flag: str = "in_test") -> DataFrame:
    """Hold out exactly ceil(fraction · n) rows: those whose seeded hash of the key is
    smallest (ties by key), numbered without gathering the rows in one task.  Like
    ``holdout_flag`` the choice depends only on the seed and the keys present."""
    scored = df.withColumn("__h", hash_unit(seed, key))
    numbered = consecutive_position(scored, [F.col("__h").asc(), F.col(key).asc()], name="__rank")
    cut = df.agg(F.ceil(F.count(F.lit(1)) * F.lit(float(fraction))).alias("cut")).select("cut").scalar()
    return numbered.withColumn(flag, F.col("__rank") < cut).drop("__h", "__rank")
