"""Profiling operators: per-column counts, cardinality and summary statistics in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators.prepare import deviation
from tablelab.operators.rows import scalars


def is_missing(df: DataFrame, name: str):
    """Null test for a column; in floating-point columns NaN also counts as missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot_rows(stats: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Turn a one-row aggregate into one row per column via ``inline`` of an array of structs."""
    return stats.select(F.inline(F.array(*[F.struct(*r) for r in rows])))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type, present and missing counts."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(df, f.name)).alias(f"m{i}"))
    stats = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append((
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("n") - F.col(f"m{i}")).cast("bigint").alias("non_null_count"),
            F.col(f"m{i}").cast("bigint").alias("null_count"),
        ))
    return _unpivot_rows(stats, rows)


def numeric_profile(df: DataFrame, columns: Sequence[str], z: float = 3.0) -> DataFrame:
    """Per column: present, nulls, mean, sample variance, population deviation, min, max and the
    number of cells more than ``z`` population deviations from the mean (strictly).

    Two passes in total whatever the number of columns: a scalar subquery for the means and
    deviations, and one aggregate for everything else, outlier counts included.
    """
    mean_sd = scalars(df.agg(*[e for i, c in enumerate(columns) for e in (
        F.avg(c).alias(f"mu{i}"), deviation(c).alias(f"sd{i}"))]))
    outliers = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[e for i, c in enumerate(columns) for e in (
            F.count(c).alias(f"p{i}"), F.avg(c).alias(f"mu{i}"), F.var_samp(c).alias(f"v{i}"),
            deviation(c).alias(f"sd{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
            F.count_if((mean_sd[f"sd{i}"] > 0) & (F.abs(F.col(c) - mean_sd[f"mu{i}"]) > F.lit(z) * mean_sd[f"sd{i}"])).alias(f"o{i}"))],
    )
    rows = []
    for i, c in enumerate(columns):
        rows.append((
            F.lit(c).alias("column_name"), F.col(f"p{i}").cast("bigint").alias("present"),
            (F.col("__n") - F.col(f"p{i}")).cast("bigint").alias("nulls"),
            F.col(f"mu{i}").cast("double").alias("mean"), F.col(f"v{i}").cast("double").alias("variance"),
            F.col(f"sd{i}").cast("double").alias("deviation"), F.col(f"lo{i}").cast("double").alias("min"),
            F.col(f"hi{i}").cast("double").alias("max"), F.col(f"o{i}").cast("bigint").alias("outlier_cells"),
        ))
    return _unpivot_rows(outliers, rows)


def cardinality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column (in the given order): distinct values with missing counted as one value,
    whether a null occurs, and whether exactly two values occur.

    Exact distinct counts: the columns are unpivoted to (column, value) pairs and deduplicated
    in one shuffle, which partial aggregation keeps to one row per pair per partition.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.col(c).cast("string").alias("__v")) for i, c in enumerate(columns)])))
    counts = pairs.select("__i", "__v").distinct().groupBy("__i").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max(F.col("__v").isNull()).alias("has_null"))
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], "__i int, column_name string")
    out = names.join(counts, "__i", "left")
    return out.select(
        "column_name", (F.col("__i") + 1).cast("int").alias("position"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce(F.col("has_null"), F.lit(False)).alias("has_null"),
        (F.coalesce(F.col("distinct_values"), F.lit(0)) == 2).alias("is_binary"),
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (in the given order), by HyperLogLog++ in
    a single pass over the rows.

    The columns are unpivoted to (column, value text) pairs and grouped by column, so each
    column carries one sketch through partial aggregation (one wide row of sketches for many
    columns would make a very large aggregation buffer).  ``rsd`` is the relative standard
    deviation of each estimate.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.col(c).cast("string").alias("__v")) for i, c in enumerate(columns)])))
    estimates = pairs.groupBy("__i").agg(F.approx_count_distinct("__v", rsd).alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "__i int, column_name string")
    out = names.join(estimates, "__i", "left")
    return out.select("column_name", F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"))
