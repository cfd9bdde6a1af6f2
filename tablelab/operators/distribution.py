"""Distribution operators over long tables of (group, value): exact medians, ECDF points,
equal-width histograms, approximate quantiles, and paired statistics.

Exact order statistics use the range-partitioned numbering of ``consecutive_position``, so no
group's values are ever gathered into a single task or buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.rows import consecutive_position, group_scalars, scalars


def melt(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], name: str = "measure",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column, keeping nulls."""
    return df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])))


def exact_medians(long: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: the middle present value, or the mean of the two middle values."""
    present = long.filter(F.col(value).isNotNull()).select(group, value)
    numbered = consecutive_position(present, [F.col(value).asc()], name="__pos", partition_cols=[group])
    counts = present.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    n = group_scalars(counts, group)["__n"]
    mids = numbered.filter((F.col("__pos") == F.floor((n - 1) / 2)) | (F.col("__pos") == F.floor(n / 2)))
    return mids.groupBy(group).agg(F.avg(value).cast("double").alias("median"))


def ecdf_points(long: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per group, present values sorted ascending (ties by ``key``): 0-based position and
    ``pct = 100 * position / n``, which starts at 0 and never reaches 100."""
    present = long.filter(F.col(value).isNotNull())
    numbered = consecutive_position(present, [F.col(value).asc(), F.col(key).asc()], name="position",
                                    partition_cols=[group])
    counts = present.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    return numbered.select(group, key, value, F.col("position").cast("bigint"),
                           (F.lit(100.0) * F.col("position") / group_scalars(counts, group)["__n"]).alias("pct"))


def equal_width_histogram(long: DataFrame, group: str, value: str, bins: int = 20) -> DataFrame:
    """Per group, ``bins`` bins of width (max - min) / bins over the present values; the maximum
    falls in the last bin and a constant group gets one bin.  Empty bins are listed with 0."""
    present = long.filter(F.col(value).isNotNull()).select(group, value)
    span = present.groupBy(group).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    span = span.withColumn("__w", width).withColumn(
        "__bins", F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(F.lit(bins)))
    own = group_scalars(span, group)
    idx = F.when(own["__bins"] == 1, F.lit(0)).otherwise(
        F.least(F.floor((F.col(value) - own["__lo"]) / own["__w"]).cast("int"), F.lit(bins - 1)))
    counts = present.groupBy(group, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = span.select(group, "__lo", "__hi", "__w", "__bins", F.explode(F.sequence(F.lit(0), F.col("__bins") - 1)).alias("bin"))
    lower = F.col("__lo") + F.col("bin") * F.col("__w")
    upper = F.when(F.col("__bins") == 1, F.col("__hi")).otherwise(F.col("__lo") + (F.col("bin") + 1) * F.col("__w"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(group, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def approx_quantiles(long: DataFrame, group: str, value: str, probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group and probability, a present value whose rank is within ``1/accuracy`` of p·n.

    One pass with mergeable Greenwald-Khanna summaries; the result does not depend on how the
    rows are partitioned beyond that error.
    """
    present = long.filter(F.col(value).isNotNull())
    qs = present.groupBy(group).agg(
        F.percentile_approx(value, list(probabilities), accuracy).alias("__q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return qs.select(group, F.inline(F.arrays_zip(probs.alias("p"), F.col("__q").alias("value"))))


def paired_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row over rows with both values present: n, Pearson r, least-squares slope and
    intercept of y on x, and the line's R² = 1 - SSE/SST.

    r is null with fewer than two pairs or a constant side; the line is null for constant x.
    """
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    m = both.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"))
    vx = F.when(F.col("vx") != 0, F.col("vx"))
    slope = F.try_divide(F.col("cxy"), vx)
    r = F.when(F.col("n") >= 2, F.try_divide(
        F.col("cxy"), F.when((F.col("vx") != 0) & (F.col("vy") != 0), F.sqrt(F.col("vx") * F.col("vy")))))
    line = m.select("n", "my", r.alias("r"), slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"))
    s = scalars(line.select("my", "slope", "intercept"))
    sums = scalars(both.agg(
        F.sum((F.col(y) - s["intercept"] - s["slope"] * F.col(x)) ** 2).alias("sse"),
        F.sum((F.col(y) - s["my"]) ** 2).alias("sst")))
    r2 = F.when(F.col("slope").isNotNull(),
                F.lit(1.0) - F.try_divide(sums["sse"], F.when(sums["sst"] != 0, sums["sst"])))
    return line.select(F.col("n").cast("bigint"), F.col("r").cast("double"), "slope", "intercept", r2.alias("r2"))
