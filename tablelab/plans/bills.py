"""Restaurant bill jobs: summary statistics, z-scores and outliers, ECDF and histogram tables,
the least-squares line of tip on total bill, its predictions, and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.distribution import (
    approx_quantiles,
    ecdf_points,
    equal_width_histogram,
    exact_medians,
    melt,
    paired_stats,
)
from tablelab.operators.prepare import with_zscores
from tablelab.operators.rows import scalars
from tablelab.plans._io import write_and_read
from tablelab.session import run_dir
from tablelab.sources import read_table

MEASURES = ["total_bill", "tip"]
# Bill amounts for which a tip is predicted.
NEW_BILLS = [28.15, 12.5, 3.8, 8.25, 19.5, 32.7, 40.9, 45.0]


def bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant bills table."""
    return read_table(spark, data_dir, "restaurant_bills")


def _long(df: DataFrame) -> DataFrame:
    return melt(df, ["bill_id"], MEASURES)


def tip_stats(df: DataFrame) -> DataFrame:
    long = _long(df.select("bill_id", *MEASURES))
    basic = long.groupBy("measure").agg(
        F.count("value").cast("bigint").alias("present"), F.avg("value").cast("double").alias("mean"),
        F.var_samp("value").cast("double").alias("variance"))
    med = exact_medians(long, "measure", "value")
    r = paired_stats(df, "total_bill", "tip").select("r").scalar()
    out = basic.join(med, "measure", "left")
    return out.select("measure", "present", "mean", "median", "variance", r.alias("pearson_r"))


def bill_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means, medians, sample variances and the bill-tip correlation."""
    return tip_stats(bills(spark, data_dir))


def zscores(df: DataFrame) -> DataFrame:
    return with_zscores(df.select("bill_id", *MEASURES), MEASURES).select("bill_id", "total_bill_z", "tip_z")


def bill_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scores (population deviation) of each bill's total and tip."""
    return zscores(bills(spark, data_dir))


def outliers(df: DataFrame, z: float = 3.0) -> DataFrame:
    scored = with_zscores(df.select("bill_id", *MEASURES), MEASURES)
    far = F.coalesce(F.abs(F.col("total_bill_z")) > z, F.lit(False)) | F.coalesce(
        F.abs(F.col("tip_z")) > z, F.lit(False))
    return scored.filter(far).select("bill_id", *MEASURES)


def bill_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with total or tip more than three standard deviations from the mean."""
    return outliers(bills(spark, data_dir))


def ecdf(df: DataFrame) -> DataFrame:
    return ecdf_points(_long(df.select("bill_id", *MEASURES)), "measure", "bill_id", "value").select(
        "measure", "bill_id", "value", "position", "pct")


def bill_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted values of totals and tips against their percentage position."""
    return ecdf(bills(spark, data_dir))


def histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    long = _long(df.select("bill_id", *MEASURES))
    hist = equal_width_histogram(long, "measure", "value", bins)
    centre = long.groupBy("measure").agg(F.avg("value").cast("double").alias("mean")).join(
        exact_medians(long, "measure", "value"), "measure", "left")
    return hist.join(centre, "measure", "left").select(
        "measure", "bin", "lower", "upper", "count", "mean", "median")


def bill_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of totals and tips with each measure's mean and median."""
    return histogram(bills(spark, data_dir), bins)


def linear_fit(df: DataFrame) -> DataFrame:
    return paired_stats(df, "total_bill", "tip").select("n", "slope", "intercept", "r2")


def tip_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of tip on total bill with its R²."""
    return linear_fit(bills(spark, data_dir))


def predictions(line: DataFrame, new_bills: list[float]) -> DataFrame:
    spark = line.sparkSession
    amounts = spark.createDataFrame([(float(b),) for b in new_bills], "total_bill double")
    s = scalars(line.select("slope", "intercept"))
    return amounts.select("total_bill", (s["intercept"] + s["slope"] * F.col("total_bill")).alias("predicted_tip"))


def tip_predictions(spark: SparkSession, data_dir: str, new_bills: list[float] | None = None) -> DataFrame:
    """Tips predicted by the fitted line for new bill amounts."""
    return predictions(tip_linear_fit(spark, data_dir), new_bills or NEW_BILLS)


def bill_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median of totals and tips in one bounded-error pass."""
    long = _long(bills(spark, data_dir).select("bill_id", *MEASURES))
    return approx_quantiles(long, "measure", "value", [0.25, 0.5, 0.75], accuracy).select(
        "measure", F.col("p").cast("double"), F.col("value").cast("double"))


def tip_regression_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlation, variances, outlier count, the fitted line, its R² and eight predictions.

    Lands the per-bill z-scores, the ECDF and the histogram tables under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "tip_regression")
    df = bills(spark, data_dir).select("bill_id", *MEASURES)
    z = write_and_read(with_zscores(df, MEASURES), f"{out}/bill_zscores")
    write_and_read(ecdf(df), f"{out}/bill_ecdf")
    write_and_read(histogram(df), f"{out}/bill_histogram")
    stats = df.agg(F.var_samp("total_bill").alias("var_total_bill"), F.var_samp("tip").alias("var_tip"))
    n_out = z.agg(F.count_if((F.abs(F.col("total_bill_z")) > 3) | (F.abs(F.col("tip_z")) > 3))
                  .cast("double").alias("outlier_rows"))
    fit = paired_stats(df, "total_bill", "tip")
    preds = [(f"pred_{b:g}", F.col("intercept") + F.col("slope") * F.lit(b)) for b in NEW_BILLS]
    more = {**scalars(stats), **scalars(n_out)}
    rows = [("pearson_r", F.col("r")), ("var_total_bill", more["var_total_bill"]), ("var_tip", more["var_tip"]),
            ("outlier_rows", more["outlier_rows"]), ("slope", F.col("slope")),
            ("intercept", F.col("intercept")), ("r2", F.col("r2")), *preds]
    return fit.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("statistic"), v.cast("double").alias("value")) for name, v in rows])))
