"""Flower measurement jobs: species codes, two principal components, projection of new rows,
and Gaussian naive Bayes on the component scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.bayes import fit_gaussian_nb
from tablelab.operators.decomposition import PCAModel, fit_pca
from tablelab.operators.prepare import ordinal_dictionary
from tablelab.plans._io import write_and_read
from tablelab.session import run_dir
from tablelab.sources import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers with all four measurements present."""
    return read_table(spark, data_dir, "flowers").na.drop(subset=MEASURES)


def species_codes(df: DataFrame) -> DataFrame:
    counts = df.filter(F.col("species").isNotNull()).groupBy("species").agg(F.count(F.lit(1)).alias("flowers"))
    codes = ordinal_dictionary(df, "species", "code")
    return codes.join(counts, "species").select("species", "code", F.col("flowers").cast("bigint"))


def flower_species_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species text coded 0..k-1 in code-point order, with row counts; the dictionary."""
    return species_codes(read_table(spark, data_dir, "flowers"))


def pca_model(flowers: DataFrame) -> PCAModel:
    return fit_pca(flowers, MEASURES, k=2)


def flower_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flower's scores on the first two principal components."""
    flowers = complete_flowers(spark, data_dir)
    return pca_model(flowers).transform(flowers).select("flower_id", "pc1", "pc2")


def centroids(flowers: DataFrame) -> DataFrame:
    """Mean flower of each species, and the overall mean flower with a null species."""
    per_species = flowers.groupBy("species").agg(*[F.avg(c).alias(c) for c in MEASURES])
    overall = flowers.agg(*[F.avg(c).alias(c) for c in MEASURES]).select(
        F.lit(None).cast("string").alias("species"), *MEASURES)
    return per_species.unionByName(overall)


def flower_pca_project_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species mean flowers and the overall mean flower projected with the fitted components."""
    flowers = complete_flowers(spark, data_dir)
    model = pca_model(flowers)
    return model.transform(centroids(flowers)).select("species", "pc1", "pc2")


def classify(flowers: DataFrame):
    """PCA scores of every flower and the naive Bayes model fitted on them."""
    scores = pca_model(flowers).transform(flowers)
    return scores, fit_gaussian_nb(scores.filter(F.col("species").isNotNull()), ["pc1", "pc2"], "species")


def flower_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flower's likeliest species from its two component scores, with the confidence."""
    scores, nb = classify(complete_flowers(spark, data_dir))
    out = nb.predict(scores, "predicted_species", "probability_pct")
    return out.select("flower_id", "species", "predicted_species", "probability_pct")


def flower_species_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce to two components, fit naive Bayes, and classify the column-mean flower.

    Lands every flower's scores and predicted species under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "flower_report")
    flowers = complete_flowers(spark, data_dir)
    model = pca_model(flowers)
    scores = model.transform(flowers)
    nb = fit_gaussian_nb(scores.filter(F.col("species").isNotNull()), ["pc1", "pc2"], "species")
    write_and_read(nb.predict(scores, "predicted_species", "probability_pct")
                   .select("flower_id", "species", "pc1", "pc2", "predicted_species", "probability_pct"),
                   f"{out}/flower_scores")
    mean_flower = flowers.agg(*[F.avg(c).alias(c) for c in MEASURES])
    projected = model.transform(mean_flower)
    return nb.predict(projected, "predicted_species", "probability_pct").select(
        "pc1", "pc2", "predicted_species", "probability_pct")
