"""Gaussian naive Bayes: per-class parameters from one group-by, scoring as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GaussianNB:
    features: tuple[str, ...]
    classes: tuple  # class labels, in tie-break order
    priors: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    variances: tuple[tuple[float, ...], ...]

    def log_scores(self) -> list[Column]:
        """Per class: ln(prior) - 0.5 * sum(ln(2*pi*var) + (x - mean)^2 / var)."""
        out = []
        for prior, mu, var in zip(self.priors, self.means, self.variances):
            s = F.lit(math.log(prior))
            for f, m, v in zip(self.features, mu, var):
                s = s - F.lit(0.5) * (F.lit(math.log(2 * math.pi * v)) + (F.col(f) - F.lit(m)) ** 2 / F.lit(v))
            out.append(s)
        return out

    def predict(self, df: DataFrame, label: str = "predicted", probability: str = "probability_pct") -> DataFrame:
        """Add the likeliest class (ties to the earlier class) and 100 × its posterior."""
        scores = F.array(*self.log_scores())
        best = F.array_max(F.col("__s"))
        idx = F.array_position(F.col("__s"), best)
        labels = F.array(*[F.lit(c) for c in self.classes])
        denom = F.aggregate(F.col("__s"), F.lit(0.0), lambda acc, s: acc + F.exp(s - best))
        return (df.withColumn("__s", scores)
                .withColumn(label, F.element_at(labels, idx.cast("int")))
                .withColumn(probability, F.lit(100.0) / denom)
                .drop("__s"))


def fit_gaussian_nb(df: DataFrame, features: Sequence[str], label: str, smoothing: float = 1e-9) -> GaussianNB:
    """Priors n_c / n, class means and population variances, each variance plus ``smoothing``
    times the largest overall feature variance.  Classes are ordered by label."""
    feats = list(features)
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(feats)],
        *[F.var_pop(f).alias(f"v_{i}") for i, f in enumerate(feats)])
    overall = df.agg(*[F.var_pop(f).alias(f"v_{i}") for i, f in enumerate(feats)]).first()
    eps = smoothing * max(float(overall[f"v_{i}"] or 0.0) for i in range(len(feats)))
    rows = sorted(per_class.collect(), key=lambda r: r[label])
    total = sum(r["__n"] for r in rows)
    return GaussianNB(
        tuple(feats), tuple(r[label] for r in rows), tuple(r["__n"] / total for r in rows),
        tuple(tuple(float(r[f"m_{i}"]) for i in range(len(feats))) for r in rows),
        tuple(tuple(float(r[f"v_{i}"]) + eps for i in range(len(feats))) for r in rows))
