"""Principal components from one distributed covariance aggregate.

The d×d population covariance matrix is computed by a single Spark aggregate (d(d+1)/2
co-moments); only that small matrix reaches the driver for the eigen-decomposition.  Scores
are then plain column expressions, so projecting stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PCAModel:
    columns: tuple[str, ...]
    mean: tuple[float, ...]
    axes: tuple[tuple[float, ...], ...]  # one unit vector per component
    variances: tuple[float, ...]

    def score(self, i: int, source: dict[str, Column] | None = None) -> Column:
        """Column expression for component ``i`` of the centred columns."""
        cols = source or {c: F.col(c) for c in self.columns}
        terms = [(cols[c] - F.lit(m)) * F.lit(w) for c, m, w in zip(self.columns, self.mean, self.axes[i])]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def transform(self, df: DataFrame, names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
        return df.withColumns({n: self.score(i) for i, n in enumerate(names)})


def fit_pca(df: DataFrame, columns: Sequence[str], k: int = 2) -> PCAModel:
    """Centred (unscaled) principal components of rows with every column present.

    Each axis is signed so its largest-magnitude loading is positive.
    """
    cols = list(columns)
    rows = df.select(*cols).na.drop()
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    stats = rows.agg(*aggs).first()
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = stats[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(tuple(float(x) for x in v))
    return PCAModel(tuple(cols), tuple(float(stats[f"m{i}"]) for i in range(d)), tuple(axes),
                    tuple(float(values[i]) for i in order))
