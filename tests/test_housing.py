import os

import numpy as np
import pytest

from tablelab.functions import plain_decimal_text, text_prefix


def test_band_label_text(spark):
    df = spark.createDataFrame([(48100.0,), (325000.0,), (180000.5,), (12345678.9,)], "v double")
    got = [r.t for r in df.select(text_prefix(plain_decimal_text("v"), 8).alias("t")).collect()]
    assert got == ["48100.0", "325000.0", "180000.5", "12345678"]


def _check_fixed_point(rows, k):
    values = np.array([r.med_house_val for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = np.array([values[labels == c].mean() for c in range(k)])
    assert list(centres) == sorted(centres)
    dist = np.abs(values[:, None] - centres[None, :])
    own = dist[np.arange(len(values)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-6)
    return values, labels, centres


def test_constant_column_has_no_outliers(spark):
    from tablelab.operators.prepare import mask_outliers
    from tablelab.operators.profile import numeric_profile
    table = spark.createDataFrame([(0.1, float(i)) for i in range(343)], "same double, other double").repartition(7)
    assert mask_outliers(table, ["same", "other"]).filter("same is null").count() == 0
    assert {r.column_name: r.outlier_cells for r in numeric_profile(table, ["same", "other"]).collect()} == {"same": 0, "other": 0}
