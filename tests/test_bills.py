import os

import numpy as np
import pytest

from tablelab.operators.distribution import ecdf_points, exact_medians, paired_stats
from tablelab.operators.prepare import with_zscores
from tablelab.plans import bills as B
from tablelab.plans import bills_sql as S
from tests.oracle import assert_matches

CASES = [
    (B.bill_tip_stats, S.BILL_TIP_STATS_SQL),
    (B.bill_zscores, S.BILL_ZSCORES_SQL),
    (B.bill_outliers, S.BILL_OUTLIERS_SQL),
    (B.bill_ecdf, S.BILL_ECDF_SQL),
    (B.bill_histogram, S.BILL_HISTOGRAM_SQL),
    (B.tip_linear_fit, S.TIP_LINEAR_FIT_SQL),
    (B.tip_predictions, S.TIP_PREDICTIONS_SQL),
    (B.tip_regression_report, S.TIP_REGRESSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches(job(spark, odd), sql, odd)


def test_strict_outlier_bound(spark):
    nine_and_ten = spark.createDataFrame([(i, 0.0) for i in range(9)] + [(9, 10.0)], "id long, x double")
    z = with_zscores(nine_and_ten, ["x"]).filter("id = 9").first().x_z
    assert abs(z - 3.0) < 1e-12
    rows = [(i, 0.0) for i in range(9)] + [(9, 2.0), (10, 10.0)]
    z2 = with_zscores(spark.createDataFrame(rows, "id long, x double"), ["x"]).filter("id = 10").first().x_z
    assert abs(z2 - 3.0990) < 1e-3
    const = spark.createDataFrame([(1, 4.0), (2, 4.0)], "id long, x double")
    assert with_zscores(const, ["x"]).filter("x_z is not null").count() == 0


def test_ecdf_and_median_examples(spark):
    long = spark.createDataFrame([("a", i, v) for i, v in enumerate([5.0, 5.0, 7.0, 9.0])],
                                 "g string, id long, v double")
    assert [r.pct for r in ecdf_points(long, "g", "id", "v").orderBy("position").collect()] == [0, 25, 50, 75]
    assert exact_medians(long, "g", "v").first().median == 6.0


def test_line_example(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x double, y double")
    r = paired_stats(df, "x", "y").first()
    assert abs(r.slope - 0.6) < 1e-12 and abs(r.intercept - 2.2) < 1e-12 and abs(r.r2 - 0.6) < 1e-12
    assert abs(r.r - 0.774597) < 1e-6
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    c = paired_stats(const, "x", "y").first()
    assert c.slope is None and c.r2 is None and c.r is None


def test_approx_quantiles_rank_error(spark, sf001):
    df = B.bills(spark, sf001)
    out = B.bill_quantiles_approx(spark, sf001).collect()
    for measure in B.MEASURES:
        values = np.sort(np.array([r[0] for r in df.select(measure).dropna().collect()]))
        n = len(values)
        got = sorted((r.p, r.value) for r in out if r.measure == measure)
        assert [p for p, _ in got] == [0.25, 0.5, 0.75]
        assert [v for _, v in got] == sorted(v for _, v in got)
        for p, v in got:
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and min(abs(ranks / n - p)) <= 0.01
