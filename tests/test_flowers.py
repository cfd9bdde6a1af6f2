import math
import os

import numpy as np

from tablelab.operators.bayes import fit_gaussian_nb
from tablelab.plans import flowers as FL
from tablelab.plans import flowers_sql as S
from tests.oracle import assert_matches


def test_codes_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_matches(FL.flower_species_codes(spark, odd), S.FLOWER_SPECIES_CODES_SQL, odd)


def _numpy_pca(spark, data_dir):
    rows = FL.complete_flowers(spark, data_dir).select("flower_id", *FL.MEASURES).collect()
    ids = np.array([r[0] for r in rows])
    x = np.array([[float(v) for v in r[1:]] for r in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    order = np.argsort(vals)[::-1][:2]
    axes = vecs[:, order]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    return ids, xc @ axes, x, rows


def test_pca_matches_numpy(spark, sf001):
    ids, expected, _, _ = _numpy_pca(spark, sf001)
    got = {r.flower_id: (r.pc1, r.pc2) for r in FL.flower_pca_scores(spark, sf001).collect()}
    assert len(got) == len(ids)
    for i, fid in enumerate(ids):
        assert np.allclose(got[fid], expected[i], atol=1e-8)
    pcs = np.array(list(got.values()))
    assert abs(pcs[:, 0].mean()) < 1e-9 and abs(pcs[:, 1].mean()) < 1e-9
    assert pcs[:, 0].var() >= pcs[:, 1].var()
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6


def test_centroid_projects_to_origin(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = FL.flower_pca_project_centroids(spark, odd).collect()
    overall = [r for r in rows if r.species is None][0]
    assert abs(overall.pc1) < 1e-9 and abs(overall.pc2) < 1e-9
    assert len(rows) == 4


def test_naive_bayes_small_case(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 2.0), (1, 4.0), (1, 6.0)], "c int, x double")
    model = fit_gaussian_nb(df, ["x"], "c")
    out = model.predict(spark.createDataFrame([(2.0,)], "x double")).first()
    assert out.predicted == 0 and abs(out.probability_pct - 98.2014) < 1e-3


def test_naive_bayes_matches_numpy(spark, sf001):
    scores, _ = FL.classify(FL.complete_flowers(spark, sf001))
    rows = scores.select("flower_id", "species", "pc1", "pc2").collect()
    x = np.array([[r.pc1, r.pc2] for r in rows])
    labels = np.array([r.species for r in rows])
    classes = sorted(set(labels))
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in classes:
        xc = x[labels == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        logp.append(math.log(len(xc) / len(x)) - 0.5 * (np.log(2 * np.pi * var) + (x - mu) ** 2 / var).sum(axis=1))
    logp = np.array(logp).T
    best = logp.argmax(axis=1)
    prob = 100 / np.exp(logp - logp.max(axis=1, keepdims=True)).sum(axis=1)
    got = {r.flower_id: r for r in FL.flower_naive_bayes(spark, sf001).collect()}
    for i, r in enumerate(rows):
        g = got[r.flower_id]
        assert g.predicted_species == classes[best[i]]
        assert abs(g.probability_pct - prob[i]) < 1e-6


def test_species_report(spark, sf001):
    out = FL.flower_species_report(spark, sf001).collect()
    assert len(out) == 1
    r = out[0]
    assert abs(r.pc1) < 1e-9 and abs(r.pc2) < 1e-9
    assert 0 < r.probability_pct <= 100 and r.predicted_species in {"alba", "caerulea", "rubra"}
