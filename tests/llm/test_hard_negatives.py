"""Hard negatives against a plain loop over all pairs."""

import math

import numpy as np
import pytest

from tablelab.llm import hard_negatives as mining
from tablelab.llm.hard_negatives import embedding_negatives, exact_scores, hard_negatives

LONG = np.iinfo(np.int64)


@pytest.mark.parametrize("size", [1, 3, 300, 2**20, 2**31, 2**62])
def test_scores_are_exact(size):
    numbers = np.random.default_rng(size % 97)
    a, b = numbers.integers(-size, size, (7, 9)), numbers.integers(-size, size, (11, 9))
    products = a.astype(object) @ b.astype(object).T
    assert exact_scores(a, b).tolist() == np.clip(products, LONG.min, LONG.max).tolist()


def expected(rows, every, positives, negatives, percent):
    for i, label, vector in rows:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), j, name) for j, name, other in rows if j != i)
        for p, j, _ in [x for x in scores if x[2] == label][:positives]:
            hard = [x for x in scores if x[2] != label and percent * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            yield from ((i, j, k, x[1], -p, -x[0]) for k, x in enumerate(hard, 1))


@pytest.mark.parametrize("block, strip", [(8192, 256), (20, 3)])
def test_negatives(spark, block, strip, monkeypatch):
    """With many ties, equal vectors, repeated rows, vectors of other lengths and nulls."""
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "STRIP", strip)
    numbers = np.random.default_rng(3)
    rows = [(i, int(numbers.integers(3)), numbers.integers(-2, 4, 5).tolist()) for i in range(150)]
    rows += [(i, i % 2, [1, 2, 3, 1, 1]) for i in range(200, 240)] + [(300, 1, []), (301, 1, [3, 3]), (302, 9, [1] * 8)]
    odd = [(None, 1, [1, 1]), (400, None, [1, 1]), (410, 1, None), (420, 1, [None, 1]), *rows[:50], (210, 5, [9] * 5)]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "id long, label long, vector array<long>, a string").repartition(4)
    got = hard_negatives(table, table.filter("id % 10 = 0"), 4, 3, 70).collect()
    assert len(got) > 100 and sorted(map(tuple, got)) == sorted(expected(rows, 10, 4, 3, 70))


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert embedding_negatives(table).count() == 0


def test_embeddings(spark, tiny):
    table = spark.read.parquet(f"{tiny}/embeddings.parquet")
    odd = spark.createDataFrame([(900000, [float("nan")] * 64, 1), (900100, [float("inf")] * 64, 1)], table.schema)
    rows = [(r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in table.collect()]
    got = embedding_negatives(table.union(odd), every=20).collect()
    assert got and sorted(map(tuple, got)) == sorted(expected(rows, 20, 5, 5, 80))
