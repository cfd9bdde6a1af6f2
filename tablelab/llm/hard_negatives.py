"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products, by Kronecker substitution: several candidates' components, made
non-negative by a bias, lie in separate bit fields of one wide integer, so that one multiplication per
component of the anchor serves them all; the fields then hold their scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.rows import materialize
from tablelab.session import ship_package

#: Rows on either side of what a task compares at once.
BLOCK = 8192
#: Anchors whose scores are in memory at once.
STRIP = 256
#: Integers that a double holds exactly; matrix products of doubles are many times faster than those of longs.
EXACT_BITS = 53
LONG = np.iinfo(np.int64)


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of longs; one outside the range of a long becomes its nearest end.

    Components so large that not even one score fits a double's exact integers are multiplied right too, but slowly.
    """
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low, base = int(anchors.min()), int(candidates.min())
    terms = anchors.shape[1]
    most = terms * (int(anchors.max()) - low) * (int(candidates.max()) - base)
    width = max(1, most.bit_length())
    fields = EXACT_BITS // width
    kind = float if fields else object  # beyond a double's range Python's own integers do the same
    fields = max(fields, 1)
    a = anchors.astype(object if kind is object else np.int64) - low
    c = np.zeros((-(-len(candidates) // fields) * fields, terms), a.dtype)
    c[:len(candidates)] = candidates.astype(a.dtype) - base
    packed = sum(c[i::fields] * 2**(width * i) for i in range(fields))
    products = a.astype(kind) @ packed.T.astype(kind)
    products = products if kind is object else products.astype(np.int64)
    biased = np.stack([(products >> width * i) & (2**width - 1) for i in range(fields)], 2).reshape(len(a), -1)[:, :len(candidates)]
    scores = biased + base * a.sum(1)[:, None] + low * c[:len(candidates)].sum(1)[None, :] + terms * low * base
    return scores if kind is float else np.clip(scores, LONG.min, LONG.max).astype(np.int64)


def vectors_of(table: pa.Table, terms: int) -> np.ndarray:
    """The vectors as rows of a matrix; missing last components are 0."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), terms), np.int64)
    matrix[np.arange(terms) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def compare(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """``pick(anchor, ids, labels, scores)`` for every anchor and each block of rows.

    Both sides are dealt into blocks by id, and a task takes one of each.  ``anchor`` is a dict of the
    anchor's columns; the others are arrays over the block's rows, in ascending order of id.
    """
    blocks = {side: -(-df.count() // BLOCK) or 1 for side, df in (("a", anchors), ("b", rows))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks[own]))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks[other] - 1).cast("bigint"))))

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        right, found = right.sort_by("id"), []
        terms = max([0, *(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right) if t.num_rows)])
        ids, labels, matrix = right["id"].to_numpy(), right["label"].to_numpy(), vectors_of(right, terms)
        for start in range(0, left.num_rows, STRIP):
            strip = left.slice(start, STRIP)
            scores = exact_scores(vectors_of(strip, terms), matrix)
            for anchor, row in zip(strip.drop(["vector"]).to_pylist(), scores):
                found += pick(anchor, ids, labels, row)
        return pa.Table.from_pylist(found, pa.schema(fields))

    fields = [(name, pa.int64()) for name in (part.split()[0] for part in schema.split(", "))]
    return dealt(anchors, "a", "b").groupBy("a", "b").cogroup(dealt(rows, "b", "a").groupBy("a", "b")).applyInArrow(task, schema)


def best(places: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of ``places`` by descending score, ties by place."""
    if len(places) > count:
        least = np.partition(scores[places], len(places) - count)[len(places) - count]
        places = np.append(places[scores[places] > least], places[scores[places] == least][:count])
    return places[np.argsort(-scores[places].astype(object), kind="stable")][:count]


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have id (long), label (long) and vector (array of longs); a score is the inner product of two
    vectors, with 0 for what the shorter one lacks.  Higher scores come first, ties by id.  Positives are an
    anchor's first ``positives`` other rows of its label.  For each of them, the first ``negatives`` rows of
    another label are returned that score from ``percent`` / 100 of it up to as much.  Rows with a null take
    no part.  Of rows with one id, the one that is lowest by label and vector counts.  Any number of equal
    vectors is fine: a task returns no more rows for an anchor than asked for.
    """
    ship_package(rows.sparkSession)

    def single(df: DataFrame, name: str) -> DataFrame:
        full = df.select("id", F.struct("label", "vector").alias("row")).filter(
            "id is not null and row.label is not null and row.vector is not null and not exists(row.vector, x -> x is null)")
        return materialize(full.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"), name)

    def nearest(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[dict]:
        places = best(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), scores, positives)
        return [{"anchor_id": anchor["id"], "positive_id": i, "positive_score": s} for i, s in zip(ids[places].tolist(), scores[places].tolist())]

    def below(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[dict]:
        others, out = labels != anchor["label"], []
        for positive in anchor["positives"]:
            most = positive["positive_score"]
            least = -(-percent * most // 100)
            if least <= most:
                places = best(np.flatnonzero(others & (scores >= max(least, LONG.min)) & (scores <= most)), scores, negatives)
                out += [{"anchor_id": anchor["id"], **positive, "negative_id": i, "negative_score": s}
                        for i, s in zip(ids[places].tolist(), scores[places].tolist())]
        return out

    rows, anchors = single(rows, "vectors"), single(anchors, "anchors")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = compare(anchors, rows, nearest, "anchor_id long, positive_id long, positive_score long").withColumn(
        "place", F.row_number().over(order)).filter(F.col("place") <= positives)
    asked = materialize(anchors.join(found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id"), "asked")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return compare(asked, rows, below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for embeddings (vec_id, label, embedding) whose vec_id is divisible by ``every``, against all.

    Components are rounded down to 1/256.  Rows with a null or a component that is no finite number take no part.
    """
    finite = embeddings.filter("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = finite.select(F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(rows, rows.filter(F.col("id") % every == 0))
