"""The Merkle manifest against a plain construction of its trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablelab.llm import manifest
from tablelab.llm.manifest import build_manifest, check_rows, fold, row_digest

SCHEMA = "doc_id long, lang string, text string, tree int, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    trees = [levels([leaf_of(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))]) for g in sorted(groups)]
    top = levels([tree[-1][0] for tree in trees])
    for t, tree in enumerate(trees):
        for i, leaf in enumerate(tree[0]):
            beside = [level[at ^ 1] for nodes, place in ((tree, i), (top, t)) for k, level in enumerate(nodes[:-1])
                      if (at := place >> k) ^ 1 < len(level)]
            yield leaf, tree[-1][0], top[-1][0], digest(*beside)


def rows_of(sizes):
    rows = [(i * 7 % 1009, lang, f"text {i} é", i, "x") for lang, size in sizes.items() for i in range(size)]
    return rows + [(None, None, None, 1, "x"), (5, "de", "same", 1, "x"), (5, "de", "same", 2, "x"), (5, "de", "other", 3, "x")]


@pytest.mark.parametrize("span", [1, 3, 10])
@pytest.mark.parametrize("sizes", [{}, {"en": 1, "fr": 2}, {"en": 203, None: 33, "": 1, "ß": 64, "Z": 17}])
def test_manifest(spark, sizes, span, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", span)
    rows = rows_of(sizes)
    fields = [F.col("doc_id"), F.col("lang"), F.col("text")]
    got = check_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), fields, fields).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(expected(rows))
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(rows_of({"en": 40}), SCHEMA)
    found = F.when(F.col("tree") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    made = build_manifest(docs, row_digest(F.col("text")), keep=[F.col("tree"), row_digest(found).alias("found")])
    for row in made.withColumn("ok", fold(F.col("found"), F.col("path")) == F.col("root")).collect():
        assert row.ok == (row.tree % 5 != 0)


def test_single_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "a", 1, "x")], SCHEMA)
    fields = [F.col("text")]
    row, = check_rows(docs, fields, fields).collect()
    assert row.leaf == row.subroot == row.root == digest("1:a") and row.proof_sha256 == digest("")
    assert check_rows(docs.limit(0), fields, fields).count() == 0
