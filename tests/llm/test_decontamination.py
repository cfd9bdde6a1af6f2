"""Benchmark passages in documents, against a plain loop over all windows."""

import re

import pytest
from pyspark.sql import functions as F

from tablelab.llm import decontamination
from tablelab.llm.decontamination import contaminated_documents, find_leaks, remove_leaks

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made up for the tests: a long item, one that shares its start, short ones, one without words, repeated ids.
ITEMS = [(1, "Which of these rivers, if any, flows north past the Old mill at dawn?"), (2, "Which of these rivers, if any, flows north past the new bridge"),
         (10, "été 日本語 Zürich"), (3, "?!"), (4, None), (None, "nameless item of six words"), (10, "blue whale"), (5, "blue")]


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(texts, items, n):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(len(words) - min(n, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if (items_here := windows.get(tuple(words[i:i + length]))) is not None:
                    hit.update(range(i, i + length))
                    found |= items_here - {None}
        yield len(words), hit, found


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(*item, "x") for item in ITEMS], "item_id long, text string, passage string")


@pytest.fixture(scope="module")
def texts(sample):
    long = ITEMS[0][1]
    return [*sample[:60], long, long.upper().replace(" ", " - ") + " " + long, f"so: {long[6:]} and blue. Blue whale blue", "ÉTÉ 日本語 zürich",
            "été 日本語 zürich.", "Nameless item, of six words", "blue " * 2000, "x" + long, *[long] * 3]


@pytest.mark.parametrize("n", [1, 4, 10])
@pytest.mark.parametrize("limit", [decontamination.BROADCAST_BYTES, 0])
def test_leaks(corpus, texts, benchmark, n, limit, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    got = find_leaks(corpus(texts), benchmark, n).orderBy("document.doc_id").collect()
    for row, (count, hit, found) in zip(got, leaks(texts, ITEMS, n), strict=True):
        covered = [i for span in row.spans for i in range(span.start, span.end)]
        assert (row.n_words, row.n_hit, covered, sorted(row["items"])) == (count, len(hit), sorted(hit), sorted(found))


def test_removal(spark, benchmark):
    """Passages go, with what follows them up to the next word; mostly copied documents go; others stay as they are."""
    item = ITEMS[0][1]
    docs = spark.createDataFrame([("a  b, " + "c " * 20 + item + "\n d!", 7, 1), (item, 7, 2), (None, None, 3), ("", 7, 4), (" No\tmatch ", 7, 4)],
                                 "text string, doc_id long, row int")
    assert sorted(map(tuple, remove_leaks(docs, benchmark).collect()), key=str) == sorted(
        [("a  b, " + "c " * 20 + "d!", 7, 1), (None, None, 3), ("", 7, 4), (" No\tmatch ", 7, 4)], key=str)


def test_empty_tables(corpus, benchmark):
    docs = corpus(["Blue whale", "red"])
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in find_leaks(docs, benchmark.limit(0)).collect()] == [0, 0]


def test_registered_job(spark, tiny):
    rows = {r.doc_id: r for r in contaminated_documents(spark, tiny).collect()}
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", F.col("text")).collect()
    expected = leaks([d.text for d in docs], items, 10)
    for doc, (count, hit, found) in zip(docs, expected, strict=True):
        row = rows.pop(doc.doc_id)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (count, len(hit), len(found), bool(hit))
    assert not rows
