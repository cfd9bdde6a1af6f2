"""The pipeline as a whole, on made-up documents with odd rows and with columns named like those of the operators."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

EXTRA = ["row_id", "row", "terms", "id", "s", "copies", "copy", "found", "spans", "n_words", "document", "key", "kept", "text_hash"]
SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA)


def prose(name, sentences=12):
    return "\n".join(f"Then{i} the {name}{i} told mary{i} of {name}dogs{i} and {name}cats{i}, which{i} sat there{i}." for i in range(sentences))


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, None, *[f"{name} {k}" for name in EXTRA]) for k, (i, text, source) in enumerate(rows)], SCHEMA).repartition(3)


ROWS = [(1, prose("ash"), "a"), (2, prose("ash") + "\nOne more line was added to this copy.", "a"), (3, prose("elm"), None), (3, prose("oak"), "b"),
        (None, prose("fir"), "b"), (None, prose("fir"), "b"), (None, prose("yew") + "\nWrite to a.b@mail.example at once, said the miller.", "b"),
        (7, None, "a"), (8, "", None), (9, "short", "c"), (10, "spam " * 300, "c"), (11, prose("long", 900), "c")]


def test_stages_keep_columns(spark):
    """Each stage on the rows that the one before kept; what they decide takes effect."""
    docs, sizes = table(spark, ROWS), []
    for name, stage in STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == columns
        for row in docs.collect():
            number = row.terms.removeprefix("terms ")
            assert all(row[extra] == f"{extra} {number}" for extra in EXTRA), name
            assert row.n_chars in (None, len(row.text))
        sizes.append({int(row.terms.removeprefix("terms ")) for row in docs.collect()})
    assert sizes[0] == {0, 1, 2, 3, 4, 5, 6, 11}
    assert len(sizes[1]) == 6 and {0, 2, 3, 6, 11} < sizes[1]
    assert sizes[2] == sizes[1] and sizes[3] <= sizes[2]
    assert not docs.filter("text like '%mail.example%'").count()


@pytest.mark.parametrize("rows", [ROWS, []])
def test_whole_run(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(packed) == bool(rows) and all(0 < row.length and row.offset + row.length <= 1024 for row in packed)
