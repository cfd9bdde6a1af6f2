"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with the columns of the
documents table; the last returns the packed pieces.  What a stage returns is written to the
session's shared folder before the next reads it, so a lost executor costs a re-read at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.mixing import mix_sources, text_hash
from tablelab.llm.packing import pack_documents
from tablelab.llm.private_data import find_private_data, redact
from tablelab.llm.quality import quality_report
from tablelab.llm.similar_documents import similar_documents
from tablelab.llm.texts import documents
from tablelab.llm.tokens import tokenizer_file
from tablelab.operators.rows import materialize


def whole(docs: DataFrame) -> Column:
    """A row's columns as one, so that no name of theirs meets one that an operator uses."""
    return F.struct(*docs.columns).alias("document")


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` in ``document`` with a new text and its length, for which it is computed once."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return rows.select("document", text.alias("text")).select(*[new.get(c, F.col("document")[c]).alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, a null or empty text among them, and failing lines
    from the others.  Repeated rows are judged alike."""
    kept = quality_report(docs.select("text", whole(docs))).filter("kept")
    return with_text(kept, F.col("clean_text"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the lowest doc_id.

    Rows are grouped by a number of their own, since a doc_id can be missing or come twice.  A text
    without words is like no other.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), whole(docs)), "numbered")
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    kept = rows.select("row", "document.doc_id").join(groups, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; a null text becomes an empty one.  Rows are told apart by
    doc_id and text, so what one says never changes another."""
    found = find_private_data(docs.select("doc_id", "text", whole(docs)))
    return with_text(found, redact(F.coalesce("text", F.lit("")), F.col("spans")), docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares.  Rows equal in doc_id, source
    and text are taken together; those without words go."""
    document = ["doc_id", "source", "text_hash"]
    copies = mix_sources(docs).filter("copies > 0").select(F.struct(*document).alias("key"), "copies")
    rows = docs.select(F.struct("doc_id", "source", text_hash()).alias("key"), whole(docs))
    repeated = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return rows.join(copies, "key").select("document", repeated.alias("copy")).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; a null text counts as empty."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("private data", private_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
