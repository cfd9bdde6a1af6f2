"""Benchmark passages in training documents: find every occurrence, and cut out the passages or drop the documents.

Benchmark texts are cut into windows of words.  Their hashes go to every task as a bit array of bounded
size, which rules out nearly all windows of the documents where they are read; the few others leave their
document and are compared word for word.  Everything is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.columns import let
from tablelab.llm.texts import documents
from tablelab.operators.rows import materialize

#: Words are runs of ASCII letters and digits and of any characters beyond ASCII; this is what lies between.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = BREAK.replace("[", "[^", 1)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to this many bytes of benchmark windows are broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 32_000_000
#: The bit array has 64 bits for each benchmark window, within these powers of two (4 MB at most).
BITS = (16, 25)


def normal_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)  # only ASCII, where lower() does the same much faster
    return F.array_remove(F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), BREAK), "")


def window_hash(words: Column, at: Column, n: Column | int) -> Column:
    """Hash of the first, the middle and the last of the ``n`` words from place ``at``: enough to rule a window out."""
    return F.xxhash64(F.get(words, at), F.get(words, at + F.floor(F.lit(n) / 2).cast("int")), F.get(words, at + n - 1))


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """Each distinct window of the benchmark texts: passage (its words), n (their number), hash and items."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).filter("size(words) > 0")
    length = F.least(F.lit(n), F.size("words"))
    windows = items.select("item_id", "words", length.alias("n"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    return windows.groupBy(F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("passage")).agg(
        F.first("n").alias("n"), F.first(window_hash(F.col("words"), F.col("at"), F.col("n"))).alias("hash"),
        F.collect_set("item_id").alias("items"))


def hash_bits(value: Column, bits: int) -> tuple[Column, Column]:
    """The two places of a hash in an array of ``bits`` bits."""
    return F.pmod(value, F.lit(bits)), F.pmod(F.shiftright(value, 32), F.lit(bits))


def bit_array(hashes: DataFrame, bits: int) -> Column:
    """A scalar array of ``bits`` bits, 64 to an entry, with those of each value of the column ``hash`` set."""
    bit = F.col("bit")
    ones = hashes.select(F.explode(F.array(*hash_bits(F.col("hash"), bits))).alias("bit")).groupBy(F.shiftright(bit, 6).alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))).alias("ones"))
    every = hashes.sparkSession.range(bits // 64).join(ones, "id", "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("ones", F.lit(0)).alias("ones")))).alias("a")).select("a.ones").scalar()


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where documents hold ``n`` consecutive words of a benchmark text, or all words of a shorter one.

    ``docs`` has a text, ``benchmark`` item_id and text.  Returns a row for each row of ``docs``: document
    (a struct of its columns ``keep``), n_words, n_hit (words within any occurrence), spans (their places
    as word numbers, end exclusive, merged where they touch) and items (ids of the benchmark texts found).
    Punctuation, white space and the case of A-Z don't matter.  A null or wordless text, on either side,
    matches nothing; repeated rows are judged each for itself; an item without an id counts as found, but
    is not listed.
    """
    windows = materialize(benchmark_windows(benchmark, n), "benchmark_windows")
    count, size = windows.agg(F.count(F.lit(1)), F.sum(F.length("passage") + 16 * F.size("items") + 32)).first()
    lengths = sorted(row.n for row in windows.select("n").distinct().collect())
    bits = 2 ** min(max((64 * count).bit_length(), BITS[0]), BITS[1])

    def suspects(words: Column, length: int) -> Column:
        def is_known(at: Column) -> Column:
            one, two = (lambda value, i=i: F.getbit(F.get("known", F.shiftright(hash_bits(value, bits)[i], 6).cast("int")), (
                hash_bits(value, bits)[i] % 64).cast("int")) == 1 for i in (0, 1))
            return let(window_hash(words, at, length), lambda value: one(value) & two(value))

        starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, is_known), lambda at: F.struct(
            at.alias("start"), (at + length).alias("end"), F.array_join(F.slice(words, at + 1, length), " ").alias("passage")))

    none = F.array().cast("array<struct<start:int,end:int,passage:string>>")
    texts = docs.select(F.struct(*keep).alias("document"), "text", bit_array(windows, bits).alias("known"))
    scanned = materialize(texts.select(
        F.monotonically_increasing_id().alias("row"), "document", let(normal_words(F.col("text")), lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.concat(none, *[suspects(words, length) for length in lengths]).alias("suspects"))).alias("found")), "scanned")

    found = windows.select("passage", "items")
    hits = scanned.select("row", F.inline("found.suspects")).join(
        F.broadcast(found) if (size or 0) <= BROADCAST_BYTES else found, "passage")
    earlier = Window.partitionBy("row").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    merged = hits.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    leaks = merged.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return scanned.select("row", "document", "found.n_words").join(leaks, "row", "left").select(
        "document", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast(dict(found.dtypes)["items"])).alias("items"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what follows each of them up to the next word."""
    def kept(pieces: Column, bounds: Column) -> Column:
        return F.flatten(F.transform(bounds, lambda span, i: F.slice(
            pieces, span["end"] + 1, F.coalesce(F.get(bounds, i + 1)["start"], F.size(pieces)) - span["end"])))

    edge = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
    gaps = F.split(text, WORD, -1)
    pieces = let(gaps, lambda gap: F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word, i: F.concat(word, F.get(gap, i + 1))))
    rest = F.concat(F.get(gaps, F.lit(0)), let(pieces, lambda p: F.array_join(kept(p, F.concat(edge, spans)), "")))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: they are cut out of the text, and a document goes if they
    hold more than ``max_share`` of its words.  Other rows and columns stay as they are."""
    found = find_leaks(docs, benchmark, n, docs.columns).filter(F.col("n_hit") <= max_share * F.col("n_words"))
    return found.select(*[(without_spans(F.col("document.text"), F.col("spans")) if c == "text" else F.col("document")[c]).alias(c)
                          for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark, and a digest of the items found in it."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return find_leaks(documents(spark, data_dir), benchmark).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
