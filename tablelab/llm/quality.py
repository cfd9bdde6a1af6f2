"""Quality rules: clean documents line by line, then reject those that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.columns import let, total
from tablelab.llm.texts import SPACE, documents, has_word, word_count

SYMBOLS = "#*$%&|<>"
#: What a sentence, heading or list item of prose may end in.
LINE_END = r"""[.!?:;…。！？)"'”’»\]][\x20\x09-\x0D]*+$"""
#: Between the entries of a menu.
NAVIGATION = r"[|»›>•·]"
#: Phrases of notices that pages repeat.
BOILERPLATE = (r"(?i)all rights reserved|licensed under|released under|privacy policy|terms of (?:use|service)"
               r"|\bcookies?\b|\bjavascript\b|lorem ipsum|\bsubscribe\b|\bsign (?:in|up)\b|\blog ?in\b|share this")
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def count_characters(text: Column, characters: str) -> Column:
    """How many of ``characters`` (punctuation marks) a text has: what lies between them goes in
    whole runs, which is much faster than one by one."""
    marks = "".join(f"\\{c}" for c in characters)
    return F.length(F.regexp_replace(text, f"[^{marks}]++", ""))


def word_characters(text: Column) -> Column:
    """Length of a text without its white space."""
    return F.length(F.regexp_replace(F.replace(text, F.lit(" "), F.lit("")), r"[\x09-\x0D]++", ""))


def line_passes(line: Column, words: Column) -> Column:
    """Whether a line with ``words`` words is running text.

    It fails if over a fifth of its characters are punctuation marks, if it is a row of menu
    entries, or if it is short and either a notice or without an end mark.
    """
    return ~((count_characters(line, PUNCTUATION) * 5 > word_characters(line))
             | (F.size(F.split(line, NAVIGATION)) > F.greatest(F.lit(2), words / 4))
             | ((words <= 25) & line.rlike(BOILERPLATE))
             | ((words <= 10) & ~line.rlike(LINE_END)))


def repeated_window_words(words: Column, n: Column) -> Column:
    """How many of ``n`` words lie in 3-word windows that the text has twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeat sort them, to find the
    places of equal ones; a place then covers up to three words before the next.  What is sorted
    are plain numbers: the upper part of a hash, with the window's place as the lower part.
    """
    windows = F.when(n >= 3, F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0)).cast("int")), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))

    def places(hashes: Column) -> Column:
        n = F.size(hashes)
        upper = lambda h: F.shiftrightunsigned(h, 2)
        keys = F.sort_array(F.transform(hashes, lambda h, i: upper(h) - upper(h) % n + i))

        def same(p: Column, q: Column) -> Column:
            return F.coalesce(F.get(hashes, p) == F.get(hashes, q), F.lit(False))

        return let(F.transform(keys, lambda key: (key % n).cast("int")), lambda at: F.sort_array(F.filter(
            at, lambda p, i: same(p, F.get(at, i + 1)) | same(p, F.get(at, i - 1)))))

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))).cast("bigint")))

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), let(places(hashes), covered)).otherwise(F.lit(0).cast("bigint")))


def quality_report(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Judge every whole text; all in column expressions of the row, without a shuffle.

    Adds to ``docs``, replacing columns of the same name: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 50 words, or over half of them in repeated
    windows), lost_words (in lines that fail ``line_passes``), clean_text (the other lines) and
    kept (not base_failed, and at most ``max_lost`` of the words lost).  A null text has no
    words and is rejected; its clean_text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line: let(word_count(line), lambda k: F.struct(
        line.alias("line"), k.alias("n"), ((k == 0) | line_passes(line, k)).alias("passes"))))
    with_words = F.filter(F.split(text, "\n"), lambda line: has_word(line))
    measured = docs.withColumns({
        "word_chars": word_characters(text).cast("bigint"),
        "n_symbols": count_characters(text, SYMBOLS).cast("bigint"),
        "n_dup_lines": let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": let(F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
                              lambda words: repeated_window_words(words, F.size(words))),
        "cleaned": let(lines, lambda rows: F.struct(
            total(F.transform(rows, lambda row: row["n"])).alias("n"),
            total(F.transform(F.filter(rows, lambda row: ~row["passes"]), lambda row: row["n"])).alias("lost"),
            F.array_join(F.transform(F.filter(rows, lambda row: row["passes"]), lambda row: row["line"]), "\n").alias("text"))),
    })
    n = F.col("cleaned.n")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return measured.withColumns({
        "n_words": n,
        "base_failed": failed, "lost_words": F.col("cleaned.lost"), "clean_text": F.col("cleaned.text"),
        "kept": ~failed & (F.col("cleaned.lost") <= max_lost * n),
    }).drop("cleaned")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of all documents."""
    report = quality_report(documents(spark, data_dir).select("doc_id", "text"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_words")
