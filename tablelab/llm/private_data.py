"""Personal data: identifiers found by pattern, and terms that give them away.

Masking an e-mail address or a number is not enough if a name or code beside it only ever occurs
with that one: whoever knows the term can look the identifier up elsewhere.  How much a term t
tells about an identifier e is their pointwise mutual information over the lines of the corpus;
t discloses e if that reaches a set share of all the information in e, -log p(e).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.columns import found_spans, let, total
from tablelab.llm.texts import SPACE, documents
from tablelab.operators.rows import materialize

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = "A-Za-z0-9._%+-"
#: Each pattern finds the leftmost longest matches in one pass over a text of any length: a match
#: starts where a run of its characters starts (or where the match before ended), and gives
#: nothing back.  Most places of a text hold no digit, so patterns of numbers look for one first and
#: only then at what stands before it.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must have for a kind to be looked for.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: A word of three characters or more, without marks at its ends.
TERM = rf"[\p{{L}}\p{{N}}][^{SPACE}]+[\p{{L}}\p{{N}}]"
_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    def share(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value).cast("bigint")

    return total(F.transform(F.split(F.reverse(digits), ""), share)) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """The checks on a match that its pattern leaves open."""
    digits = F.translate(value, " ().-+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifier_spans(text: Column) -> Column:
    """Identifiers in a text as an array of (start, kind, end, value), in that order; ``kind`` is
    a place in ``KINDS``."""
    none = F.array().cast(f"array<{_SPAN}>")

    def of(kind: str) -> Column:
        found = F.filter(found_spans(text, PATTERNS[kind]), lambda s: holds(kind, s["value"]))
        spans = F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
        needed = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else F.lit(True)
        return F.when(needed, spans).otherwise(none).cast(f"array<{_SPAN}>")

    return F.array_sort(F.concat(*map(of, PATTERNS)))


def replace_spans(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``by(span, at)`` in place of each span, ``at`` being where the spans before it end.

    The pieces are joined once at the end, so a text with many spans is not copied for each.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    cut = F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["pieces"], F.array(
            F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), by(s, done["at"]))).alias("pieces")))
    return let(cut, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def blank(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of each span, so that all other places stay."""
    return replace_spans(text, spans, lambda s, at: F.repeat(F.lit(" "), F.greatest(s["end"], at) - F.greatest(s["start"], at)))


def disclosing_terms(marked: DataFrame, holders: DataFrame, threshold: float) -> DataFrame:
    """Terms to remove, as row (what tells texts apart) and a (start, kind, end, value) span, which can
    come more than once.

    ``marked`` has row, text and ``found``, the identifiers; ``holders`` are its rows that have some.
    The unit of co-occurrence is a line without its identifiers, so a name counts even if the
    address beside it contains it.  A term (a word with a letter, of three characters or more, in
    lower case without marks at its ends) is removed beside an identifier, on however few lines that
    is, if PMI >= ``threshold`` x -log p(identifier).
    """
    def terms(line: Column) -> Column:
        words = F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0)))
        return F.filter(words, lambda w: w.rlike(r"\p{L}"))

    rest = F.when(F.size("found") > 0, blank(F.col("text"), F.col("found"))).otherwise(F.col("text")).alias("text")
    # Lines with identifiers: where each starts, and what else it holds.
    places = F.array_distinct(F.transform("found", lambda s: F.struct(
        s["value"].alias("identifier"),
        (s["start"] - F.length(F.substring_index(F.substring(F.col("text"), F.lit(1), s["start"]), "\n", -1))).alias("line_start"))))
    lines = materialize(holders.select("row", "found", rest).select("row", "text", F.explode(places).alias("place")).select(
        "row", "place.*", F.substring_index(F.substring(F.col("text"), F.col("place.line_start") + 1, F.length("text")), "\n", 1).alias("line")),
        "identifier_lines")
    pairs = lines.select("identifier", F.explode(terms(F.col("line"))).alias("term")).groupBy("identifier", "term").agg(
        F.count(F.lit(1)).alias("both"))
    identifiers = lines.groupBy("identifier").agg(F.count(F.lit(1)).alias("with_identifier"))
    corpus = marked.select(rest).select(F.explode(F.split("text", "\n")).alias("line"))
    counts = corpus.select(F.explode(terms(F.col("line"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    n = marked.select(F.explode(F.split("text", "\n"))).agg(F.count(F.lit(1))).scalar()
    information = F.log(n / F.col("with_identifier"))
    pmi = F.log(n * F.col("both") / (F.col("with_identifier") * F.col("with_term")))
    disclosing = pairs.join(identifiers, "identifier").join(counts, "term").filter(
        (information > 0) & (pmi >= threshold * information)).select("identifier", "term")
    # The places of such a term in the lines of its identifier, as whole words in any case.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])\Q"), F.col("term"), F.lit(r"\E(?![\p{L}\p{N}])"))
    return lines.join(disclosing, "identifier").select(
        "row", "line_start", F.explode(found_spans(F.col("line"), pattern)).alias("s")).select(
        "row", F.struct((F.col("line_start") + F.col("s.start")).alias("start"), F.lit(KINDS.index("term")).alias("kind"),
                           (F.col("line_start") + F.col("s.end")).alias("end"), F.col("s.value").alias("value")).alias("span"))


def find_private_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Adds ``found`` (identifiers) and ``spans`` (identifiers and disclosing terms) to ``docs``, in place of
    columns of these names: arrays of (start, kind, end, value) in order, places in code points, ends exclusive.

    At a ``threshold`` of 1 a single use elsewhere would clear a term.  At 0.8, one that occurs
    beside a single identifier may be on up to the fifth root of the number of lines.

    A null text counts as empty and has no spans.  Rows without a doc_id, or with the same one, are
    told apart by their texts.  Everything is column expressions, grouping and joins.
    """
    row = F.struct("doc_id", F.xxhash64("text")).alias("row")
    marked = docs.select(row, "text", identifier_spans(F.coalesce(F.col("text"), F.lit(""))).alias("found"))
    # Written, as their identifiers serve twice: to find terms, and in the result.
    holders = materialize(marked.filter(F.size("found") > 0), "identifiers")
    spans = holders.select("row", F.explode("found").alias("span")).union(disclosing_terms(marked, holders, threshold))
    spans = spans.distinct().groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    # Documents without identifiers have no terms to remove either.
    spans_or_none = F.coalesce("spans", F.array().cast(f"array<{_SPAN}>"))
    return docs.select(F.struct(*docs.columns).alias("document"), row).join(spans, "row", "left").select(
        *[F.col("document")[c].alias(c) for c in docs.columns if c not in ("found", "spans")],
        F.filter(spans_or_none, lambda s: s["kind"] != KINDS.index("term")).alias("found"), spans_or_none.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind, such as ``<email>``; where spans overlap,
    what the first covers is not written again."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    return replace_spans(text, spans, lambda s, at: F.when(s["start"] >= at, F.get(names, s["kind"])).otherwise(""))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    found = find_private_data(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
