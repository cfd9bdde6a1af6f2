"""Column expressions over the text of one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it, also inside
    lambda functions."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of numbers, 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def found_spans(text: Column, pattern: Column | str) -> Column:
    """Matches of a regular expression from left to right, as an array of (start, end, value).

    Places are in code points, the end exclusive.  The pieces between the matches tell where
    each match is; they are only cut out of texts that have one.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def places(found: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

        spans = F.aggregate(
            F.slice(pairs, 1, F.size(found)),
            F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda done, pair: let(done["at"] + F.length(pair["gap"]), lambda a: F.struct(
                (a + F.length(pair["value"])).alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    a.alias("start"), (a + F.length(pair["value"])).alias("end"),
                    pair["value"].alias("value")))).alias("spans"))),
            lambda done: done["spans"])
        return F.when(F.size(found) > 0, spans).otherwise(empty)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), places)
