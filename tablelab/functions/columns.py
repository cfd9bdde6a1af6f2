"""Column expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: Mapping) -> Column:
    """Value of ``c`` looked up in ``mapping``; values outside it (and null) give null."""
    if not mapping:
        return F.lit(None)
    pairs = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.try_element_at(pairs, _col(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last`` exactly as stored; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def threshold_status(value: str | Column, threshold: float = 0.6) -> Column:
    """'red' below ``threshold``, 'green' at or above it (null stays null)."""
    v = _col(value)
    return F.when(v < F.lit(threshold), F.lit("red")).when(v.isNotNull(), F.lit("green"))


def plain_decimal_text(value: str | Column, scale: int = 10) -> Column:
    """A number as plain decimal text with at least one digit after the point (48100.0, 0.25).

    Goes through a decimal so large or small doubles never turn into scientific notation.
    """
    text = _col(value).cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def text_prefix(text: str | Column, n: int) -> Column:
    """The first ``n`` characters; cuts, never rounds."""
    return F.substring(_col(text), 1, n)


def hash_unit(seed: int | str, key: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and a row key.

    The first 32 bits of ``md5('<seed>:<key>')``, divided by 2**32.  It depends only on the seed
    and the key, never on partitioning, row order or the other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
