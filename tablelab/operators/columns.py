"""Column-shape operators: slices by position, arrays to named columns, OR filters, null
indicators and value replacement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Columns ``start:stop`` in table order (Python slice rules), e.g. all but id and label."""
    return df.select(*df.columns[start:stop])


def array_to_columns(df: DataFrame, array_col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Elements 0..k-1 of an array (or ML vector) column as named double columns."""
    field = df.schema[array_col].dataType
    arr = F.col(array_col)
    if field.typeName() == "vector":
        from pyspark.ml.functions import vector_to_array
        arr = vector_to_array(arr)
    return df.select(*keep, *[arr[i].cast("double").alias(n) for i, n in enumerate(names)])


def filter_any(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows for which at least one predicate is true (null counts as false)."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in predicates])
    return df.filter(cond)


def null_indicator(c: str) -> Column:
    """1 where the value is missing, else 0."""
    return F.col(c).isNull().cast("int")


def replace_values(c: str, mapping: Mapping, data_type: str = "string") -> Column:
    """Mapped values replaced, unmapped values passed through (cast to ``data_type``)."""
    pairs = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast(data_type)) for k, v in mapping.items()))
    return F.coalesce(F.try_element_at(pairs, F.col(c)), F.col(c).cast(data_type))
