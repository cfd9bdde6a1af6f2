"""Column-level helpers built only from Spark SQL built-in functions (JVM-side, codegen-friendly)."""

from tablelab.functions.columns import (
    full_name,
    hash_unit,
    lookup,
    plain_decimal_text,
    text_prefix,
    threshold_status,
)

__all__ = ["full_name", "hash_unit", "lookup", "plain_decimal_text", "text_prefix", "threshold_status"]
