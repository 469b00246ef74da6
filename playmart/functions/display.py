"""Display formatting. Apply these last, after ranking and fitting on the unrounded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, rint, when


def display_round(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places by scaling, rounding half to even and scaling back.

    This matches pandas and NumPy. Spark's ``round`` and ``bround`` operate on the decimal
    representation instead and can give different results for values such as 0.0625 and 0.5015.
    """
    scale = 10**digits
    return rint(value * scale) / scale


def format_label(pattern: str, *values: Column) -> Column:
    """Format a printf-style label. If any value is null, return null instead of rendering the text "null"."""
    all_non_null = lit(True)
    for value in values:
        all_non_null &= value.isNotNull()
    return when(all_non_null, format_string(pattern, *values))
