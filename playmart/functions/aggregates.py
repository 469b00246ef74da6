"""Aggregate expressions shared by the fact tables and analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return alias_expressions(**{column: f"sum(`{column}`)" for column in columns})


def max_columns(*columns: str) -> list[Column]:
    """Take the maximum of each column, keeping its name, to retain descriptive columns in an aggregation.

    Unlike ``first``, the result is deterministic when values differ within a group.
    """
    return alias_expressions(**{column: f"max(`{column}`)" for column in columns})


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``. Return null if no rows match."""
    return F.sum(when(condition, col(value_col)))


def ratio_of_sums(
    numerator: str, denominator: str, where: Column | None = None
) -> Column:
    """Return ``sum(numerator) / sum(denominator)``, optionally filtered by ``where``. Division by zero gives null."""
    if where is None:
        return try_divide(F.sum(numerator), F.sum(denominator))
    return try_divide(sum_if(where, numerator), sum_if(where, denominator))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the mean of ``value_col`` weighted by ``weight_col``. Weights of null values stay in the denominator."""
    return expr(f"try_divide(sum(`{value_col}` * `{weight_col}`), sum(`{weight_col}`))")


def argmax_label(label_col: str, value_col: str) -> Column:
    """Return ``label_col`` from the row with the largest ``value_col`` in the group.

    Null values rank last. Ties are broken by ascending label, with nulls last.
    """
    sort_key = f"struct(`{value_col}` IS NULL, 0 - `{value_col}`, `{label_col}` IS NULL, `{label_col}`)"
    return expr(f"min_by(`{label_col}`, {sort_key})")
