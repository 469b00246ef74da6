"""Strictly parse landed JSON lines into typed columns, entirely within the JVM.

Spark's JSON reader is too permissive for ingestion validation. It matches keys case-sensitively, coerces
numbers to strings, and ignores anything after the first value. Two steps make parsing strict:

* Every string in a line, including keys, is prefixed with a marker. After the line is parsed
  as a map of strings, the marker still distinguishes ``"7"`` from ``7``.
* The line is wrapped in an array, followed by a sentinel object with an unmarked key that no input
  can produce. The sentinel is parsed as the second element only if the line held exactly one value.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    isnan,
    isnull,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from playmart.sources.schemas import PLAY

_STRING_MARKER = "~"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(
    raw_df: DataFrame,
    schema: StructType = PLAY,
    required: Sequence[str] = ("game_id", "play_id", "season"),
) -> DataFrame:
    """Parse ``raw_line``, appending ``reject_reason`` and the string, double and int columns of ``schema``.

    Keys are matched case-insensitively (ASCII only) and unknown keys are ignored. String columns accept
    only strings. Numeric columns accept numbers, quoted numbers and ``"NaN"``, which becomes null.
    Rejected lines have nulls in all schema columns and get the first reason that applies:

    * ``malformed``: not exactly one standard JSON object
    * ``name_collision``: two top-level keys are equal ignoring case
    * ``bad_type``: a value is invalid for its column's type
    * ``missing_key``: a ``required`` column is null
    """
    string_columns, double_columns, int_columns = (
        [field.name for field in schema if isinstance(field.dataType, data_type)]
        for data_type in (StringType, DoubleType, IntegerType)
    )
    column_exprs = {
        name: f"substring(_texts[{i}], 2)" for i, name in enumerate(string_columns)
    }
    column_exprs |= {name: f"_doubles[{i}]" for i, name in enumerate(double_columns)}
    column_exprs |= {
        name: f"try_cast(_integers[{i}] AS int)" for i, name in enumerate(int_columns)
    }

    is_single_value = "size(_items) = 2 AND map_contains_key(get(_items, 1), 'end')"
    has_unique_keys = "_names = array_distinct(_names)"
    lowercase_keys = transform(
        map_keys("_object"),
        lambda key: translate(key, string.ascii_uppercase, string.ascii_lowercase),
    )
    has_bad_type = (
        exists("_texts", lambda token: ~token.startswith(_STRING_MARKER))
        | exists("_doubles", isnan)
        | exists(
            "_integers",
            lambda number: isnan(number) | ~number.eqNullSafe(number.try_cast("int")),
        )
    )
    reject_reason = (
        when(isnull("_object"), "malformed")
        .when(isnull("_fields"), "name_collision")
        .when(has_bad_type, "bad_type")
        .when(
            expr(
                " OR ".join(f"{column_exprs[name]} IS NULL" for name in required)
                or "false"
            ),
            "missing_key",
        )
    )
    return (
        raw_df.withColumn("_items", _parse_with_sentinel(col("raw_line")))
        .withColumn("_object", expr(f"if({is_single_value}, _items[0], NULL)"))
        .withColumn("_names", lowercase_keys)
        .withColumn(
            "_fields",
            expr(
                f"if({has_unique_keys}, map_from_arrays(_names, map_values(_object)), NULL)"
            ),
        )
        .withColumns(
            {
                "_texts": _extract_tokens(string_columns),
                "_doubles": transform(_extract_tokens(double_columns), _parse_number),
                "_integers": transform(_extract_tokens(int_columns), _parse_number),
            }
        )
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            *raw_df.columns,
            "reject_reason",
            *(
                f"if(reject_reason IS NULL, {column_exprs[name]}, NULL) AS {name}"
                for name in schema.names
            ),
        )
    )


def _parse_with_sentinel(line: Column) -> Column:
    marked_line = regexp_replace(line, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    json_array = concat(lit("["), marked_line, lit(',{"end":0}]'))
    return from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def _extract_tokens(field_names: Sequence[str]) -> Column:
    """Return an array of the fields' raw values. Strings keep their marker and missing fields are null."""
    lookups = ", ".join(f"_fields['{_STRING_MARKER}{name}']" for name in field_names)
    return expr(f"CAST(array({lookups}) AS array<string>)")


def _parse_number(token: Column) -> Column:
    """Parse a token as a double. Missing values and ``"NaN"`` become null; other non-numeric tokens become NaN."""
    quoted_number = regexp_extract(token, rf"^{_STRING_MARKER}({_JSON_NUMBER})\z", 1)
    # Spark returns a number that overflows a double as "Infinity", including the quotes.
    numeric_string = when(token.startswith(_STRING_MARKER), quoted_number).otherwise(
        btrim(token, lit('"'))
    )
    return when(
        token != f"{_STRING_MARKER}NaN",
        coalesce(numeric_string.try_cast("double"), lit(float("nan"))),
    )
