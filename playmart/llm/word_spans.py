"""Column expressions for tokenizing text and manipulating word spans. Positions are zero-based; ends are exclusive.

``separators`` is the body of a regex character class, and a word is a run of non-separator characters.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_prepend,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim. The pattern skips single spaces, the common case."""
    return trim(regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "))


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by the ``(start, end)`` spans, which must be non-empty."""
    positions = transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    return sort_array(array_distinct(flatten(positions)))


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into maximal contiguous ``(start, end)`` spans."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast("array<struct<start: int, end: int>>")


def total_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(text: Column, separators: str, spans: Column) -> Column:
    """Remove sorted, disjoint word spans from text, including each removed word's trailing separators."""

    def keep_uncovered_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    prefix = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(
        size(spans) > 0,
        concat_ws("", prefix, _evaluate_once(tokens, keep_uncovered_tokens)),
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]
