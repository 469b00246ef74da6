"""Window operations on ordered sequences that may be too long for one task.

A regular window sorts all rows for a key in one task. These operators also take ``segment_cols``, which
split a sequence into consecutive segments, such as weeks. Segments are sorted in parallel, and
the key-level window processes only one summary row per segment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, last, lit, struct

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import pin


def next_non_null(
    column: str, partition_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the next non-null value of ``column`` within its window partition, which must fit in one task."""
    # Sorting in descending order gives an expanding frame, which Spark evaluates in a single pass.
    lookahead_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(column, ignorenulls=True).over(lookahead_window)


def with_next_non_null(
    df: DataFrame,
    key_cols: Sequence[str],
    segment_cols: Sequence[str],
    order_by: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add columns holding the next non-null value per key. ``column_map`` maps output names to source columns.

    Rows are ordered by ``segment_cols`` and then ``order_by``, which together must be unique within a key.
    The key, segment and ordering columns must not be null.
    """
    segment_key = [*key_cols, *segment_cols]
    next_in_segment = {
        name: next_non_null(column, segment_key, order_by)
        for name, column in column_map.items()
    }
    df = pin(df)
    sort_key = f"struct({', '.join(order_by)})"
    first_values = df.groupBy(*segment_key).agg(
        *alias_expressions(
            **{
                name: f"min_by({column}, if({column} IS NULL, NULL, {sort_key}))"
                for name, column in column_map.items()
            }
        )
    )
    fallback_cols = {name: f"_beyond_{name}" for name in column_map}
    fallback_df = first_values.select(
        *segment_key,
        *(
            next_non_null(name, key_cols, segment_cols).alias(fallback_cols[name])
            for name in column_map
        ),
    )
    fallback_df = fallback_df.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in fallback_cols.values())
    )
    return (
        df.withColumns(next_in_segment)
        .join(fallback_df, segment_key, "left")
        .withColumns({name: coalesce(name, fallback_cols[name]) for name in column_map})
        .drop(*fallback_cols.values())
    )


def find_consecutive_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    segment_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return the maximal runs of consecutive rows with the same ``value_col``, per key (gaps and islands).

    Each run has a 1-based ``run`` number, its first and last segments as the structs ``from`` and ``to``, its
    ``length``, and an ``is_last`` flag. The specified input columns must not be null.
    """
    segment_key = [*key_cols, *segment_cols]
    segment_window = Window.partitionBy(*segment_key).orderBy(*order_by)
    value_changed = coalesce(
        col(value_col) != lag(value_col).over(segment_window), lit(False)
    ).cast("int")
    segment_runs = (
        df.select(*segment_key, *order_by, value_col)
        .withColumn("_changed", value_changed)
        .withColumn("_turn", F.sum("_changed").over(segment_window))
        .groupBy(*segment_key, "_turn", value_col)
        .agg(count("*").alias("length"))
    )

    key_window = Window.partitionBy(*key_cols).orderBy(*segment_cols)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_new_run = (~col("_first").eqNullSafe(lag("_last").over(key_window))).cast(
        "int"
    )
    run_offsets = (
        segment_runs.groupBy(*segment_key)
        .agg(
            *alias_expressions(
                _first=f"min_by({value_col}, _turn)",
                _last=f"max_by({value_col}, _turn)",
                _turns="max(_turn)",
            )
        )
        .withColumn("_opened", starts_new_run + col("_turns"))
        .select(
            *segment_key,
            (F.sum("_opened").over(key_window) - col("_turns")).alias("_first_run"),
            F.sum("_opened").over(unbounded_window).alias("_runs"),
        )
    )
    return (
        lookup_join(segment_runs, run_offsets, segment_key)
        .groupBy(
            *key_cols,
            *alias_expressions(
                run="int(_first_run + _turn)", is_last="_first_run + _turn = _runs"
            ),
            value_col,
        )
        .agg(
            F.min(struct(*segment_cols)).alias("from"),
            F.max(struct(*segment_cols)).alias("to"),
            *sum_columns("length"),
        )
    )
