"""Key-based filtering, deduplication and pre-aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull

from playmart.functions.aggregates import sum_columns


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def distinct_keys(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` across all tables."""
    return drop_null_keys(
        reduce(DataFrame.unionByName, (table.select(key) for table in tables)), key
    ).distinct()


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], max_cols: Sequence[str], sum_cols: Iterable[str]
) -> DataFrame:
    """Pre-aggregate for a group-by on ``keys`` that takes the maximum of ``max_cols`` and the sum of ``sum_cols``.

    ``max`` on a string column forces a sort aggregate over the whole input. If any of ``max_cols`` is a string,
    rows are first hash-aggregated with those columns in the grouping key, so only the reduced result is sorted.
    """
    if any(dtype == "string" for name, dtype in df.dtypes if name in max_cols):
        return df.groupBy(*keys, *max_cols).agg(*sum_columns(*sum_cols))
    return df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order`` with all its columns.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def filter_to_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the min/max range of each string and integer column in ``keys_df``.

    All matching rows are kept. Unlike a join, the bounds are pushed down to the file scan, which skips whole
    seasons and row groups. Game ids start with season and week, so one day's games cover a narrow range.
    """
    columns = [
        name for name, dtype in keys_df.dtypes if dtype in ("string", "int", "bigint")
    ]
    if columns:
        bounds = keys_df.agg(
            *(array(F.min(name), F.max(name)) for name in columns)
        ).first()
        for name, (low, high) in zip(columns, bounds):
            df = df.filter(col(name).between(low, high) | isnull(name))
    return df
