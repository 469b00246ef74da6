"""Column and key profiling for wide tables. Each profile takes a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from playmart.functions.aggregates import alias_expressions

# With 2^13 buckets, the approximate distinct count has a standard error of about 1.1%.
_BUCKET_BITS = 13


def column_profile(df: DataFrame, by: str) -> DataFrame:
    """Return each column's exact null count and approximate distinct count, per group.

    Each value is hashed to a bucket and a normalized hash between 0 and 1. The per-bucket minimums
    approach 0 as cardinality grows, which gives a maximum likelihood estimate of the distinct count
    (Giroire, 2009). Unlike one built-in sketch per column, this is a single narrow aggregation that
    supports code generation, and its size is bounded by groups times columns times buckets.
    """
    num_buckets = 2**_BUCKET_BITS
    hash_exprs = ", ".join(
        f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))" for column in df.columns
    )
    normalized_hash = (
        f"shiftrightunsigned(hash, {_BUCKET_BITS}) / {2 ** (64 - _BUCKET_BITS)}"
    )
    bucket_stats = (
        df.selectExpr(by, f"array({hash_exprs}) AS hashes")
        .selectExpr(by, "posexplode_outer(hashes) AS (column_index, hash)")
        .groupBy(by, "column_index", expr(f"hash & {num_buckets - 1} AS bucket"))
        .agg(*alias_expressions(cells="count(*)", first=f"min({normalized_hash})"))
    )
    column_stats = bucket_stats.groupBy(by, "column_index").agg(
        *alias_expressions(
            row_count="sum(cells)",
            null_count="sum(if(bucket IS NULL, cells, 0))",
            distinct_values=f"bigint(rint({num_buckets} * count(first) / ({num_buckets} - coalesce(sum(1 - first), 0))))",
        )
    )
    column_name = get(lit(df.columns), "column_index").alias("column_name")
    return column_stats.select(
        by, column_name, "row_count", "null_count", "distinct_values"
    )


def sparse_columns(df: DataFrame, by: str) -> DataFrame:
    """Find columns that are entirely null in one group but populated in another, with one row per all-null group.

    ``first_filled`` is the lowest group key with a non-null value, and ``filled_groups`` counts the populated groups.
    """
    count_exprs = ", ".join(f"'{column}', count(`{column}`)" for column in df.columns)
    populated_group = f"if(filled > 0, `{by}`, NULL)"
    return (
        df.groupBy(by)
        .agg(*alias_expressions(row_count="count(*)", counts=f"map({count_exprs})"))
        .selectExpr(by, "row_count", "explode(counts) AS (column_name, filled)")
        .selectExpr(
            "*",
            f"min({populated_group}) OVER (PARTITION BY column_name) AS first_filled",
            f"count({populated_group}) OVER (PARTITION BY column_name) AS filled_groups",
        )
        .filter("filled = 0 AND filled_groups > 0")
        .select("column_name", by, "row_count", "first_filled", "filled_groups")
    )


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null (``null_key``) or are duplicated (``repeated``).

    ``distinct_rows`` is how many of a key's ``row_count`` rows are distinct; 1 means exact duplicates. Rows
    are compared by a 128-bit fingerprint to avoid shuffling the non-key columns.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in df.columns)
    fingerprint = alias_expressions(
        _high=f"xxhash64(1, {hash_inputs})", _low=f"xxhash64(2, {hash_inputs})"
    )
    has_null = " OR ".join(f"`{column}` IS NULL" for column in key_cols)
    return (
        df.groupBy(*key_cols, *fingerprint)
        .count()
        .groupBy(*key_cols)
        .agg(*alias_expressions(row_count="sum(count)", distinct_rows="count(*)"))
        .filter(f"{has_null} OR row_count > 1")
        .selectExpr(
            *key_cols,
            f"if({has_null}, 'null_key', 'repeated') AS problem",
            "row_count",
            "distinct_rows",
        )
    )
