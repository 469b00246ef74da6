"""Join operators that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, last, struct

# Maximum Bloom filter size in 64-bit words. With three million keys, the false positive rate is about 2%.
FILTER_WORDS = 2**19


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key, using null-safe equality.

    No broadcast is forced: Spark broadcasts the table if it is small enough, and otherwise splits
    skewed partitions. It can only split them when both sides are shuffled for the join itself, and a
    table just grouped by the same key would skip that shuffle. Null-safe equality gives the join
    different hash keys, which forces the shuffle.
    """
    aliases = {key: f"_table_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of ``keys_df``.

    Broadcasts a Bloom filter of the keys, whose size is bounded regardless of key count. Each output scans ``rows``
    and ``keys_df`` separately. Columns whose types differ between the two would hash differently and are ignored.
    """
    hash_cols = [
        f"`{name}`" for name, dtype in keys_df.dtypes if (name, dtype) in rows.dtypes
    ]
    key_hash = f"xxhash64({', '.join(hash_cols) or 0})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = broadcast(
        keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    might_match = expr(f"{word_index} = _word AND (({bitmask}) | _bits) = _bits")
    return rows.join(bloom_filter, might_match, "semi"), rows.join(
        bloom_filter, might_match, "anti"
    )


def with_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys_df`` using :func:`lookup_join`. Few non-matching rows are shuffled."""
    candidates_df, _ = split_by_bloom_filter(rows, keys_df)
    return lookup_join(candidates_df, keys_df, keys_df.columns, "semi")


def without_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join counterpart of :func:`with_keys`. Shuffles few rows, even if ``keys_df`` is too large to broadcast."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys_df)
    return unmatched_df.union(
        lookup_join(candidates_df, keys_df, keys_df.columns, "anti")
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the attributes of its key's latest ``history`` row at or before its ``time_col`` value.

    The attributes are null if there is no such row, and nulls in that row are not filled from older ones.
    Both sides are unioned and sorted per key, avoiding a pairwise join. Reduce them to one row per key
    and time first, so that the work per key is bounded by the number of distinct times.
    """
    attributes = [name for name in history.columns if name not in (*on, time_col)]
    changes = history.select(*on, time_col, struct(*attributes).alias("_change"))
    running_window = (
        Window.partitionBy(*on)
        .orderBy(time_col, col("_change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(changes, allowMissingColumns=True)
        .withColumn("_current", last("_change", ignorenulls=True).over(running_window))
        .filter(col("_change").isNull())
        .select(*rows.columns, "_current.*")
    )
