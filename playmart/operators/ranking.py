"""Ranking within groups that may be too large for one task, such as all teams in a season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, expr

from playmart.functions.bands import log_bucket
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import pin

BANDS_PER_DOUBLING = 256


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    metric: str,
    rank_col: str,
    *,
    descending: bool = True,
) -> DataFrame:
    """Add each row's rank by ``metric`` within its group, with SQL ``RANK`` semantics. Nulls rank last.

    A window would sort an entire group in one task. Instead, distinct values are split into narrow logarithmic
    buckets, ranked within each bucket in parallel, and offset by the row count of the preceding buckets. The
    group-level window sees only one row per bucket, and ties are aggregated to one count before the shuffle.
    """
    df = pin(df)
    sort_order = desc_nulls_last if descending else asc_nulls_last

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str):
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        ) - col("_rows")

    bucket_key = [*by, "_band"]
    bucketed_df = df.withColumn("_band", log_bucket(col(metric), BANDS_PER_DOUBLING))
    value_counts, bucket_sizes = (
        bucketed_df.groupBy(*key).agg(count("*").alias("_rows"))
        for key in ([*bucket_key, metric], bucket_key)
    )
    offsets = bucket_sizes.select(
        *bucket_key, count_preceding_rows(by, "_band").alias("_offset")
    )
    ranks = lookup_join(
        value_counts.withColumn("_ahead", count_preceding_rows(bucket_key, metric)),
        offsets,
        bucket_key,
    ).select(*by, metric, expr("CAST(1 + _offset + _ahead AS int)").alias(rank_col))
    return lookup_join(df, ranks, [*by, metric])


def top_ranked(
    df: DataFrame, by: Sequence[str], metric: str, rank_col: str, limit: int
) -> DataFrame:
    """Return each group's rows ranked up to ``limit`` by descending ``metric``, including ties at the cutoff.

    Each task keeps only its local top rows before the shuffle, so this scales to any group size.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc_nulls_last(metric)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
