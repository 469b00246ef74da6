"""Distributed bootstrap of a ratio of sums, for many groups of any size.

Each group is split into blocks of bounded size, and each task samples from its own blocks. To resample a
multi-block group exactly, every block must know how many of each resample's draws are allocated to it.
Each block derives that count independently from the group's seed; see :func:`_count_draws_below`.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from playmart.functions.aggregates import alias_expressions
from playmart.operators.concurrency import ensure_parallelism
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import pin

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 1000
BLOCK_ROWS = 2048
_BLOCKS_PER_BATCH = 256


def bootstrap_ratio(
    df: DataFrame,
    by: Sequence[str],
    unit_col: str,
    numerator: str,
    denominator: str,
    *,
    min_units: int = 1,
    level: float = 0.95,
    resamples: int = RESAMPLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Bootstrap each group's ratio of sums, returning ``units``, ``estimate``, ``std_error``, ``ci_low`` and ``ci_high``.

    Each resample draws as many rows as the group has, with replacement. ``unit_col`` uniquely identifies a row
    within its group. Sampling is seeded by the group key and runs over rows sorted by ``unit_col``, so
    the result is deterministic regardless of row order or task retries.
    """
    df = pin(
        df.select(
            *by,
            unit_col,
            *alias_expressions(
                top=f"double({numerator})", bottom=f"double({denominator})"
            ),
        )
    )
    group_stats = (
        df.groupBy(*by)
        .agg(
            *alias_expressions(
                units="count(*)", estimate="try_divide(sum(top), sum(bottom))"
            )
        )
        .where(col("units") >= min_units)
    )
    group_cols = [*by, "units", "estimate"]
    blocks = pin(
        lookup_join(df, group_stats, by, "inner")
        .groupBy(
            *group_cols,
            expr(f"pmod(xxhash64({unit_col}), ceil(units / {block_rows}))").alias(
                "block"
            ),
        )
        .agg(
            sort_array(collect_list(struct(unit_col, "top", "bottom"))).alias("members")
        )
        .select(
            *group_cols,
            "block",
            xxhash64(*by).alias("seed"),
            "members.top",
            "members.bottom",
        )
    )

    single_block_sums = _resample(
        ensure_parallelism(blocks.where("size(top) = units")).withColumn(
            "start", lit(0)
        ),
        group_cols,
        resamples,
    )
    ratios = single_block_sums.select(
        *group_cols, zip_with("top", "bottom", try_divide).alias("ratios")
    )
    split_group_blocks = blocks.where("size(top) < units")
    if not split_group_blocks.isEmpty():
        ratios = ratios.unionByName(
            _ratios_of_split_groups(split_group_blocks, by, group_cols, resamples)
        )

    tail_rank = max(round(resamples * (1 - level) / 2), 1)
    mean_expr = f"reduce(ratios, 0d, (total, ratio) -> total + ratio) / {resamples}"
    return ratios.selectExpr(
        *group_cols, "sort_array(ratios) AS ratios", f"{mean_expr} AS mean"
    ).selectExpr(
        *group_cols,
        f"sqrt(reduce(ratios, 0d, (total, ratio) -> total + pow(ratio - mean, 2)) / {resamples - 1}) AS std_error",
        f"try_element_at(ratios, {tail_rank}) AS ci_low",
        f"try_element_at(ratios, {-tail_rank}) AS ci_high",
    )


def _ratios_of_split_groups(
    blocks: DataFrame, by: Sequence[str], group_cols: Sequence[str], resamples: int
) -> DataFrame:
    """Resample each block at its row offset within the group, and combine the block sums into one ratio per resample."""
    cumulative_size = F.sum("size").over(Window.partitionBy(*by).orderBy("block"))
    sizes = blocks.select(*by, "block", F.size("top").alias("size"))
    offsets = sizes.select(*by, "block", (cumulative_size - col("size")).alias("start"))
    return (
        _resample(
            ensure_parallelism(pin(lookup_join(blocks, offsets, [*by, "block"]))),
            group_cols,
            resamples,
        )
        .select(
            *group_cols,
            posexplode(arrays_zip("top", "bottom")).alias("resample", "sums"),
        )
        .groupBy(*group_cols, "resample")
        .agg(expr("try_divide(sum(sums.top), sum(sums.bottom)) AS ratio"))
        .groupBy(*group_cols)
        .agg(collect_list("ratio").alias("ratios"))
    )


def _resample(
    blocks: DataFrame, group_cols: Sequence[str], resamples: int
) -> DataFrame:
    """Replace each block's values with its partial sums for every resample."""

    def resample_batches(batches):
        for batch in batches:
            for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.iloc[offset : offset + _BLOCKS_PER_BATCH]
                sums = [_block_sums(block, resamples) for block in chunk.itertuples()]
                yield chunk[list(group_cols)].join(
                    pd.DataFrame(sums, columns=["top", "bottom"], index=chunk.index)
                )

    return blocks.mapInPandas(
        resample_batches, blocks.select(*group_cols, "top", "bottom").schema
    )


def _block_sums(block, resamples: int) -> tuple[np.ndarray, np.ndarray]:
    seed = int(block.seed) % 2**64
    size = len(block.top)
    draw_counts = _count_draws_below(block.start + size, block.units, seed, resamples)
    draw_counts -= _count_draws_below(block.start, block.units, seed, resamples)
    sampled_indices = np.random.default_rng([seed, 0, block.start]).integers(
        size, size=draw_counts.sum()
    )
    resample_ids = np.repeat(np.arange(resamples), draw_counts)
    numerator_sums, denominator_sums = (
        np.bincount(resample_ids, values[sampled_indices], resamples)
        for values in (block.top, block.bottom)
    )
    return numerator_sums, denominator_sums


def _count_draws_below(
    offset: int, group_size: int, seed: int, resamples: int
) -> np.ndarray:
    """Count how many of each resample's ``group_size`` draws select a row index below ``offset``.

    Repeatedly bisects the row range, splitting its draws binomially between the two halves. Each split
    is seeded by its range bounds, so all blocks that compute it get the same result.
    """
    low, high = 0, group_size
    draws_below = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, group_size, np.int64)
    while low < offset < high:
        mid = (low + high) // 2
        left_draws = np.random.default_rng([seed, 1, low, high]).binomial(
            draws_in_range, (mid - low) / (high - low)
        )
        if offset <= mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if offset == high else draws_below
