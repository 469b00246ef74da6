"""Play ordering within games, tolerant of skew such as a faulty feed putting millions of rows under one game id."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playmart.functions.bands import log_bucket
from playmart.operators.joins import split_by_bloom_filter
from playmart.operators.sequences import next_non_null, with_next_non_null
from playmart.sources.scratch import pin

# Limits each bucket to about 1% of a game's play id range, however large the ids get.
BUCKETS_PER_DOUBLING = 64
# Approximate number of plays sorted per task.
TASK_PLAYS = 200_000

LookAhead = Callable[..., DataFrame]


def look_ahead(
    plays: DataFrame, key: Sequence[str], order: Sequence[str], **values: str
) -> DataFrame:
    """Add each given column's next non-null value within a game or drive. ``order`` must start with the play id."""
    bucketed_plays = plays.withColumn(
        "stretch", log_bucket(col("play_id"), BUCKETS_PER_DOUBLING)
    )
    return with_next_non_null(bucketed_plays, key, ["stretch"], order, values).drop(
        "stretch"
    )


def apply_per_game(
    plays: DataFrame, transform: Callable[[DataFrame, LookAhead], DataFrame]
) -> DataFrame:
    """Apply a per-game ``transform`` to all plays, passing it complete games and a :func:`look_ahead` implementation.

    Plays are partitioned by game so that all windows and joins in ``transform`` share a single shuffle. Games that
    are too large for one task, or that have null keys, are bucketed instead, costing several shuffles per look-ahead.
    """
    play_counts = pin(
        plays.groupBy("game_id").agg(
            count("*").alias("plays"), expr("count(game_id, play_id) AS keyed")
        )
    )
    fallback_games = play_counts.filter(
        f"plays > {TASK_PLAYS} OR keyed < plays"
    ).select("game_id")
    total_plays = play_counts.agg(F.sum("plays")).first()[0] or 0
    num_partitions = max(
        plays.sparkSession.sparkContext.defaultParallelism,
        total_plays // TASK_PLAYS + 1,
    )
    if fallback_games.isEmpty():
        return transform(
            plays.repartition(num_partitions, "game_id"), _look_ahead_in_partition
        )
    fallback_df, normal_df = split_by_bloom_filter(plays, fallback_games)
    return transform(
        normal_df.repartition(num_partitions, "game_id"), _look_ahead_in_partition
    ).unionByName(transform(fallback_df, look_ahead))


def _look_ahead_in_partition(
    plays: DataFrame, key: Sequence[str], order: Sequence[str], **values: str
) -> DataFrame:
    return plays.withColumns(
        {name: next_non_null(column, key, order) for name, column in values.items()}
    )
