"""Shared filters for plays and games."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.operators.joins import lookup_join

IS_SCRIMMAGE = "play_type IN ('pass', 'run')"


def exclude_two_point_attempts(plays: DataFrame) -> DataFrame:
    """Exclude two-point attempts, as official statistics do. Plays with a null flag are kept."""
    return plays.filter("two_point_attempt IS NULL OR two_point_attempt = 0")


def scrimmage_plays(plays: DataFrame) -> DataFrame:
    """Return pass and run plays with a non-null offense, excluding two-point attempts."""
    return exclude_two_point_attempts(plays).filter(
        f"posteam IS NOT NULL AND {IS_SCRIMMAGE}"
    )


def filter_regular_season(df: DataFrame, season: int | None = None) -> DataFrame:
    """Return regular-season plays or games, optionally for a single season.

    Including the playoffs would give the best teams extra games against stronger opponents.
    """
    regular_season_df = df.filter("season_type = 'REG'")
    return (
        regular_season_df
        if season is None
        else regular_season_df.filter(col("season") == season)
    )


def prefilter_plays_by_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return a small superset of the plays in ``games``, using predicate pushdown to skip seasons and row groups.

    A game's rows may have inconsistent seasons, so a first pass over just two columns finds every season that
    contains a requested game, and the range of matching game ids within it.
    """
    matched_games = lookup_join(
        plays.select("season", "game_id").distinct(), games, ["game_id"], "semi"
    )
    bounds = (
        matched_games.groupBy("season")
        .agg(F.min("game_id"), F.max("game_id"))
        .collect()
    )
    predicates = (
        col("season").eqNullSafe(season) & col("game_id").between(low, high)
        for season, low, high in bounds
    )
    return plays.filter(reduce(operator.or_, predicates, lit(False)))


def filter_completed_games(schedules: DataFrame) -> DataFrame:
    """Return games that have a final score."""
    return schedules.filter("home_score IS NOT NULL AND away_score IS NOT NULL")
