"""Passer efficiency metrics and leaderboard.

Dropbacks count all pass plays, including sacks, and are the denominator for EPA and CPOE. Official
attempts exclude sacks, and are used for completion percentage and the qualifying threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, lead, struct

from playmart.functions.aggregates import (
    max_columns,
    argmax_label,
    alias_expressions,
    sum_columns,
)
from playmart.functions.display import display_round
from playmart.marts.filters import filter_regular_season, exclude_two_point_attempts
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import with_rank
from playmart.operators.regression import ols_fit
from playmart.sources.readers import create_local_dataframe

MIN_ATTEMPTS_PER_GAME = 14
RATINGS = ("epa_per_dropback", "cpoe", "completion_pct")

_DISPLAY_DIGITS = {"epa_per_dropback": 3, "cpoe": 3, "completion_pct": 1}
_EPA_PER_DROPBACK = "try_divide(passing_epa, dropbacks) AS epa_per_dropback"
_COMPLETION_PCT = "try_divide(100 * completions, dropbacks - sacks) AS completion_pct"
_ATTEMPTS = "dropbacks - sacks AS attempts"


def count_games_per_team(team_games: DataFrame, season: int | None = None) -> DataFrame:
    """Count regular-season games per team and season."""
    return (
        filter_regular_season(team_games, season)
        .groupBy("season", "team")
        .agg(count("*").alias("team_games"))
    )


def aggregate_passer_seasons(
    player_games: DataFrame, season: int | None = None
) -> DataFrame:
    """Aggregate each passer's regular season across teams, with their primary team (the one with most attempts).

    Passers are grouped by id because abbreviated names are not unique. CPOE is the dropback-weighted
    average of per-game values, which only approximates the play-level mean.
    """
    metric_cols = ("sacks", "completions", "passing_epa")
    stints = (
        filter_regular_season(player_games, season)
        .groupBy("season", "player_id", "team")
        .agg(
            *max_columns("player_name"),
            *sum_columns(*metric_cols),
            *alias_expressions(
                dropbacks="sum(pass_attempts)",
                weighted_cpoe="sum(cpoe * pass_attempts)",
                games="count(*)",
            ),
        )
    )
    passer_seasons = (
        stints.selectExpr("*", _ATTEMPTS)
        .groupBy("season", "player_id")
        .agg(
            *max_columns("player_name"),
            argmax_label("team", "attempts").alias("team"),
            *sum_columns(*metric_cols, "dropbacks", "weighted_cpoe", "games"),
        )
    )
    return passer_seasons.filter("dropbacks > 0").selectExpr(
        "season",
        "player_id",
        "player_name",
        "team",
        _EPA_PER_DROPBACK,
        "try_divide(weighted_cpoe, dropbacks) AS cpoe",
        _COMPLETION_PCT,
        _ATTEMPTS,
        "dropbacks",
        "games",
    )


def get_qualified_passers(
    player_games: DataFrame,
    team_games: DataFrame,
    season: int | None = None,
    min_attempts_per_game: int = MIN_ATTEMPTS_PER_GAME,
) -> DataFrame:
    """Return passers with at least ``min_attempts_per_game`` attempts per game played by their primary team.

    Counting only the primary team's games prevents a trade from doubling a passer's threshold.
    """
    game_counts = count_games_per_team(team_games, season)
    passers = lookup_join(
        aggregate_passer_seasons(player_games, season),
        game_counts,
        ["season", "team"],
        "inner",
    )
    return passers.filter(col("attempts") >= min_attempts_per_game * col("team_games"))


def rank_qb_efficiency(
    player_games: DataFrame,
    team_games: DataFrame,
    season: int | None = None,
    min_attempts_per_game: int = MIN_ATTEMPTS_PER_GAME,
) -> DataFrame:
    """Rank qualified passers by EPA per dropback within each season, optionally filtering to one ``season``."""
    passers = get_qualified_passers(
        player_games, team_games, season, min_attempts_per_game
    )
    return with_rank(passers, ["season"], "epa_per_dropback", "season_rank")


def format_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """Sort by season (newest first) and rank, rounding rates to three decimals and completion percentage to one."""
    rounded_rates = {
        name: display_round(col(name), digits)
        for name, digits in _DISPLAY_DIGITS.items()
    }
    return (
        leaderboard.withColumns(rounded_rates)
        .drop("team_games")
        .orderBy(desc("season"), "season_rank", "player_id")
    )


def compute_qualifying_threshold(
    qualified_passers: DataFrame,
    seasons: DataFrame,
    min_attempts_per_game: int = MIN_ATTEMPTS_PER_GAME,
) -> DataFrame:
    """Compute the minimum attempts required to qualify in each of the ``seasons``.

    Bye weeks leave teams with different game counts mid-season, so the threshold can be a range.
    """
    game_counts = qualified_passers.select("season", "team_games").unionByName(
        seasons.select("season"), allowMissingColumns=True
    )
    label_expr = """
        CASE
            WHEN min_games IS NULL THEN 'no qualifying passers yet'
            WHEN min_games = max_games THEN format_string('%d attempts through %d games', min_attempts, min_games)
            ELSE format_string('%d-%d attempts through %d-%d games', min_attempts, max_attempts, min_games, max_games)
        END
    """
    return (
        game_counts.groupBy("season")
        .agg(
            *alias_expressions(min_games="min(team_games)", max_games="max(team_games)")
        )
        .withColumns(
            {
                f"{bound}_attempts": min_attempts_per_game * col(f"{bound}_games")
                for bound in ("min", "max")
            }
        )
        .withColumn("label", expr(label_expr))
    )


def compute_year_over_year_stability(qualified_passers: DataFrame) -> DataFrame:
    """Regress each metric on its prior-season value, for passers who qualify in consecutive seasons."""
    next_season = lead(struct("season", *RATINGS)).over(
        Window.partitionBy("player_id").orderBy("season")
    )
    stack_args = ", ".join(f"'{metric}', {metric}, next.{metric}" for metric in RATINGS)
    observations = (
        qualified_passers.withColumn("next", next_season)
        .filter("next.season - 1 = season")
        .selectExpr(f"stack({len(RATINGS)}, {stack_args}) AS (metric, earlier, later)")
    )
    metrics = create_local_dataframe(
        qualified_passers.sparkSession,
        [(metric,) for metric in RATINGS],
        "metric string",
    )
    fits = metrics.join(
        ols_fit(observations, "later", "earlier", ["metric"]), "metric", "left"
    )
    return fits.selectExpr(
        "metric", "coalesce(n, 0) AS n", "correlation", "slope", "intercept"
    )


def passer_totals(plays: DataFrame) -> DataFrame:
    """Aggregate each passer's regular-season totals directly from plays, with no qualifying threshold.

    This uses a single aggregation, so ``plays`` may also be a streaming DataFrame.
    """
    pass_plays = filter_regular_season(exclude_two_point_attempts(plays)).filter(
        "passer_player_id IS NOT NULL"
    )
    passers = pass_plays.groupBy(
        "season", col("passer_player_id").alias("player_id")
    ).agg(
        *alias_expressions(
            player_name="max(passer_player_name)",
            dropbacks="sum(pass_attempt)",
            sacks="sum(sack)",
            completions="sum(complete_pass)",
            passing_epa="sum(epa)",
            cpoe="avg(cpoe)",
        )
    )
    return passers.selectExpr(
        "season",
        "player_id",
        "player_name",
        "dropbacks",
        "sacks",
        _ATTEMPTS,
        "completions",
        "passing_epa",
        "cpoe",
        _EPA_PER_DROPBACK,
        _COMPLETION_PCT,
    )
