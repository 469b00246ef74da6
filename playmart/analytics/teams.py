"""Team efficiency metrics, rankings and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
)

from playmart.functions.aggregates import (
    alias_expressions,
    ratio_of_sums,
    weighted_mean,
    sum_columns,
)
from playmart.functions.display import display_round
from playmart.marts.filters import filter_completed_games, filter_regular_season
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import with_rank
from playmart.operators.resampling import bootstrap_ratio
from playmart.sources.scratch import pin

RECENT_WEEKS = 4
MIN_BOOTSTRAP_GAMES = 3


def list_seasons(team_games: DataFrame) -> DataFrame:
    """Return the distinct seasons, numbered newest first, with the latest flagged as the default."""
    seasons = team_games.select("season").distinct()
    ranked_seasons = seasons.withColumn(
        "list_position", row_number().over(Window.orderBy(desc("season")))
    )
    return ranked_seasons.withColumn("is_default", expr("list_position = 1"))


def team_rankings(team_games: DataFrame, season: int | None = None) -> DataFrame:
    """Rank offenses by regular-season EPA per play, for the given season or within every season.

    Rates are weighted by play count, since a 75-play game is a larger sample than a 40-play game.
    """
    offense_stats = (
        filter_regular_season(team_games, season)
        .groupBy("season", "team")
        .agg(
            ratio_of_sums("total_epa", "plays").alias("epa_per_play"),
            weighted_mean("success_rate", "plays").alias("success_rate"),
            count("*").alias("games"),
        )
    )
    return with_rank(offense_stats, ["season"], "epa_per_play", "season_rank")


def format_rankings(rankings: DataFrame) -> DataFrame:
    """Round rates to three decimals and sort by season (newest first), rank and team."""
    rounded_rates = {
        name: display_round(col(name), 3) for name in ("epa_per_play", "success_rate")
    }
    return rankings.withColumns(rounded_rates).orderBy(
        desc("season"), "season_rank", "team"
    )


def rank_defenses(team_games: DataFrame, season: int | None = None) -> DataFrame:
    """Rank defenses by EPA allowed per play, computed by grouping offensive rows by ``opponent``."""
    games_with_opponent = filter_regular_season(team_games, season).filter(
        "opponent IS NOT NULL"
    )
    defense_stats = games_with_opponent.groupBy(
        "season", col("opponent").alias("team")
    ).agg(
        count("*").alias("games"),
        F.sum("plays").alias("plays"),
        ratio_of_sums("total_epa", "plays").alias("epa_allowed"),
        weighted_mean("success_rate", "plays").alias("success_allowed"),
        F.sum("turnovers").alias("takeaways"),
    )
    return with_rank(
        defense_stats, ["season"], "epa_allowed", "season_rank", descending=False
    )


def bootstrap_efficiency_intervals(
    team_games: DataFrame, min_games: int = MIN_BOOTSTRAP_GAMES
) -> DataFrame:
    """Estimate each offense's regular-season EPA per play with a standard error and 95% confidence interval.

    The bootstrap resamples whole games, because plays within a game share an opponent and are not independent.
    """
    games_with_epa = filter_regular_season(team_games).filter("total_epa IS NOT NULL")
    intervals = bootstrap_ratio(
        games_with_epa,
        ["season", "team"],
        "game_id",
        "total_epa",
        "plays",
        min_units=min_games,
    )
    return intervals.withColumnsRenamed({"units": "games", "estimate": "epa_per_play"})


def compute_rolling_efficiency(
    team_games: DataFrame, recent_weeks: int = RECENT_WEEKS
) -> DataFrame:
    """Compute each team's pre-game EPA per play, season to date and over the previous ``recent_weeks`` weeks.

    Games are pre-aggregated by week, so window partitions stay small regardless of the number of
    games per week, and games in the same week are excluded from each other's window frames.
    """
    games = pin(
        team_games.filter("week IS NOT NULL").select(
            "team", "game_id", "season", "week", "plays", "total_epa"
        )
    )
    week_keys = ["team", "season", "week"]
    season_window = Window.partitionBy("team", "season").orderBy("week")
    windows = {
        "prior": season_window.rangeBetween(Window.unboundedPreceding, -1),
        "recent": season_window.rangeBetween(-recent_weeks, -1),
    }
    rolling_columns = []
    for prefix, window in windows.items():
        rolling_columns.append(
            coalesce(F.sum("games").over(window), lit(0)).alias(f"{prefix}_games")
        )
        rolling_columns.append(
            try_divide(
                F.sum("total_epa").over(window), F.sum("plays").over(window)
            ).alias(f"{prefix}_epa")
        )
    rolling_stats = (
        games.groupBy(*week_keys)
        .agg(count("*").alias("games"), *sum_columns("plays", "total_epa"))
        .select(*week_keys, *rolling_columns)
    )
    return lookup_join(games.drop("plays", "total_epa"), rolling_stats, week_keys)


def compute_game_efficiency(schedules: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return each completed game's margin, home and away efficiency, and whether the more efficient team won."""
    games = filter_completed_games(schedules).selectExpr(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "home_score - away_score AS home_margin",
    )
    offense_stats = team_games.select("game_id", "team", "epa_per_play", "turnovers")
    agg_exprs = {
        f"{side}_{metric}": f"max(if(team = {side}_team, {metric}, NULL))"
        for metric in ("epa_per_play", "turnovers")
        for side in ("home", "away")
    }
    sign_agreement_expr = (
        "signum(home_epa_per_play - away_epa_per_play) * signum(home_margin)"
    )
    return (
        games.join(offense_stats, "game_id", "left")
        .groupBy(*games.columns)
        .agg(*alias_expressions(**agg_exprs))
        .withColumn("efficient_side_won", expr(f"nullif({sign_agreement_expr}, 0) > 0"))
    )


def unpivot_games_by_team(schedules: DataFrame) -> DataFrame:
    """Unpivot each completed game into one row per team, adding ``team``, ``opponent``, ``scored`` and ``allowed``."""
    stack_args = "home_team, away_team, home_score, away_score, away_team, home_team, away_score, home_score"
    return filter_completed_games(schedules).selectExpr(
        "*", f"stack(2, {stack_args}) AS (team, opponent, scored, allowed)"
    )


def compute_standings(schedules: DataFrame) -> DataFrame:
    """Compute regular-season standings and strength of schedule (mean opponent win percentage)."""
    team_results = unpivot_games_by_team(schedules.filter("game_type = 'REG'"))
    win_pct_expr = (
        "(count_if(scored > allowed) + count_if(scored = allowed) / 2) / count(*)"
    )
    opponent_records = team_results.groupBy(
        "season", col("team").alias("opponent")
    ).agg(*alias_expressions(record=win_pct_expr))
    return (
        lookup_join(team_results, opponent_records, ["season", "opponent"])
        .groupBy("season", "team")
        .agg(
            *alias_expressions(
                wins="count_if(scored > allowed)",
                losses="count_if(scored < allowed)",
                ties="count_if(scored = allowed)",
                points_for="sum(scored)",
                points_against="sum(allowed)",
                win_pct=win_pct_expr,
                opponent_win_pct="avg(record)",
            )
        )
    )
