"""Run each analysis over all seasons, directly from a directory of source tables.

Fact tables are derived on the fly, with only the context columns that the analysis needs. To query a
built warehouse instead, pass its stored marts to the same functions, as :mod:`playmart.plans.serving` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    drives,
    early_late,
    franchises,
    kicking,
    passers,
    players,
    ratings,
    situations,
    teams,
)
from playmart.marts.dimensions import dim_player
from playmart.marts.filters import prefilter_plays_by_games
from playmart.marts.player_game import fct_player_game
from playmart.marts.team_game import fct_team_game
from playmart.sources.readers import read_source
from playmart.sources.scratch import pin


def _plays(spark: SparkSession, source_dir: str, season: int | None) -> DataFrame:
    """Read all plays or, if ``season`` is given, prefilter to those needed to build its games in full."""
    plays = read_source(spark, source_dir, "pbp")
    if season is None:
        return plays
    return prefilter_plays_by_games(
        plays, plays.filter(plays.season == season).select("game_id").distinct()
    )


def _build_team_games(
    spark: SparkSession, source_dir: str, *context_cols: str, season: int | None = None
) -> DataFrame:
    return fct_team_game(_plays(spark, source_dir, season), context_cols)


def _build_player_games(
    spark: SparkSession, source_dir: str, *context_cols: str
) -> DataFrame:
    return fct_player_game(read_source(spark, source_dir, "pbp"), context_cols)


def _build_weekly_team_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_team_games(spark, source_dir, "season", "week", "season_type")


def _build_passer_facts(
    spark: SparkSession, source_dir: str, season: int | None = None
) -> tuple[DataFrame, DataFrame]:
    plays = _plays(spark, source_dir, season)
    context_cols = ["season", "season_type"]
    return fct_player_game(
        plays, [*context_cols, "player_name", "team"]
    ), fct_team_game(plays, context_cols)


def season_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the available seasons, newest first."""
    return teams.list_seasons(_build_team_games(spark, source_dir, "season"))


def team_rankings(
    spark: SparkSession, source_dir: str, *, season: int | None = None
) -> DataFrame:
    """Rank offenses by EPA per play."""
    return teams.team_rankings(
        _build_team_games(spark, source_dir, "season", "season_type", season=season),
        season,
    )


def team_defense_rankings(
    spark: SparkSession, source_dir: str, *, season: int | None = None
) -> DataFrame:
    """Rank defenses by EPA allowed per play."""
    team_games = _build_team_games(
        spark, source_dir, "season", "season_type", "opponent", season=season
    )
    return teams.rank_defenses(team_games, season)


def bootstrap_team_epa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each offense's EPA per play."""
    return teams.bootstrap_efficiency_intervals(
        _build_team_games(spark, source_dir, "season", "season_type")
    )


def rolling_team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each team's rolling efficiency before each game."""
    return teams.compute_rolling_efficiency(
        _build_team_games(spark, source_dir, "season", "week")
    )


def game_efficiency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each game's final score with both offenses' efficiency."""
    return teams.compute_game_efficiency(
        read_source(spark, source_dir, "schedules"),
        _build_team_games(spark, source_dir),
    )


def team_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute win-loss records and strength of schedule."""
    return teams.compute_standings(read_source(spark, source_dir, "schedules"))


def opponent_adjusted_epa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute opponent-adjusted offense and defense ratings."""
    return ratings.compute_opponent_adjusted_epa(read_source(spark, source_dir, "pbp"))


def team_elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating."""
    return ratings.compute_elo_ratings(read_source(spark, source_dir, "schedules"))


def team_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect relocations as pairs of old and new team codes."""
    return franchises.detect_relocations(read_source(spark, source_dir, "rosters"))


def franchise_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team-season with its franchise's latest code and cumulative record and efficiency."""
    team_games = _build_team_games(spark, source_dir, "season", "season_type")
    return franchises.history(
        team_standings(spark, source_dir),
        team_games,
        team_relocations(spark, source_dir),
    )


def qb_efficiency(
    spark: SparkSession, source_dir: str, *, season: int | None = None
) -> DataFrame:
    """Rank qualified passers by EPA per dropback."""
    return passers.rank_qb_efficiency(
        *_build_passer_facts(spark, source_dir, season), season
    )


def qb_leaderboard(
    spark: SparkSession, source_dir: str, *, season: int | None = None
) -> DataFrame:
    """Return the passer rankings, sorted and rounded for display."""
    return passers.format_leaderboard(qb_efficiency(spark, source_dir, season=season))


def qualifier_bar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the minimum attempts a passer needs to qualify in each season."""
    player_games, team_games = _build_passer_facts(spark, source_dir)
    team_games = pin(team_games.select("season", "season_type", "team"))
    return passers.compute_qualifying_threshold(
        passers.get_qualified_passers(player_games, team_games), team_games
    )


def passer_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the year-over-year stability of each passer metric."""
    return passers.compute_year_over_year_stability(
        passers.get_qualified_passers(*_build_passer_facts(spark, source_dir))
    )


def early_late_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress late-season on early-season efficiency."""
    return early_late.fit_early_late_regression(
        _build_weekly_team_games(spark, source_dir)
    )


def early_late_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the observations, fitted values and residuals of the early-late regression."""
    return early_late.early_late_points(_build_weekly_team_games(spark, source_dir))


def early_late_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute residual diagnostics for the early-late regression."""
    return early_late.compute_early_late_diagnostics(
        _build_weekly_team_games(spark, source_dir)
    )


def split_week_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the early-late regression for each candidate split week."""
    return early_late.sweep_split_weeks(_build_weekly_team_games(spark, source_dir))


def late_epa_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast late-season efficiency using regressions fitted on earlier seasons."""
    return early_late.forecast_late_epa(_build_weekly_team_games(spark, source_dir))


def player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate per-game player stats into season and career totals."""
    player_games = _build_player_games(spark, source_dir, "season", "season_type")
    return players.compute_season_totals(
        player_games, dim_player(read_source(spark, source_dir, "rosters"))
    )


def season_yardage_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each season's top ten in passing, rushing and receiving yards."""
    return players.get_yardage_leaders(
        _build_player_games(spark, source_dir, "season", "season_type", "player_name")
    )


def receiver_target_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each receiver's share of team targets."""
    return players.compute_target_shares(read_source(spark, source_dir, "pbp"))


def position_efficiency_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute efficiency by player position as of each season."""
    player_games = _build_player_games(spark, source_dir, "season", "season_type")
    return players.compute_position_efficiency(
        player_games, read_source(spark, source_dir, "rosters")
    )


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each player's sequence of team stints."""
    return players.build_team_history(
        _build_player_games(spark, source_dir, "season", "week", "team")
    )


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct players each team used."""
    return players.estimate_distinct_players(read_source(spark, source_dir, "pbp"))


def situational_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate efficiency by game situation, with all subtotals."""
    return situations.compute_situational_efficiency(
        read_source(spark, source_dir, "pbp")
    )


def approx_epa_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate EPA percentiles for passes and runs."""
    return situations.compute_epa_percentiles(read_source(spark, source_dir, "pbp"))


def drive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize every drive."""
    return drives.summarize_drives(read_source(spark, source_dir, "pbp"))


def drive_touchdown_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute touchdown probability by down, distance and field position."""
    return drives.compute_touchdown_probability(read_source(spark, source_dir, "pbp"))


def field_goal_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the field goal make rate by season and distance."""
    return kicking.aggregate_field_goals_by_distance(
        read_source(spark, source_dir, "player_stats")
    )
