"""Data quality checks and audits that run directly against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.marts.dimensions import dim_player, dim_team, get_rostered_player_ids
from playmart.marts.player_game import fct_player_game
from playmart.marts.staging import stg_pbp, stg_rosters, stg_schedules
from playmart.marts.team_game import fct_team_game
from playmart.operators.concurrency import run_concurrently
from playmart.operators.profiling import column_profile
from playmart.quality import audits, reconcile
from playmart.quality.checks import run_checks
from playmart.quality.suite import CHECKS
from playmart.sources.readers import read_source, read_sources
from playmart.sources.scratch import pin


def unpublished_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the checked models without publishing them. Pass them to a check's ``violations`` to get failing rows."""
    sources = read_sources(spark, source_dir, ["pbp", "rosters", "schedules"])
    plays = stg_pbp(sources["pbp"])
    player_games = fct_player_game(plays, ["team"])
    team_games = fct_team_game(plays, [])
    return {
        "stg_pbp": plays,
        "stg_schedules": stg_schedules(sources["schedules"]),
        "fct_player_game": player_games,
        "fct_team_game": team_games,
        "dim_player": dim_player(stg_rosters(sources["rosters"])),
        "dim_team": dim_team(player_games, team_games),
    }


def run_data_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all 21 checks in report-only mode and return the failure count for each.

    Several checks read each mart, so its checked columns are checkpointed first.
    """
    models = unpublished_models(spark, source_dir)

    def checkpoint_checked_columns(name: str) -> DataFrame:
        columns = {
            column
            for check in CHECKS
            if name in check.tables
            for column in check.columns
        }
        return pin(models[name].select(*sorted(columns)))

    models |= run_concurrently(
        spark,
        checkpoint_checked_columns,
        ["fct_player_game", "fct_team_game", "dim_player"],
    )
    models["dim_team"] = dim_team(models["fct_player_game"], models["fct_team_game"])
    return run_checks(models, CHECKS)


def check_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List null and duplicate keys in plays, rosters and box scores."""
    return audits.source_key_violations(
        read_sources(spark, source_dir, audits.SOURCE_KEYS)
    )


def check_orphan_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """List player-games whose player is not on any roster."""
    player_games = fct_player_game(
        read_source(spark, source_dir, "pbp"), ["player_name", "season", "team"]
    )
    return audits.orphan_players(
        player_games, get_rostered_player_ids(read_source(spark, source_dir, "rosters"))
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List invalid season and game types that would block a build."""
    table_names = [check.model for check in audits.SOURCE_VALUE_CHECKS]
    return audits.unaccepted_values(read_sources(spark, source_dir, table_names))


def check_fact_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """List out-of-range success rates, and completions or receptions that exceed attempts or targets."""
    plays = read_source(spark, source_dir, "pbp")
    return audits.bound_violations(fct_player_game(plays, []), fct_team_game(plays, []))


def reconcile_dropbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare qualifying passers' dropbacks with their official attempts plus sacks."""
    player_games = fct_player_game(read_source(spark, source_dir, "pbp"), ["season"])
    return reconcile.dropback_parity(
        player_games, read_source(spark, source_dir, "player_stats")
    )


def reconcile_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """List counting stats that differ between play-by-play data and official box scores."""
    player_games = fct_player_game(read_source(spark, source_dir, "pbp"), [])
    return reconcile.box_score_differences(
        player_games, read_source(spark, source_dir, "player_stats")
    )


def player_vs_team_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List team-games where summed player stats differ from the team totals."""
    plays = read_source(spark, source_dir, "pbp")
    return reconcile.team_total_gaps(
        fct_player_game(plays, ["team"]), fct_team_game(plays, [])
    )


def schedule_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether plays and box scores are available for each game."""
    sources = read_sources(spark, source_dir, ["schedules", "pbp", "player_stats"])
    return reconcile.schedule_coverage(
        sources["schedules"], sources["pbp"], sources["player_stats"]
    )


def name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List abbreviated names shared by multiple players within a season."""
    return audits.name_collisions(
        fct_player_game(
            read_source(spark, source_dir, "pbp"), ["player_name", "season"]
        )
    )


def fumble_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count lost fumbles not committed by the offense, by play type."""
    return audits.fumble_attribution(
        read_source(spark, source_dir, "pbp", fumble_lost=1)
    )


def sparse_columns_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """List seasons in which an otherwise populated source column is entirely null."""
    return audits.sparse_source_columns(read_sources(spark, source_dir))


def cpoe_rollup_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the error from aggregating a passer's CPOE from game-level rather than play-level values."""
    return audits.cpoe_rollup_error(read_source(spark, source_dir, "pbp"))


def season_rollover_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag games that the current-season rule would assign to the wrong season."""
    return audits.season_rollover(
        stg_schedules(read_source(spark, source_dir, "schedules"))
    )


def revision_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the delay between games and their play revisions."""
    schedules = stg_schedules(read_source(spark, source_dir, "schedules"))
    return audits.revision_delays(
        read_source(spark, source_dir, "pbp_revisions"), schedules
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every play-by-play column by season to detect drift before a load."""
    return column_profile(read_source(spark, source_dir, "pbp"), "season")
