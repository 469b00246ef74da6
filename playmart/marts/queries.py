"""Entry points that build individual models directly from a directory of source tables.

Each mart is written to the warehouse at ``root`` and the stored table is returned. Without a root, it is written to a
new warehouse in the shared scratch directory. :mod:`playmart.plans.build` builds all models with data quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.marts import dimensions, player_game, staging, team_game
from playmart.marts.revisions import compute_restatements
from playmart.sources.readers import read_source
from playmart.sources.warehouse import Warehouse, publish_view


def stg_pbp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view of plays with their modelled columns."""
    return publish_view(
        staging.stg_pbp(read_source(spark, source_dir, "pbp")), "stg_pbp"
    )


def stg_player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view of official box scores."""
    return publish_view(
        staging.stg_player_stats(read_source(spark, source_dir, "player_stats")),
        "stg_player_stats",
    )


def stg_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view of roster records."""
    return publish_view(
        staging.stg_rosters(read_source(spark, source_dir, "rosters")), "stg_rosters"
    )


def stg_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view of games, plus ``stg_schedules_unparsed`` for values that failed to parse."""
    schedules = read_source(spark, source_dir, "schedules")
    publish_view(
        staging.find_unparsed_schedule_values(schedules), "stg_schedules_unparsed"
    )
    return publish_view(staging.stg_schedules(schedules), "stg_schedules")


def unparsed_schedule_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the game dates and kickoff times that staging cannot parse."""
    return staging.find_unparsed_schedule_values(
        read_source(spark, source_dir, "schedules")
    )


def fct_player_game(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the player-game fact table."""
    fact_df = player_game.fct_player_game(read_source(spark, source_dir, "pbp"))
    return (
        Warehouse(spark, root).mart("fct_player_game").replace(fact_df, rebalance=True)
    )


def fct_team_game(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the team-game fact table."""
    fact_df = team_game.fct_team_game(read_source(spark, source_dir, "pbp"))
    return Warehouse(spark, root).mart("fct_team_game").replace(fact_df, rebalance=True)


def dim_player(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the player dimension."""
    players = dimensions.dim_player(read_source(spark, source_dir, "rosters"))
    return Warehouse(spark, root).mart("dim_player").replace(players)


def dim_team(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the team dimension."""
    plays = read_source(spark, source_dir, "pbp")
    teams = dimensions.dim_team(
        player_game.fct_player_game(plays, ["team"]), team_game.fct_team_game(plays, [])
    )
    return Warehouse(spark, root).mart("dim_team").replace(teams)


def restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the published player-game metrics changed by the incoming revisions."""
    return compute_restatements(
        read_source(spark, source_dir, "pbp"),
        read_source(spark, source_dir, "pbp_revisions"),
    )
