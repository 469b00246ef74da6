"""Queries that process all available files in a source directory and return the updated live table.

When rerun with the same ``root``, a stream resumes from its checkpoint. Without a root it starts in a
new warehouse in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.readers import read_source
from playmart.sources.warehouse import Warehouse
from playmart.streaming import live_tables
from playmart.streaming.feeds import run_available_now, read_feed


def stream_load_plays(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Ingest new plays, dropping exact duplicates."""
    table = Warehouse(spark, root).live("pbp")
    run_available_now(
        live_tables.keep_plays(read_feed(spark, source_dir, "pbp"), table)
    )
    return table.read()


def stream_team_game(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Incrementally update the team-game fact table."""
    table = Warehouse(spark, root).live("fct_team_game")
    run_available_now(
        live_tables.keep_team_games(read_feed(spark, source_dir, "pbp"), table)
    )
    return live_tables.read_team_games(table)


def stream_passer_totals(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Incrementally update each passer's regular-season totals."""
    table = Warehouse(spark, root).live("passer_totals")
    run_available_now(
        live_tables.keep_passer_totals(read_feed(spark, source_dir, "pbp"), table)
    )
    return table.read()


def stream_revision_upsert(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each corrected play."""
    table = Warehouse(spark, root).live("pbp_revisions")
    run_available_now(
        live_tables.keep_latest_revisions(
            read_feed(spark, source_dir, "pbp_revisions"), table
        )
    )
    return table.read()


def stream_feed_health(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Monitor the play feed for missing ratings, unscheduled games and unknown players."""
    table = Warehouse(spark, root).live("feed_health")
    schedules = read_source(spark, source_dir, "schedules")
    rosters = read_source(spark, source_dir, "rosters")
    run_available_now(
        live_tables.keep_feed_health(
            read_feed(spark, source_dir, "pbp"), schedules, rosters, table
        )
    )
    return table.read()
