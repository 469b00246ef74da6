"""Warehouse job entry points. Each reads a directory of source tables and returns its stored output or a report.

Jobs run against the warehouse at ``root``. If omitted, a new warehouse is created in the shared scratch directory.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.marts.player_game import fct_player_game
from playmart.marts.revisions import apply_revisions
from playmart.marts.staging import stg_pbp
from playmart.marts.team_game import fct_team_game
from playmart.operators.joins import lookup_join
from playmart.plans import corrections, load
from playmart.plans.build import build_marts
from playmart.plans.refresh import refresh
from playmart.plans.serving import Reports
from playmart.sources.readers import read_source, read_sources, create_local_dataframe
from playmart.sources.warehouse import Warehouse

# Default run dates are fixed to keep jobs reproducible: a Tuesday in the middle
# of the 2025 season, and the last day before that season kicked off.
MID_SEASON = datetime.date(2025, 11, 18)
DAY_BEFORE_KICKOFF = datetime.date(2025, 9, 3)


def weekly_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: datetime.date = MID_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Reload the raw tables, build and check every model, and report on each."""
    return refresh(
        Warehouse(spark, root), read_sources(spark, source_dir), run_date
    ).as_table(spark)


def load_raw_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: datetime.date = DAY_BEFORE_KICKOFF,
    root: str | None = None,
) -> DataFrame:
    """Overwrite the four raw tables, and report their row and null counts per season."""
    return load.load_report(
        load.load_to_date(
            Warehouse(spark, root), read_sources(spark, source_dir), run_date
        )
    )


def ingest_landed_plays(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Ingest landed lines as typed plays, quarantine invalid ones, and return both accepted and rejected rows."""
    warehouse = Warehouse(spark, root)
    load.ingest_lines(warehouse, read_source(spark, source_dir, "pbp_landing"))
    accepted = warehouse.raw("pbp_landed").read()
    rejected = warehouse.raw("pbp_quarantine").read()
    return rejected.drop("raw_line").unionByName(accepted, allowMissingColumns=True)


def build_marts_gated(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Build the marts from the original plays, then from the corrected plays, and report on both runs.

    Corrections are not validated on ingestion. If they fail a check, the marts keep the first run's rows.
    """
    warehouse = Warehouse(spark, root)
    original = read_sources(spark, source_dir)
    corrected = original | {
        "pbp": apply_revisions(
            original["pbp"], read_source(spark, source_dir, "pbp_revisions")
        )
    }
    rows = []
    for run, raw_tables in enumerate((original, corrected), start=1):
        report = build_marts(warehouse, raw_tables)
        for name, outcome in report.outcomes.items():
            visible_rows = (
                outcome.row_count if outcome.published else warehouse.mart(name).count()
            )
            rows.append((run, name, outcome.status, visible_rows, report.ok))
    return create_local_dataframe(
        spark,
        rows,
        "run int, model string, status string, row_count bigint, run_ok boolean",
    )


def merge_play_revisions(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Merge corrections into the raw ``pbp`` table, loading it first if it is missing, and return the table."""
    warehouse = Warehouse(spark, root)
    pbp_table = warehouse.raw("pbp")
    if pbp_table.snapshot() is None:
        pbp_table.replace(stg_pbp(read_source(spark, source_dir, "pbp")))
    corrections.merge_revisions(
        warehouse, read_source(spark, source_dir, "pbp_revisions")
    )
    return pbp_table.read()


def incremental_team_game(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the corrected games of the team-game fact, and return it with those games marked ``refreshed``."""
    return _updated_fact(Warehouse(spark, root), source_dir, fct_team_game)


def incremental_player_game(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the corrected games of the player-game fact, and return it with those games marked ``refreshed``."""
    return _updated_fact(Warehouse(spark, root), source_dir, fct_player_game)


def serve_team_rankings(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return the latest rankings as served for three requests: initial, repeated, and after corrections."""
    warehouse = Warehouse(spark, root)
    plays = read_source(spark, source_dir, "pbp")
    fact = warehouse.mart("fct_team_game")
    cache = Reports(warehouse)
    fact.replace(fct_team_game(plays), rebalance=True)
    results = [cache.team_rankings(), cache.team_rankings()]
    fact.replace(
        fct_team_game(
            apply_revisions(plays, read_source(spark, source_dir, "pbp_revisions"))
        ),
        rebalance=True,
    )
    results.append(cache.team_rankings())
    numbered = (
        df.select(lit(request_id).alias("request"), "*")
        for request_id, df in enumerate(results, start=1)
    )
    return reduce(DataFrame.unionByName, numbered)


def query_stored_warehouse(
    spark: SparkSession, source_dir: str, *, root: str | None = None
) -> DataFrame:
    """Query the model inventory from a new session after a refresh, and again after reloading only the raw tables."""
    warehouse = Warehouse(spark, root)
    sources = read_sources(spark, source_dir)

    def query_inventory(request_id: int) -> DataFrame:
        inventory = Reports(Warehouse(spark.newSession(), warehouse.root)).inventory()
        rows = [(request_id, *row) for row in inventory.collect()]
        return create_local_dataframe(
            spark, rows, f"request int, {inventory.schema.toDDL()}"
        )

    refresh(warehouse, sources, DAY_BEFORE_KICKOFF)
    initial_inventory = query_inventory(1)
    load.load_to_date(warehouse, sources, MID_SEASON)
    return initial_inventory.union(query_inventory(2))


def _updated_fact(
    warehouse: Warehouse, source_dir: str, build_fact: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Incrementally update and return a fact table, first building it from the original plays if it is missing."""
    plays, revisions = read_sources(
        warehouse.spark, source_dir, ["pbp", "pbp_revisions"]
    ).values()
    fact = warehouse.mart(build_fact.__name__)
    if fact.snapshot() is None:
        fact.replace(build_fact(plays), rebalance=True)
    refreshed_games = corrections.update_fact(fact, build_fact, plays, revisions)
    return lookup_join(
        fact.read(), refreshed_games.withColumn("refreshed", lit(True)), ["game_id"]
    ).fillna({"refreshed": False})
