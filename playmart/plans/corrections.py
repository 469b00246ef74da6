"""Apply late-arriving corrections to stored tables between full refreshes.

Each table is updated atomically, and applying a batch of revisions is idempotent, so an interrupted job
can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, least, lit

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.marts.dimensions import dim_team
from playmart.marts.filters import prefilter_plays_by_games
from playmart.marts.player_game import fct_player_game
from playmart.marts.revisions import (
    PLAY_KEY,
    apply_revisions,
    get_upserted_plays,
    get_affected_games,
    winning_revisions,
)
from playmart.marts.staging import stg_pbp
from playmart.marts.team_game import fct_team_game
from playmart.operators.concurrency import run_concurrently
from playmart.operators.joins import lookup_join, with_keys
from playmart.operators.keys import filter_to_key_range
from playmart.plans.load import replace_plays
from playmart.quality.checks import RowCheck, Tables
from playmart.quality.suite import get_single_table_checks
from playmart.sources.schemas import PBP_REVISIONS
from playmart.sources.scratch import pin
from playmart.sources.tables import MissingTableError, Table
from playmart.sources.warehouse import Warehouse

# Staging columns not used by either fact table or by any check.
_ANALYSIS_ONLY_COLUMNS = (
    "play_id",
    "down",
    "ydstogo",
    "yardline_100",
    "qtr",
    "goal_to_go",
    "drive",
    "wpa",
    "qb_epa",
    "air_epa",
    "yac_epa",
    "ep",
    "incomplete_pass",
    "yards_after_catch",
    "qb_hit",
    "penalty",
)


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Apply updates, inserts and deletes to the stored plays. Only files containing a revised play are rewritten.

    The latest revision of each play is stored in the raw table ``pbp_revisions``, so batches may arrive out of order:
    a late-arriving older revision is ignored.
    """
    plays_table = _require_built(warehouse.raw("pbp"))
    revisions_table = warehouse.raw("pbp_revisions")
    candidates = revisions.select(*PBP_REVISIONS.names)
    if revisions_table.snapshot():
        incoming_keys = candidates.select(*PLAY_KEY)
        candidates = candidates.union(
            lookup_join(
                filter_to_key_range(revisions_table.read(), incoming_keys),
                incoming_keys,
                PLAY_KEY,
                "semi",
            )
        )
    latest_revisions = pin(winning_revisions(candidates))
    revisions_table.upsert(latest_revisions, latest_revisions.select(*PLAY_KEY))
    replace_plays(
        plays_table,
        get_upserted_plays(latest_revisions),
        latest_revisions.select(*PLAY_KEY),
    )


def update_fact(
    fact: Table,
    transform: Callable[[DataFrame], DataFrame],
    plays: DataFrame,
    revisions: DataFrame,
) -> DataFrame:
    """Rebuild a fact table's rows for the revised games, without running checks, and return the affected game IDs.

    ``transform`` computes the fact rows from plays, independently per game. ``revisions`` must include every
    revision issued since ``plays`` was received. Fact rows may be updated, inserted or deleted.
    """
    games = pin(get_affected_games(revisions))
    _require_built(fact).upsert(
        transform(apply_revisions(_filter_plays_by_games(plays, games), revisions)),
        games,
    )
    return games


def apply_corrections(
    warehouse: Warehouse, revisions: DataFrame, *, count_plays: bool = False
) -> DataFrame:
    """Merge a batch of revisions into the raw plays, and update the marts for each game that passes its checks.

    Returns the affected games with ``failed_checks`` and a ``status`` of ``published`` or ``held``. Both fact tables
    keep a held game's previous rows until a later batch fixes it. ``count_plays`` adds ``play_rows``,
    the game's stored play count after the merge, without an extra scan.
    """
    fact_tables = {
        transform: _require_built(warehouse.mart(transform.__name__))
        for transform in (fct_player_game, fct_team_game)
    }
    merge_revisions(warehouse, revisions)
    games = pin(get_affected_games(revisions))
    # Materialize these plays once so that the two fact builds and the checks do not each rescan the table.
    plays = pin(
        stg_pbp(_filter_plays_by_games(warehouse.raw("pbp").read(), games)).drop(
            *_ANALYSIS_ONLY_COLUMNS
        )
    )
    rebuilt_facts = run_concurrently(
        warehouse.spark, lambda transform: pin(transform(plays)), fact_tables
    )
    check_results = pin(
        _check_games(
            games,
            {"stg_pbp": plays}
            | {
                transform.__name__: rebuilt_facts[transform]
                for transform in fact_tables
            },
        )
    )

    valid_games = check_results.filter("status = 'published'").select("game_id")
    valid_facts = {
        transform: lookup_join(df, valid_games, ["game_id"], "semi")
        for transform, df in rebuilt_facts.items()
    }
    run_concurrently(
        warehouse.spark,
        lambda transform: fact_tables[transform].upsert(
            valid_facts[transform], valid_games
        ),
        fact_tables,
    )
    warehouse.mart("dim_team").replace(
        dim_team(*(fact.read() for fact in fact_tables.values()))
    )
    return check_results if count_plays else check_results.drop("play_rows")


def _require_built(table: Table) -> Table:
    if table.snapshot() is None:
        raise MissingTableError(
            f"{table.path} must be built in full before it can be updated"
        )
    return table


def _filter_plays_by_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    return with_keys(prefilter_plays_by_games(plays, games), games)


def _check_games(games: DataFrame, models: Tables) -> DataFrame:
    """Run row-level checks and count plays per game. Uniqueness is not checked: a rebuilt game cannot have duplicate keys."""

    def count_failed_checks(model_name: str, df: DataFrame) -> DataFrame:
        checks = [
            check
            for check in get_single_table_checks(model_name)
            if isinstance(check, RowCheck)
        ]
        failed_count = sum(least(count_if(check.offends()), lit(1)) for check in checks)
        play_count = count("game_id") if model_name == "stg_pbp" else lit(0)
        return df.groupBy("game_id").agg(
            failed_count.alias("failed"), play_count.alias("play_rows")
        )

    zero_counts = games.select("game_id", *alias_expressions(failed="0", play_rows="0"))
    counts = reduce(
        DataFrame.union, map(count_failed_checks, models, models.values()), zero_counts
    )
    return counts.groupBy("game_id").agg(
        *alias_expressions(
            status="if(sum(failed) = 0, 'published', 'held')",
            failed_checks="int(sum(failed))",
        ),
        *sum_columns("play_rows"),
    )
