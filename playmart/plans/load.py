"""Load source data into the raw layer."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.functions.dates import season_of
from playmart.marts.revisions import PLAY_KEY
from playmart.operators.concurrency import (
    run_concurrently,
    ensure_parallelism,
    run_speculatively,
)
from playmart.operators.joins import lookup_join
from playmart.operators.keys import first_per_key, filter_to_key_range
from playmart.sources.landing import parse_lines
from playmart.sources.readers import (
    FIRST_SEASON,
    filter_seasons,
    create_local_dataframe,
)
from playmart.sources.schemas import PBP, PLAY
from playmart.sources.scratch import pin
from playmart.sources.tables import Table
from playmart.sources.warehouse import Warehouse

_EMPTY_FACT_SCHEMA = "game_id string, plays bigint, total_epa double"


def load_seasons(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    first_season: int,
    last_season: int | Column,
) -> dict[str, DataFrame]:
    """Overwrite each raw table with its source rows for a season range, and return the stored tables.

    The load is idempotent, needs no shuffle, and drops seasons outside the range. All tables are staged
    before any is published, so a failed write leaves the raw layer unchanged and the staged files are
    cleaned up. Publishing is not atomic across tables: an interruption at that point leaves some tables
    stale until the next load.

    ``pbp`` is most of the work and goes first, so its failure is not delayed by writes that would be discarded.
    """
    tables = {name: warehouse.raw(name) for name in sources}
    filtered_sources = {
        name: filter_seasons(df, first_season, last_season)
        for name, df in sources.items()
    }
    load_order = sorted(tables, key=lambda name: name != "pbp")
    try:
        snapshots = run_speculatively(
            warehouse.spark,
            lambda name: tables[name].stage(filtered_sources[name]),
            load_order,
        )
        for name, snapshot in snapshots.items():
            tables[name].publish(snapshot)
    finally:
        for table in tables.values():
            table.discard_staged()
    return {name: table.read(snapshots[name]) for name, table in tables.items()}


def load_to_date(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    run_date: datetime.date,
    first_season: int = FIRST_SEASON,
) -> dict[str, DataFrame]:
    """Load every season from ``first_season`` through the season in progress on ``run_date``."""
    return load_seasons(
        warehouse,
        sources,
        first_season,
        season_of(lit(run_date.isoformat()).cast("date")),
    )


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and null cells per table and season. A spike in nulls indicates degraded source data."""

    def count_rows_and_nulls(name: str, df: DataFrame) -> DataFrame:
        # Use a single null-count aggregate; one per column would exceed the codegen limit on the widest table.
        null_count_sql = f"size(array_remove(array({', '.join(f'`{column}` IS NULL' for column in df.columns)}), false))"
        season_counts = df.groupBy("season").agg(
            *alias_expressions(
                row_count="count(*)", null_cells=f"sum({null_count_sql})"
            )
        )
        return season_counts.select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        (count_rows_and_nulls(name, df) for name, df in tables.items()),
    )


def season_report(df: DataFrame, first_season: int, last_season: int) -> DataFrame:
    """Count the rows loaded per season in a range, including empty seasons, with running and overall totals."""
    seasons = create_local_dataframe(
        df.sparkSession,
        [(season,) for season in range(first_season, last_season + 1)],
        "season int",
    )
    season_counts = seasons.join(
        df.groupBy("season").count(), "season", "left"
    ).selectExpr("season", "coalesce(count, 0) AS rows_loaded")
    running_window = Window.orderBy("season")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("rows_loaded")
    return season_counts.withColumns(
        {
            "running_total": total.over(running_window),
            "table_total": total.over(full_window),
        }
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse a batch of landed lines, upsert them into ``pbp_landed`` and ``pbp_quarantine``, and return the parsed rows.

    Valid rows keep their line ID and file name. Rejected rows keep their raw text and a reject reason so they
    can be repaired. A redelivered line replaces its previous version in either table.
    """
    parsed = pin(
        parse_lines(ensure_parallelism(lines)).withColumn(
            "raw_line", expr("if(reject_reason IS NULL, NULL, raw_line)")
        )
    )
    updates = {
        "pbp_landed": parsed.filter("reject_reason IS NULL").drop(
            "raw_line", "reject_reason"
        ),
        "pbp_quarantine": parsed.filter("reject_reason IS NOT NULL").drop(*PLAY.names),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.raw(name).upsert(
            updates[name], parsed.select("line_id")
        ),
        updates,
    )
    return parsed


def land_plays(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run :func:`ingest_lines`, then upsert each delivered play's latest line into raw ``pbp`` for the next build."""
    parsed = ingest_lines(warehouse, lines)
    keys = pin(parsed.filter("reject_reason IS NULL").select(*PLAY_KEY).distinct())
    landed = lookup_join(
        filter_to_key_range(warehouse.raw("pbp_landed").read(), keys),
        keys,
        PLAY_KEY,
        "semi",
    )
    pbp_table = warehouse.raw("pbp")
    pbp_table.create(PBP)
    replace_plays(pbp_table, get_latest_lines(landed), keys)
    return parsed


def get_latest_lines(landed: DataFrame) -> DataFrame:
    """Deduplicate lines by play key, keeping the highest ``line_id`` regardless of arrival order."""
    return first_per_key(landed, PLAY_KEY, [desc("line_id")])


def replace_plays(pbp_table: Table, updates: DataFrame, keys: DataFrame) -> None:
    """Delete the plays matching ``keys`` and insert ``updates``. Columns outside the ``PLAY`` schema are set to null."""
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in pbp_table.read().dtypes
        if name not in PLAY.names
    }
    pbp_table.upsert(updates.select(*PLAY.names).withColumns(null_columns), keys)


def landing_report(warehouse: Warehouse) -> DataFrame:
    """Summarize each landed file: rejected lines, stored plays, and fact table metrics for those plays' games."""

    def aggregate_by_game(name: str, **aggregations: str) -> DataFrame:
        fact = warehouse.mart(name)
        df = (
            fact.read()
            if fact.snapshot()
            else create_local_dataframe(warehouse.spark, [], _EMPTY_FACT_SCHEMA)
        )
        return df.groupBy("game_id").agg(*alias_expressions(**aggregations))

    stored_plays = get_latest_lines(warehouse.raw("pbp_landed").read()).join(
        warehouse.raw("pbp").read(), [*PLAY_KEY], "semi"
    )
    game_metrics = (
        stored_plays.groupBy("file_name", "game_id")
        .count()
        .join(
            aggregate_by_game(
                "fct_team_game", team_plays="sum(plays)", team_epa="sum(total_epa)"
            ),
            "game_id",
            "left",
        )
        .join(
            aggregate_by_game("fct_player_game", player_rows="count(*)"),
            "game_id",
            "left",
        )
    )
    rejected = warehouse.raw("pbp_quarantine").read().select("file_name", "line_id")
    return (
        game_metrics.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *alias_expressions(
                rejected_lines="count(line_id)",
                stored_plays="coalesce(sum(count), 0)",
                games="count(game_id)",
            ),
            *sum_columns("team_plays", "team_epa"),
            *alias_expressions(player_rows="coalesce(sum(player_rows), 0)"),
        )
    )
