"""Stream writers for the live tables. The caller sets a trigger and starts the query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from playmart.analytics.passers import passer_totals
from playmart.functions.aggregates import sum_columns
from playmart.marts import team_game
from playmart.marts.dimensions import get_rostered_player_ids
from playmart.marts.revisions import PLAY_KEY, winning_revisions
from playmart.marts.staging import stg_pbp
from playmart.operators.joins import lookup_join, split_by_bloom_filter
from playmart.operators.keys import filter_to_key_range
from playmart.quality.feed_health import HOURLY_COUNTS, MONITORED_COLUMNS, hourly_health
from playmart.sources.scratch import pin
from playmart.sources.tables import Table
from playmart.streaming.feeds import Feed, make_upsert_handler, create_stream_writer


def keep_plays(feed: Feed, table: Table) -> DataStreamWriter:
    """Append incoming plays, dropping exact duplicates no matter how late they arrive.

    Each batch is deduplicated against the existing rows with the same play keys. Streaming deduplication would
    keep every play in the state store indefinitely. A replayed batch contains only duplicates, so it adds no rows.
    """
    plays_feed = feed.transform(stg_pbp)
    table.create(plays_feed.rows.schema)

    def append_new_plays(batch_df: DataFrame, _batch_id: int) -> None:
        if not table.snapshot().parts:
            table.append(_deduplicate_backlog(batch_df))
            return
        deduped_df = pin(batch_df.distinct())
        keys_df = deduped_df.select("season", *PLAY_KEY)
        existing_df = lookup_join(
            filter_to_key_range(table.read(), keys_df), keys_df, keys_df.columns, "semi"
        )
        table.append(
            lookup_join(deduped_df, existing_df, batch_df.columns, "anti"),
            rebalance=True,
        )

    return create_stream_writer(plays_feed, table, append_new_plays)


def keep_team_games(feed: Feed, table: Table) -> DataStreamWriter:
    """Maintain partial aggregates per offense and game. Use :func:`read_team_games` to read the fact table."""
    agg_feed = feed.transform(team_game.play_tallies)
    table.create(agg_feed.rows.schema)
    return create_stream_writer(
        agg_feed,
        table,
        make_upsert_handler(table, team_game.KEY, team_game.merge_tallies),
    )


def read_team_games(table: Table) -> DataFrame:
    """Build the team-game fact table from the partial aggregates of all plays ingested so far."""
    return team_game.build_fact_from_aggregates(table.read())


def keep_passer_totals(feed: Feed, table: Table) -> DataStreamWriter:
    """Maintain each passer's regular-season totals.

    The state, one narrow row per passer and season, is small enough for Spark's built-in streaming aggregation.
    Update mode emits the full totals of the passers that changed, so batch writes are idempotent.
    """
    totals_feed = feed.transform(passer_totals)
    table.create(totals_feed.rows.schema)

    def upsert_totals(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = pin(batch_df).coalesce(table.spark.sparkContext.defaultParallelism)
        table.upsert(updates_df, updates_df.select("season", "player_id"))

    return create_stream_writer(totals_feed, table, upsert_totals).outputMode("update")


def keep_latest_revisions(feed: Feed, table: Table) -> DataStreamWriter:
    """Upsert the latest revision of each play.

    A delete is kept as a tombstone, so that a late-arriving older revision cannot restore the play.
    """
    table.create(feed.rows.schema)
    return create_stream_writer(
        feed, table, make_upsert_handler(table, PLAY_KEY, winning_revisions)
    )


def keep_feed_health(
    feed: Feed, schedules: DataFrame, rosters: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain hourly counts of the feed's rows and data quality issues."""
    player_ids_df = pin(get_rostered_player_ids(rosters))

    def count_by_hour(plays_df: DataFrame) -> DataFrame:
        return hourly_health(plays_df, schedules, player_ids_df)

    def merge_counts(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy("hour_start").agg(*sum_columns(*HOURLY_COUNTS))

    monitored_feed = feed.transform(lambda df: df.select(*MONITORED_COLUMNS))
    table.create(count_by_hour(monitored_feed.rows).schema)
    return create_stream_writer(
        monitored_feed,
        table,
        make_upsert_handler(
            table, ["hour_start"], merge_counts, summarize=count_by_hour
        ),
    )


def _deduplicate_backlog(df: DataFrame) -> DataFrame:
    """Deduplicate the first micro-batch, which contains the whole backlog.

    A row with a unique hash has no duplicate and skips the shuffle. Only the others are compared on all columns.
    """
    # ``distinct`` normalizes -0.0 to 0.0. Adding zero does the same for the rows that bypass it.
    df = df.withColumns(
        {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns))
    duplicate_hashes_df = pin(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df, unique_df = split_by_bloom_filter(hashed_df, duplicate_hashes_df)
    return unique_df.union(candidates_df.distinct()).drop("_hash")
