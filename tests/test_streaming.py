"""Tests that streaming results match batch results regardless of micro-batch boundaries or failures."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from playmart.sources.readers import SchemaError
from playmart.sources.schemas import PBP
from playmart.sources.tables import Table
from playmart.streaming import feeds, live_tables, queries
from tests.leagues import play, pass_play
from tests.support import arrow_table, write_sources

STREAMS = {
    "distinct_plays": ("pbp", "pbp", live_tables.keep_plays, Table.read),
    "fct_team_game": (
        "pbp",
        "fct_team_game",
        live_tables.keep_team_games,
        live_tables.read_team_games,
    ),
    "passer_totals": (
        "pbp",
        "passer_totals",
        live_tables.keep_passer_totals,
        Table.read,
    ),
    "winning_revisions": (
        "pbp_revisions",
        "pbp_revisions",
        live_tables.keep_latest_revisions,
        Table.read,
    ),
    "hourly_feed_health": (
        "pbp",
        "feed_health",
        live_tables.keep_feed_health,
        Table.read,
    ),
}


def test_stream_fails_on_missing_column_and_resumes_after_file_is_fixed(
    spark, warehouse, tmp_path
):
    table = warehouse.live("pbp")
    input_dir = tmp_path / "pbp.parquet"
    input_dir.mkdir()

    def write_play(play_id, *dropped_columns):
        pq.write_table(
            arrow_table([play(play_id=play_id, epa=0.5)], PBP).drop_columns(
                [*dropped_columns]
            ),
            tmp_path / "draft",
        )
        (tmp_path / "draft").replace(input_dir / f"{play_id}.parquet")

    def build_writer():
        return live_tables.keep_plays(
            feeds.read_feed(spark, str(tmp_path), "pbp"), table
        )

    write_play(1)
    query = build_writer().start()
    try:
        query.processAllAvailable()
        write_play(2, "epa")
        with pytest.raises(StreamingQueryException, match="missing columns: epa in"):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert table.count() == 1

    write_play(2)
    feeds.run_available_now(build_writer())
    assert sorted(map(tuple, table.read().select("play_id", "epa").collect())) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_live_table_is_readable_before_data_arrives(spark, tmp_path):
    (tmp_path / "pbp.parquet").mkdir()
    team_game_df = queries.stream_team_game(spark, str(tmp_path))
    assert "epa_per_play" in team_game_df.columns and team_game_df.collect() == []


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (queries.stream_load_plays, "epa", 0.5),
        (queries.stream_team_game, "plays", 2),
        (queries.stream_passer_totals, "passing_epa", 1.0),
        (queries.stream_revision_upsert, "epa", 1.5),
        (queries.stream_feed_health, "row_count", 2),
    ],
)
def test_streams_single_file_source(spark, tmp_path, job, column, expected):
    event_time = datetime.datetime(2024, 9, 8, 12, tzinfo=datetime.UTC)
    revision = pass_play(
        "Q", epa=1.5, revision_id=1, revised_at=event_time, is_deleted=False
    )
    source_dir = write_sources(
        tmp_path,
        pbp=[pass_play("Q", epa=0.5, time_of_day=event_time)] * 2,
        pbp_revisions=[revision] * 2,
    )
    assert [row[column] for row in job(spark, source_dir).collect()] == [expected]


def test_rejects_single_file_source_with_missing_column(spark, tmp_path):
    pq.write_table(
        arrow_table([play()], PBP).drop_columns(["epa"]), tmp_path / "pbp.parquet"
    )
    with pytest.raises(SchemaError, match="missing columns: epa in"):
        feeds.read_feed(spark, str(tmp_path), "pbp")
