"""Test that jobs avoid unnecessary shuffles, sorts, scans and storage of full play rows."""

import datetime
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from playmart.learning.expected_points import build_play_outcomes
from playmart.marts import play_order
from playmart.marts.player_game import fct_player_game
from playmart.marts.revisions import apply_revisions
from playmart.marts.team_game import fct_team_game
from playmart.operators import joins
from playmart.operators.concurrency import run_speculatively
from playmart.plans import corrections, serving
from playmart.plans.corrections import apply_corrections, merge_revisions
from playmart.plans.load import load_seasons
from playmart.plans.refresh import refresh, storage_report
from playmart.sources.readers import read_sources
from playmart.sources.scratch import pin
from playmart.sources.tables import Table
from playmart.streaming.queries import stream_load_plays
from tests.leagues import revision, rush
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reading,
    collect_records,
    settings,
    write_sources,
)

PLAYS = 2000
REVISIONS = [
    revision(1, 1, rush("R", game_id="G0", season=2023, play_id=0.0, yards_gained=7.0)),
    revision(2, 1, rush("R", game_id="G1", season=2024, play_id=1.0), withdrawn=True),
]


def plays(spark):
    """Generate 20 games of 100 plays each, alternating between two seasons."""
    df = spark.range(PLAYS, numPartitions=2).crossJoin(
        broadcast(make_dataframe(spark, "pbp", [rush("R", qtr=1.0)]))
    )
    exprs = {
        "game_id": "concat('G', id % 20)",
        "season": "int(2023 + id % 2)",
        "play_id": "double(id)",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()}).drop(
        "id"
    )


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written by shuffles whose output includes ``column``."""

    def count_in_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            name == "Exchange" and f"{column}#" in node.output().toString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def shuffled_plays(monkeypatch):
    """Record the number of full play rows shuffled for each table write during a test."""
    counts, original_stage = [], Table.stage

    def counting_stage(table, df, **options):
        counts.append(count_shuffled_rows(df, "yards_gained"))
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", counting_stage)
    return counts


def test_season_partitioned_write_avoids_sort(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, str(tmp_path), by_season=True)
    assert table.replace(plays(session)).count() == PLAYS
    (load_dir,) = (tmp_path / "data").iterdir()
    session.read.parquet(str(load_dir)).createTempView("stored")
    plan = session.sql("EXPLAIN INSERT INTO stored SELECT * FROM stored").first().plan
    assert "WriteFiles" in plan and "Sort" not in plan


def test_no_other_table_is_written_when_large_pbp_load_fails(spark, warehouse):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    failing_df = spark.range(
        100 * num_partitions, numPartitions=num_partitions
    ).selectExpr(
        "2024 AS season", "if(id % 100 = 99, raise_error('feed lost'), id) AS play_id"
    )
    with pytest.raises(Exception, match="feed lost"):
        load_seasons(
            warehouse,
            {
                "rosters": make_dataframe(spark, "rosters", [{"season": 2024}]),
                "pbp": failing_df,
            },
            2014,
            2025,
        )
    assert warehouse.tables() == [warehouse.raw("pbp")]


def test_staged_plays_are_cleaned_up_when_another_table_fails(spark, warehouse):
    failing_df = spark.range(2).selectExpr(
        "2024 AS season", "if(id = 1, raise_error('feed lost'), 'AAA') AS team"
    )
    with pytest.raises(Exception, match="feed lost"):
        load_seasons(
            warehouse, {"pbp": plays(spark), "rosters": failing_df}, 2014, 2025
        )
    assert (warehouse.raw("pbp").snapshot(), warehouse.raw("pbp").unused_paths()) == (
        None,
        [],
    )


def test_speculative_jobs_start_once_cores_are_idle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    marker_file = tmp_path / "started"

    def wait_for_marker(_):
        deadline = time.monotonic() + 60
        while not marker_file.exists() and time.monotonic() < deadline:
            time.sleep(0.05)
        return marker_file.exists()

    jobs = {
        "first": spark.sparkContext.parallelize([0], 1).map(wait_for_marker).collect,
        "second": marker_file.touch,
    }
    assert run_speculatively(spark, lambda name: jobs[name](), jobs) == {
        "first": [True],
        "second": None,
    }


def test_table_version_is_smaller_than_default_parquet(spark, tmp_path):
    def get_size_bytes(directory):
        return sum(
            file.stat().st_size for file in (tmp_path / directory).rglob("*.parquet")
        )

    df = plays(spark).withColumn(
        "play_desc", F.expr("concat('R runs up the middle on play ', play_id)")
    )
    Table(spark, str(tmp_path / "table")).replace(df)
    df.write.parquet(str(tmp_path / "plain"))
    assert get_size_bytes("table") < 0.9 * get_size_bytes("plain")


def test_storage_report_opens_each_file_once_without_scanning_rows(spark, warehouse):
    table = warehouse.raw("pbp")
    files = (
        table.replace(plays(spark).filter("season = 2023")).inputFiles()
        + table.replace(plays(spark)).inputFiles()
    )
    with reading(spark) as input_metrics:
        report = storage_report(warehouse)
    assert report.filter("table_name = 'pbp'").first() == (
        "pbp",
        2,
        PLAYS,
        PLAYS // 2,
        PLAYS * 3 // 2,
    )
    assert (input_metrics.rows, input_metrics.stages) == (len(files), 1)


def test_refresh_does_not_rescan_loaded_tables_for_row_counts(
    spark, warehouse, tmp_path
):
    box_scores = [*[{"season": 2024}] * 500, {"season": 2013}, {}]
    sources = read_sources(
        spark, write_sources(tmp_path / "sources", player_stats=box_scores)
    )
    with reading(spark) as input_metrics:
        report = refresh(warehouse, sources, datetime.date(2024, 11, 18))
    assert report.loaded_rows == {
        "pbp": 0,
        "player_stats": 500,
        "rosters": 0,
        "schedules": 0,
    }
    assert input_metrics.rows < 2 * 500


def test_merge_does_not_shuffle_unchanged_plays(
    spark, warehouse, no_broadcasts, shuffled_plays
):
    warehouse.raw("pbp").replace(plays(spark))
    merge_revisions(warehouse, make_dataframe(spark, "pbp_revisions", REVISIONS))
    stored_plays = warehouse.raw("pbp").read()
    assert (stored_plays.count(), stored_plays.filter("yards_gained = 7").count()) == (
        PLAYS - 1,
        1,
    )
    assert sum(shuffled_plays) < 10


@pytest.mark.parametrize(
    ("words", "kind"), [(joins.FILTER_WORDS, "bigint"), (1, "bigint"), (1, "int")]
)
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    values = [None, *range(200)] * 2
    key_values = [None, 3, *range(0, 300, 3)]
    df = make_dataframe(spark, "n bigint", [{"n": n} for n in values])
    keys_df = make_dataframe(spark, f"n {kind}", [{"n": n} for n in key_values])
    for join_func, keeps_matches in (
        (joins.with_keys, True),
        (joins.without_keys, False),
    ):
        actual = [row.n for row in join_func(df, keys_df).collect()]
        assert sorted(actual, key=str) == sorted(
            (n for n in values if (n in key_values) == keeps_matches), key=str
        )


def test_apply_revisions_does_not_shuffle_unchanged_plays(
    spark, warehouse, no_broadcasts
):
    corrected_plays = apply_revisions(
        warehouse.raw("pbp").replace(plays(spark)),
        make_dataframe(spark, "pbp_revisions", REVISIONS),
    )
    assert (
        corrected_plays.count(),
        corrected_plays.filter("yards_gained = 7").count(),
    ) == (PLAYS - 1, 1)
    assert count_shuffled_rows(corrected_plays, "yards_gained") < 10


def test_fact_rebuild_shuffles_only_corrected_games(
    spark, warehouse, no_broadcasts, monkeypatch
):
    stored_plays = warehouse.raw("pbp").replace(plays(spark))
    counts = []
    for build_fact in (fct_player_game, fct_team_game):
        warehouse.mart(build_fact.__name__).create(build_fact(stored_plays).schema)
    monkeypatch.setattr(
        corrections,
        "pin",
        lambda df: counts.append(count_shuffled_rows(df, "success")) or pin(df),
    )
    sparse_revisions = [
        revision(n, 1, rush("R", game_id=f"G{n}", season=2023, play_id=float(n)))
        for n in (0, 8)
    ]
    apply_corrections(
        warehouse, make_dataframe(spark, "pbp_revisions", sparse_revisions)
    )
    assert dict(
        warehouse.mart("fct_team_game").read().select("game_id", "plays").collect()
    ) == {"G0": 100, "G8": 100}
    assert max(counts) == 200


def test_plays_of_corrected_games_are_fetched_once(spark, warehouse, monkeypatch):
    stored_plays = warehouse.raw("pbp").replace(plays(spark))
    for build_fact in (fct_player_game, fct_team_game):
        warehouse.mart(build_fact.__name__).create(build_fact(stored_plays).schema)
    revisions = make_dataframe(spark, "pbp_revisions", REVISIONS)
    merge_revisions(warehouse, revisions)
    monkeypatch.setattr(corrections, "merge_revisions", lambda *_: None)
    with reading(spark) as input_metrics:
        apply_corrections(warehouse, revisions)
    assert dict(
        warehouse.mart("fct_team_game").read().select("game_id", "plays").collect()
    ) == {"G0": 100, "G1": 99}
    # Allow two scans: one to locate the games and one to fetch their plays.
    assert input_metrics.rows < 3 * PLAYS


def test_streaming_load_shuffles_only_duplicate_plays(spark, tmp_path, shuffled_plays):
    plays(spark).union(plays(spark).filter("play_id < 3")).write.parquet(
        str(tmp_path / "pbp.parquet")
    )
    stored_plays = stream_load_plays(spark, str(tmp_path))
    assert sorted(
        row.play_id for row in stored_plays.select("play_id").collect()
    ) == list(range(PLAYS))
    assert sum(shuffled_plays) < 10


def test_inventory_aggregates_by_game_before_joining_schedules(
    spark, warehouse, no_broadcasts, monkeypatch
):
    warehouse.raw("pbp").replace(plays(spark).replace("G1", None, "game_id"))
    warehouse.raw("schedules").replace(
        make_dataframe(spark, "schedules", [{"game_id": "G0", "season": 2023}] * 2)
    )
    counts = []
    monkeypatch.setattr(
        serving,
        "pin",
        lambda df: counts.append(count_shuffled_rows(df, "game_id")) or pin(df),
    )
    actual = serving.Reports(warehouse).inventory().filter("model = 'stg_pbp'").first()
    assert actual == ("stg_pbp", "view", PLAYS, 2024, PLAYS - 200)
    assert sum(counts) < 100


def test_build_play_outcomes_shuffles_plays_once(spark, warehouse, no_broadcasts):
    schedules = make_dataframe(
        spark,
        "schedules",
        [{"game_id": "G0", "home_team": "AAA", "home_score": 3, "away_score": 0}],
    )
    outcomes = build_play_outcomes(
        warehouse.raw("pbp").replace(plays(spark)), schedules
    )
    assert count_shuffled_rows(outcomes, "game_id") == PLAYS + 1


def test_outcomes_are_unchanged_when_skewed_game_exceeds_task_limit(
    spark, warehouse, monkeypatch
):
    exprs = {
        "game_id": "if(play_id < 900, 'long', game_id)",
        "rush_touchdown": "double(play_id % 37 = 0)",
    }
    exprs |= {
        "posteam": "if(play_id % 7 < 3, 'AAA', 'BBB')",
        "score_differential": "play_id % 11",
    }
    stored_plays = warehouse.raw("pbp").replace(
        plays(spark).withColumns({name: F.expr(exprs[name]) for name in exprs})
    )
    expected = collect_records(
        build_play_outcomes(stored_plays, make_dataframe(spark, "schedules", []))
    )
    monkeypatch.setattr(play_order, "TASK_PLAYS", 500)
    assert_same_rows(
        collect_records(
            build_play_outcomes(stored_plays, make_dataframe(spark, "schedules", []))
        ),
        expected,
    )
