"""Tests for atomic writes to versioned tables."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playmart.session import counting_session
from playmart.sources.files import Folder
from playmart.sources.readers import SchemaError
from playmart.sources.tables import MissingTableError, Table
from tests.support import make_dataframe, settings


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), by_season=True)


@pytest.fixture
def games(spark):
    def make_games_df(*rows):
        return make_dataframe(
            spark,
            "game string, season int, yards int",
            [dict(zip(("game", "season", "yards"), row)) for row in rows],
        )

    return make_games_df


def content(df):
    return sorted(map(tuple, df.collect()))


def test_unpublished_table_cannot_be_read(table, games):
    table.stage(games(("a", 2024, 1)))
    assert table.count() is None
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_overwrites_all_partitions_without_affecting_existing_readers(
    table, games
):
    previous_df = table.replace(games(("a", 2022, 1), ("b", 2023, 2)))
    table.replace(games(("c", 2023, 3)))
    assert content(table.read()) == [("c", 2023, 3)]
    assert content(previous_df) == [("a", 2022, 1), ("b", 2023, 2)]


def test_publish_restores_previous_snapshot(table, games):
    table.replace(games(("a", 2022, 1)))
    previous_snapshot = table.snapshot()
    table.replace(games())
    assert table.read().dtypes == games().dtypes and table.count() == 0
    table.publish(previous_snapshot)
    assert content(table.read()) == [("a", 2022, 1)]


def test_snapshot_returns_latest_version(table, games):
    staged_snapshot = table.stage(games())
    for version in range(1, 20):
        table.publish(staged_snapshot)
        assert table.snapshot().version == version


def test_failed_write_leaves_table_unchanged(table, games):
    table.replace(games(("a", 2022, 1)))
    replacement_df = games(("b", 2023, 2), ("c", 2024, 3)).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            replacement_df.withColumn(
                "yards", expr("if(yards = 3, raise_error('disk full'), yards)")
            )
        )
    assert len(table.unused_paths()) == 1
    table.discard_staged()
    assert content(table.read()) == [("a", 2022, 1)]


def test_discard_staged_removes_only_own_unpublished_writes(spark, table, games):
    table.replace(games(("a", 2022, 1)))
    other_writer_part = (
        Table(spark, table.path, by_season=True).stage(games(("b", 2022, 2))).parts[0]
    )
    table.stage(games(("c", 2022, 3)))
    table.discard_staged()
    assert table.unused_paths() == [
        f"{table.path}/data/{other_writer_part.split('/')[0]}"
    ]
    assert content(table.read()) == [("a", 2022, 1)]
    with pytest.raises(PermissionError):
        Folder(spark, table.path).remove_own("data")


def test_append_enforces_table_schema(table, games):
    table.append(games(("a", 2022, 1)))
    table.append(games(("a", 2022, 1)).select("yards", "season", "game"))
    with pytest.raises(SchemaError, match="yards"):
        table.append(games(("b", 2022, 1)).withColumn("yards", lit("many")))
    assert content(table.read()) == [("a", 2022, 1)] * 2


def test_upsert_rewrites_only_partitions_with_matching_keys(table, games):
    table.replace(
        games(
            ("kept", 2021, 0),
            ("moved", 2022, 1),
            ("gone", 2023, 2),
            ("stays", 2023, 3),
            ("dated", None, 4),
        )
    )
    unaffected_files = [
        file for file in table.read().inputFiles() if "season=2021" in file
    ]
    updates_df = games(("moved", 2024, 5), ("new", 2021, 6), ("dated", 2024, 7))
    table.upsert(
        updates_df,
        updates_df.union(games(("gone", 0, 0), ("unknown", 0, 0))).select("game"),
    )
    assert content(table.read()) == [
        ("dated", 2024, 7),
        ("kept", 2021, 0),
        ("moved", 2024, 5),
        ("new", 2021, 6),
        ("stays", 2023, 3),
    ]
    assert unaffected_files and set(unaffected_files) <= set(table.read().inputFiles())


def test_single_key_upsert_rewrites_one_file_in_partition(spark, table, games):
    table = Table(spark, table.path, by_season=True, file_rows=10)
    rows = [(f"game {n:02d}", 2024, n) for n in range(100)]
    original_files = set(table.replace(games(*rows).coalesce(1)).inputFiles())
    for n in (42, 77):
        rows[n] = (rows[n][0], 2024, -1)
        table.upsert(games(rows[n]), games(rows[n]).select("game"))
    assert (
        len(original_files),
        len(original_files & set(table.read().inputFiles())),
    ) == (10, 8)
    for keep_versions in (3, 2, 1):
        table.expire(keep_versions)
        assert [table.read(snapshot).count() for snapshot in table.history()] == [
            100
        ] * keep_versions
    assert (content(table.read()), table.stored_rows()) == (rows, 100)


def test_expire_deletes_own_files_and_only_lists_orphans_from_other_runs(
    spark, table, games
):
    previous_writer = Table(spark, table.path, by_season=True)
    previous_writer.replace(games(("old", 2020, 0)))
    previous_writer.stage(games(("killed", 2020, 0)))
    for yards in range(4):
        table.replace(games(("a", 2024, yards)))
    table.stage(games(("abandoned", 2024, 0)))
    for _ in range(2):
        table.expire(keep_versions=2)
    assert [content(table.read(snapshot)) for snapshot in table.history()] == [
        [("a", 2024, 3)],
        [("a", 2024, 2)],
    ]
    assert table.stored_rows() == 4
    assert sorted(
        spark.read.parquet(path).first().game for path in table.unused_paths()
    ) == ["killed", "old"]


@pytest.mark.parametrize("by_season", [True, False])
def test_parquet_footer_counts_match_actual_row_counts(spark, table, games, by_season):
    table = Table(spark, table.path, by_season=by_season, file_rows=2)
    assert (table.partition_counts([]), table.stored_rows()) == ([], 0)
    table.replace(games())
    assert table.stored_rows() == 0
    table.replace(
        games(("a", 2022, 1)).withColumn("season", col("season").cast("double"))
    )
    table.replace(
        games(
            *[("a", 2023, 1)] * 3, ("b", 2023, 2), (None, None, None), ("", 2024, 3)
        ).coalesce(1)
    )
    table.append(games(("a", 2023, 1)))
    table.upsert(games(("b", 2024, 4)), games(("b", 0, 0)).select("game"))
    table.publish(list(table.history())[1])
    table.stage(games(("abandoned", 2024, 0)))

    history = list(table.history())
    rows_by_version = {
        snapshot.version: table.read(snapshot)
        .select(["season"] if by_season else [])
        .collect()
        for snapshot in history
    }
    stored_row_count = (
        spark.read.schema("yards int")
        .parquet(f"{table.path}/data", recursiveFileLookup=True)
        .count()
    )
    for snapshot_pair in pairwise(history):
        counts = table.partition_counts(snapshot_pair)
        assert counts == [
            Counter(map(tuple, rows_by_version[snapshot.version]))
            for snapshot in snapshot_pair
        ]
        assert (
            table.stored_rows(zip(snapshot_pair, map(Counter.total, counts)))
            == stored_row_count
        )


def test_file_spanning_multiple_input_splits_is_counted_once(spark, table, games):
    table.replace(games(*[(f"game {n}", 2024, n) for n in range(100)]).coalesce(1))
    with settings(counting_session(spark), {"spark.sql.files.maxPartitionBytes": 200}):
        assert (table.partition_counts([table.snapshot()]), table.stored_rows()) == (
            [{(2024,): 100}],
            100,
        )


def test_upsert_can_combine_existing_and_new_rows(table, games):
    def sum_yards_by_game(df):
        return df.groupBy("game").agg(
            F.max("season").alias("season"), F.sum("yards").cast("int").alias("yards")
        )

    for batch_id, batch_df in enumerate(
        [games(("a", 2023, 1), ("b", 2023, 2)), games(("a", 2024, 10))]
    ):
        table.upsert(
            batch_df,
            batch_df.select("game"),
            combine=sum_yards_by_game,
            batch_id=batch_id,
        )
    assert content(table.read()) == [("a", 2024, 11), ("b", 2023, 2)]
    table.compact()
    assert table.snapshot().batch_id == 1


def test_compact_merges_parts_and_expire_deletes_old_files(table, games):
    for yards in range(3):
        table.append(games(("a", 2024, yards)))
    assert table.unused_paths() == []
    table.compact()
    assert content(table.read()) == [("a", 2024, yards) for yards in range(3)]
    assert len(table.snapshot().parts) == 1
    assert table.stored_rows() == 6
    table.expire(keep_versions=1)
    assert (table.stored_rows(), table.unused_paths()) == (3, [])


def test_conflicting_upsert_fails_and_preserves_concurrent_commit(spark, table, games):
    def simulate_concurrent_append(df):
        Table(spark, table.path, by_season=True).append(games(("other", 2024, 2)))
        return df

    table.replace(games(("a", 2024, 1)))
    with pytest.raises(FileExistsError):
        table.upsert(
            games(("a", 2024, 9)),
            games(("a", 0, 0)).select("game"),
            combine=simulate_concurrent_append,
        )
    assert content(table.read()) == [("a", 2024, 1), ("other", 2024, 2)]


def test_folder_round_trips_text_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("notes/first.txt", "naïve")
    assert (folder.list("notes"), folder.list("absent")) == (["first.txt"], [])
    assert folder.read_text("notes/first.txt") == "naïve"
