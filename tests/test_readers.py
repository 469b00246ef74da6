"""Tests for reading source files against declared schemas and managing scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from playmart.marts import queries as marts
from playmart.plans import queries as plans
from playmart.sources import schemas
from playmart.sources.readers import (
    SchemaError,
    conform_to_schema,
    normalize_names,
    read_batches,
    read_source,
)
from playmart.sources.scratch import new_folder, release, shared_folder, spool
from playmart.streaming import queries as streams
from tests.leagues import NAN, play
from tests.support import arrow_table, assert_same_rows, make_dataframe, collect_records

parametrize_file_order = pytest.mark.parametrize(
    "names", [("a [1].parquet", "b.parquet"), ("b.parquet", "a [1].parquet")]
)


def make_play_with_schema_drift(overrides, *dropped_columns):
    """Build a single-play Arrow table with columns overridden, added or dropped."""
    table = arrow_table([play()], schemas.PBP)
    unchanged_columns = [
        name
        for name in table.column_names
        if name not in (*dropped_columns, *map(str.lower, overrides))
    ]
    return pa.table({name: table[name] for name in unchanged_columns} | overrides)


def write_play_files(source_dir, files):
    """Write the given play-by-play files and empty files for the other raw tables; return the directory."""
    for name, table in files.items():
        (source_dir / "pbp.parquet" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, source_dir / "pbp.parquet" / name)
    for name in set(schemas.RAW_TABLES) - {"pbp"}:
        pq.write_table(
            arrow_table([], schemas.SOURCE_SCHEMAS[name]),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def test_declared_schemas_match_sample_files(spark, sample_dir):
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        assert spark.read.parquet(f"{sample_dir}/{name}.parquet").schema == schema


def test_conform_to_schema_reorders_casts_and_converts_nan_to_null(spark):
    source_df = make_dataframe(
        spark,
        "Extra int, EPA float, Season double",
        [{"EPA": NAN, "Season": 2024.0}, {"EPA": 0.5, "Season": NAN}],
    )
    conformed_df = conform_to_schema(
        source_df, StructType.fromDDL("season int, epa double")
    )
    assert conformed_df.dtypes == [("season", "int"), ("epa", "double")]
    assert_same_rows(
        collect_records(conformed_df),
        [{"season": 2024, "epa": None}, {"season": None, "epa": 0.5}],
    )


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(SchemaError, match="epa"):
        normalize_names(spark.range(1).selectExpr("1 AS epa", "2 AS EPA"))


def test_batches_with_schema_drift_are_conformed_individually(spark, tmp_path):
    pq.write_table(
        pa.table({"SEASON": [2016.0], "LATERAL_ID": pa.array([None], pa.float64())}),
        tmp_path / "2016.parquet",
    )
    pq.write_table(
        pa.table({"lateral_id": ["00-0000001"], "season": [2019]}),
        tmp_path / "2019.parquet",
    )
    paths = [str(path) for path in tmp_path.iterdir()]
    combined_df = read_batches(
        spark, paths, StructType.fromDDL("season int, lateral_id string")
    )
    assert_same_rows(
        collect_records(combined_df),
        [
            {"season": 2016, "lateral_id": None},
            {"season": 2019, "lateral_id": "00-0000001"},
        ],
    )


def test_csv_batches_preserve_ids_as_strings(spark, tmp_path):
    (tmp_path / "rosters.csv").write_text("ID,Season\n007,2024\n")
    schema = StructType.fromDDL("season int, id string")
    rosters_df = read_batches(
        spark, [str(tmp_path / "rosters.csv")], schema, "csv", header="true"
    )
    assert collect_records(rosters_df) == [{"season": 2024, "id": "007"}]


def test_new_column_is_preserved_in_raw_and_excluded_from_staging(spark, tmp_path):
    pq.write_table(
        arrow_table([play()], schemas.PBP).append_column("Weather", [["rain"]]),
        tmp_path / "pbp.parquet",
    )
    assert read_source(spark, str(tmp_path), "pbp").first().weather == "rain"
    assert marts.stg_pbp(spark, str(tmp_path)).columns == schemas.PLAY.names


def test_narrower_types_are_upcast_to_declared_types(spark, tmp_path):
    narrow_columns = {
        "SEASON": pa.array([2024], pa.int16()),
        "Play_Id": pa.array([7], pa.int32()),
    }
    pq.write_table(
        make_play_with_schema_drift(narrow_columns), tmp_path / "pbp.parquet"
    )
    plays_df = read_source(spark, str(tmp_path), "pbp").select("season", "play_id")
    assert (plays_df.dtypes, tuple(plays_df.first())) == (
        [("season", "int"), ("play_id", "double")],
        (2024, 7.0),
    )


def test_rejects_fractional_value_in_integer_column(spark):
    with pytest.raises(Exception, match="week must be a whole number"):
        conform_to_schema(
            make_dataframe(spark, "week double", [{"week": 3.5}]),
            StructType.fromDDL("week int"),
        ).collect()


@parametrize_file_order
@pytest.mark.parametrize("null_type", [pa.float64(), pa.null()])
def test_files_with_schema_drift_load_without_data_loss(
    spark, tmp_path, warehouse, names, null_type
):
    old_batch = make_play_with_schema_drift(
        {"lateral_receiver_player_id": pa.nulls(1, null_type), "SEASON": [2016.0]},
        "replay_result",
    )
    new_batch = make_play_with_schema_drift(
        {
            "lateral_receiver_player_id": ["00-7"],
            "replay_result": ["upheld"],
            "Weather": ["rain"],
        }
    )
    source_dir = write_play_files(
        tmp_path / "sources", dict(zip(names, [old_batch, new_batch]))
    )
    job = plans.weekly_refresh if null_type == pa.null() else plans.load_raw_tables
    job(spark, source_dir, root=warehouse.root)
    raw_df = warehouse.raw("pbp").read()
    assert raw_df.dtypes == [
        *make_dataframe(spark, "pbp", []).dtypes,
        ("weather", "string"),
    ]
    actual_rows = raw_df.select(
        "season", "lateral_receiver_player_id", "replay_result", "weather"
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [
        (2016, None, None, None),
        (2024, "00-7", "upheld", "rain"),
    ]
    assert marts.stg_pbp(spark, source_dir).count() == 2


@parametrize_file_order
@pytest.mark.parametrize(
    "job",
    [
        marts.stg_pbp,
        plans.load_raw_tables,
        plans.weekly_refresh,
        streams.stream_team_game,
    ],
)
def test_rejects_source_when_any_file_is_missing_a_staging_column(
    spark, tmp_path, names, job
):
    source_dir = write_play_files(
        tmp_path,
        dict(
            zip(
                names,
                [
                    make_play_with_schema_drift({}),
                    make_play_with_schema_drift({}, "epa"),
                ],
            )
        ),
    )
    with pytest.raises(SchemaError, match="missing columns: epa in"):
        job(spark, source_dir)


def test_reads_partitioned_files_with_schema_drift_from_hadoop_filesystem(
    spark, tmp_path
):
    files = {
        "season=2023/a": make_play_with_schema_drift({}, "season"),
        "season=2024/a": make_play_with_schema_drift({"WEEK": [2.0]}, "season"),
    }
    mount_uri = f"file://{write_play_files(tmp_path, files)}"
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drifting.link./in", mount_uri
    )
    plays_df = read_source(spark, "viewfs://drifting/in", "pbp")
    assert sorted(map(tuple, plays_df.select("season", "week").collect())) == [
        (2023, 1),
        (2024, 2),
    ]


def test_staging_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        arrow_table([play()], schemas.PBP).drop_columns("cpoe"),
        tmp_path / "pbp.parquet",
    )
    with pytest.raises(SchemaError, match="cpoe"):
        marts.stg_pbp(spark, str(tmp_path))


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "trial")


def test_release_deletes_only_spooled_results(spark, tidy_dir):
    source_df = spark.read.parquet(f"{tidy_dir}/pbp.parquet")
    dfs = [source_df, spool(source_df), spool(source_df)]
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release(*dfs[:2])
    assert [file.exists() for file in files] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
