"""Test data loading, builds gated by data quality checks, and failure recovery."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from playmart.plans import queries
from playmart.plans.build import MARTS, BuildError, build_marts
from playmart.plans.load import load_seasons, season_report
from playmart.plans.publish import audit_and_publish
from playmart.plans.refresh import refresh, storage_report
from playmart.sources.readers import SchemaError, read_sources
from playmart.sources.schemas import RAW_TABLES
from playmart.sources.warehouse import Warehouse
from tests.leagues import revision, rush, make_clean_league
from tests.support import records_by_key, make_dataframe, write_sources

KICKOFF_2025 = datetime.date(2025, 9, 4)


@pytest.fixture(scope="module")
def sources(spark, tidy_dir):
    return read_sources(spark, tidy_dir)


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    """Return a warehouse with every mart built once."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_marts(warehouse, sources).raise_for_failure()
    return warehouse


def versions(warehouse):
    return {model.name: warehouse.mart(model.name).snapshot() for model in MARTS}


def rebuild_with_extra_row(warehouse, sources, table, row, **options):
    """Rebuild with an extra source row, assert failure, and return the failed or skipped models and changed marts."""
    versions_before = versions(warehouse)
    report = build_marts(
        warehouse,
        sources
        | {table: sources[table].union(make_dataframe(warehouse.spark, table, [row]))},
        **options,
    )
    with pytest.raises(BuildError):
        report.raise_for_failure()
    assert not report.ok
    issues = {
        name: (outcome.status, *outcome.failed_checks)
        for name, outcome in report.outcomes.items()
        if outcome.status != "built"
    }
    return issues, {
        name
        for name, snapshot in versions(warehouse).items()
        if snapshot != versions_before[name]
    }


def test_failed_staging_check_skips_only_downstream_models(built, sources):
    issues, changed_marts = rebuild_with_extra_row(
        built, sources, "pbp", rush("AAA-Q", season_type="PRE")
    )
    skipped = dict.fromkeys(
        ("fct_player_game", "fct_team_game", "dim_team"), ("skipped",)
    )
    assert issues == {"stg_pbp": ("failed", "accepted:season_type"), **skipped}
    assert changed_marts == {"dim_player"}


def test_failing_fact_is_published_but_downstream_models_are_skipped(built, sources):
    issues, changed_marts = rebuild_with_extra_row(
        built, sources, "pbp", rush("AAA-Q", play_type="qb_kneel", success=2.0)
    )
    assert issues == {
        "fct_player_game": ("failed", "range:rushing_success_rate"),
        "dim_team": ("skipped",),
    }
    assert changed_marts == {"fct_player_game", "fct_team_game", "dim_player"}


def test_audit_first_does_not_publish_failing_fact(built, sources):
    issues, changed_marts = rebuild_with_extra_row(
        built,
        sources,
        "pbp",
        rush("AAA-Q", play_type="qb_kneel", success=2.0),
        audit_first=True,
    )
    assert issues == {
        "fct_player_game": ("failed", "range:rushing_success_rate"),
        "dim_team": ("skipped",),
    }
    assert changed_marts == {"fct_team_game", "dim_player"}


def test_publish_report_shows_status_and_published_row_counts(
    spark, warehouse, sources
):
    invalid_df = sources["pbp"].union(
        make_dataframe(spark, "pbp", [rush("AAA-Q", play_type="qb_kneel", success=2.0)])
    )
    report_df = audit_and_publish(
        warehouse, {"pbp": invalid_df, "rosters": sources["rosters"]}
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("fct_player_game", "rejected", 1, 33, None, None),
        ("fct_team_game", "published", 0, 16, None, 16),
        ("dim_player", "published", 0, 4, None, 4),
        ("dim_team", "skipped", None, None, None, None),
    ]


def test_foreign_key_violation_fails_build_but_publishes_all_marts(built, sources):
    issues, changed_marts = rebuild_with_extra_row(
        built, sources, "pbp", rush("stranger")
    )
    assert issues == {"fct_player_game": ("failed", "references:player_id")}
    assert changed_marts == {model.name for model in MARTS}


def test_reload_drops_stale_seasons_and_is_idempotent(warehouse, sources):
    for start_season in (2013, 2022, 2022):
        loaded_df = load_seasons(
            warehouse, {"pbp": sources["pbp"]}, start_season, 2024
        )["pbp"]
    assert warehouse.raw("pbp").count() == 16
    assert loaded_df.dtypes == sources["pbp"].dtypes
    assert sorted(map(tuple, season_report(loaded_df, 2022, 2024).collect())) == [
        (2022, 0, 0, 16),
        (2023, 8, 8, 16),
        (2024, 8, 16, 16),
    ]


def test_failed_refresh_leaves_tables_unchanged_and_retry_succeeds(warehouse, sources):
    def get_latest_seasons():
        tables = (
            warehouse.raw("pbp"),
            warehouse.raw("rosters"),
            warehouse.mart("fct_team_game"),
        )
        return [table.read().agg(F.max("season")).first()[0] for table in tables]

    assert refresh(warehouse, sources, KICKOFF_2025 - datetime.timedelta(days=1)).ok
    versions_before = versions(warehouse)
    failing_df = sources["pbp"].withColumn(
        "epa", expr("if(season = 2025, raise_error('feed lost'), epa)")
    )
    with pytest.raises(Exception, match="feed lost"):
        refresh(warehouse, sources | {"pbp": failing_df}, KICKOFF_2025)
    assert versions(warehouse) == versions_before
    assert get_latest_seasons() == [2024] * 3
    assert warehouse.raw("rosters").unused_paths() == []

    assert refresh(warehouse, sources, KICKOFF_2025).ok
    assert get_latest_seasons() == [2025] * 3
    assert warehouse.raw("pbp").count() == 24


def test_repeated_refreshes_retain_two_versions_and_remove_uncommitted_data(
    warehouse, sources
):
    warehouse.raw("pbp").stage(sources["pbp"])
    for _ in range(5):
        refresh(warehouse, sources, KICKOFF_2025)
    report = storage_report(warehouse).collect()
    assert len(report) == 8 and all(
        (row.versions, row.stored_rows) == (2, 2 * row.row_count) for row in report
    )


def test_source_missing_required_column_is_not_loaded(warehouse, sources):
    with pytest.raises(SchemaError, match="gsis_id"):
        refresh(
            warehouse,
            sources | {"rosters": sources["rosters"].drop("gsis_id")},
            KICKOFF_2025,
        )
    assert warehouse.raw("rosters").snapshot() is None


def test_weekly_report_has_one_row_per_table(spark, tidy_dir):
    report = records_by_key(queries.weekly_refresh(spark, tidy_dir), "layer", "name")
    raw_counts = {"pbp": 24, "player_stats": 12, "rosters": 12, "schedules": 6}
    model_counts = {f"stg_{name}": row_count for name, row_count in raw_counts.items()}
    model_counts |= {
        "fct_player_game": 24,
        "fct_team_game": 12,
        "dim_player": 4,
        "dim_team": 2,
    }
    assert {key: tuple(row.values())[2:] for key, row in report.items()} == {
        **{
            ("raw", name): ("loaded", 0, row_count, True)
            for name, row_count in raw_counts.items()
        },
        **{
            ("analytics", name): ("built", 0, row_count, True)
            for name, row_count in model_counts.items()
        },
    }
    assert spark.sql("SELECT count(*) FROM stg_pbp").first()[0] == 24


def test_invalid_revisions_leave_previous_marts_intact(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        **make_clean_league([2024]),
        pbp_revisions=[revision(1, 0, rush("AAA-Q", season_type="PRE"))],
    )
    report = {
        key: tuple(row.values())[2:]
        for key, row in records_by_key(
            queries.build_marts_gated(spark, source_dir), "run", "model"
        ).items()
    }
    assert len(report) == 16
    assert [report[run, "stg_pbp"] for run in (1, 2)] == [
        ("built", 8, True),
        ("failed", 9, False),
    ]
    assert [report[run, "fct_team_game"] for run in (1, 2)] == [
        ("built", 4, True),
        ("skipped", 4, False),
    ]
    assert report[2, "dim_player"] == ("built", 4, False)
