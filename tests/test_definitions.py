"""Validate every job that can be expressed in SQL against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.analytics import queries as analytics
from playmart.definitions import load_sql_definition
from playmart.marts import queries as marts
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.streaming import queries as streaming
from tests.support import assert_matches_sql

JOBS_WITH_MATCHING_SQL_NAMES = (
    marts.stg_pbp,
    marts.stg_player_stats,
    marts.stg_rosters,
    marts.stg_schedules,
    marts.unparsed_schedule_values,
    marts.fct_player_game,
    marts.fct_team_game,
    marts.dim_player,
    marts.dim_team,
    marts.restatement_report,
    plans.load_raw_tables,
    plans.build_marts_gated,
    plans.incremental_team_game,
    plans.incremental_player_game,
    plans.serve_team_rankings,
    quality.run_data_checks,
    quality.check_source_keys,
    quality.check_orphan_players,
    quality.check_accepted_values,
    quality.check_fact_bounds,
    quality.reconcile_dropbacks,
    quality.reconcile_box_scores,
    quality.player_vs_team_totals,
    quality.schedule_coverage,
    quality.name_collisions,
    quality.fumble_attribution,
    quality.sparse_columns_by_season,
    quality.cpoe_rollup_error,
    quality.season_rollover_audit,
    quality.revision_delays,
    analytics.season_list,
    analytics.team_rankings,
    analytics.team_defense_rankings,
    analytics.rolling_team_form,
    analytics.game_efficiency_summary,
    analytics.team_standings,
    analytics.team_relocations,
    analytics.qb_efficiency,
    analytics.qb_leaderboard,
    analytics.qualifier_bar,
    analytics.passer_year_over_year,
    analytics.early_late_points,
    analytics.split_week_sweep,
    analytics.late_epa_forecast,
    analytics.player_season_totals,
    analytics.season_yardage_leaders,
    analytics.receiver_target_share,
    analytics.position_efficiency_as_of,
    analytics.player_team_history,
    analytics.situational_efficiency,
    analytics.drive_summary,
    analytics.field_goal_by_distance,
)
DEFINITIONS = {job: job.__name__ for job in JOBS_WITH_MATCHING_SQL_NAMES} | {
    plans.merge_play_revisions: "corrected_plays",
    streaming.stream_load_plays: "distinct_plays",
    streaming.stream_team_game: "fct_team_game",
    streaming.stream_passer_totals: "passer_totals",
    streaming.stream_revision_upsert: "winning_revisions",
    streaming.stream_feed_health: "hourly_feed_health",
}


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected job. Jobs run concurrently because one alone leaves most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = [
        params["job"]
        for params in test_params
        if params[request.fixturename] == request.param
    ]

    def compare(job):
        assert_matches_sql(
            job(spark, source_dir), load_sql_definition(DEFINITIONS[job]), source_dir
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "rows", ["(1.0), (2.001)", "(1.0), (NULL)", "(1.0), (2.0), (2.0)", "(1.0)"]
)
def test_assert_matches_sql_detects_mismatches(spark, empty_dir, rows):
    result = spark.sql("SELECT * FROM VALUES (1d), (2d) AS t(x)")
    assert_matches_sql(
        result, "SELECT x::DOUBLE AS x FROM (VALUES (2 + 1e-14), (1.0)) t(x)", empty_dir
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result, f"SELECT x::DOUBLE AS x FROM (VALUES {rows}) t(x)", empty_dir
        )
