"""Test sketch-based and bootstrap estimates against exact or reference results."""

import collections

import numpy as np
import pytest

from playmart.analytics import queries as analytics
from playmart.analytics.players import estimate_distinct_players
from playmart.definitions import load_sql_definition
from playmart.operators.resampling import bootstrap_ratio
from playmart.quality import queries as quality
from tests.support import (
    assert_same_rows,
    records_by_key,
    make_dataframe,
    collect_records,
    sql_records,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_epa_percentiles_are_within_one_percent_rank_error(spark, source_dir):
    groups = collections.defaultdict(list)
    for play in sql_records(
        f"FROM ({load_sql_definition('scrimmage_plays')}) WHERE epa IS NOT NULL",
        source_dir,
    ):
        for team in (play["posteam"], None):
            groups[play["season"], play["play_type"], team].append(play["epa"])
    actual = records_by_key(
        analytics.approx_epa_quantiles(spark, source_dir), "season", "play_type", "team"
    )
    assert {key: row["plays"] for key, row in actual.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, values in groups.items():
        values, tolerance = np.array(values), 0.01 + 1 / len(values)
        for percentile in (5, 25, 50, 75, 95):
            estimate = actual[key][f"p{percentile:02d}"]
            assert (
                np.mean(values < estimate) - tolerance
                <= percentile / 100
                <= np.mean(values <= estimate) + tolerance
            )


def test_distinct_players_are_estimated_at_every_cube_level(spark, source_dir):
    exact_query = """
        SELECT season, posteam AS team, count(id) AS appearances, count(DISTINCT id) AS players
        FROM (SELECT season, posteam, unnest([passer_player_id, rusher_player_id, receiver_player_id]) AS id FROM pbp)
        WHERE posteam IS NOT NULL AND id IS NOT NULL
        GROUP BY CUBE (season, posteam)
    """
    assert records_by_key(
        analytics.approx_distinct_players(spark, source_dir), "season", "team"
    ) == {
        (row["season"], row["team"]): row | {"players": approx_count(row["players"])}
        for row in sql_records(exact_query, source_dir)
    }


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    id_exprs = [
        "string(id) AS passer_player_id",
        "string(NULL) AS rusher_player_id",
        "string(NULL) AS receiver_player_id",
    ]
    plays = spark.range(150_000).selectExpr(
        "2024 AS season", "if(id % 3 = 0, 'HOT', string(id % 30)) AS posteam", *id_exprs
    )
    baseline, with_duplicates = (
        records_by_key(
            estimate_distinct_players(df).drop("appearances"), "season", "team"
        )
        for df in (plays, plays.union(plays).repartition(3))
    )
    assert (baseline[None, None]["players"], baseline[2024, "HOT"]["players"]) == (
        approx_count(150_000),
        approx_count(50_000),
    )
    assert baseline == with_duplicates


def test_source_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, source_dir
):
    column_values = collections.defaultdict(list)
    for play in sql_records(load_sql_definition("raw_pbp"), source_dir):
        for name, value in play.items():
            column_values[play["season"], name].append(value)
    actual = records_by_key(
        quality.approx_source_profile(spark, source_dir), "season", "column_name"
    )
    assert actual.keys() == column_values.keys()
    for key, values in column_values.items():
        n_distinct = len(set(values) - {None})
        assert tuple(actual[key].values())[2:] == (
            len(values),
            values.count(None),
            n_distinct and approx_count(n_distinct),
        )
        assert bool(actual[key]["distinct_values"]) == bool(n_distinct)


def assert_matches_reference_bootstrap(row, numerators, denominators):
    indices = np.random.default_rng(0).integers(
        len(numerators), size=(40_000, len(numerators))
    )
    ratios = np.array(numerators)[indices].sum(axis=1) / np.array(denominators)[
        indices
    ].sum(axis=1)
    p01, p05, p95, p99 = np.percentile(ratios, [1, 5, 95, 99])
    assert row["std_error"] == pytest.approx(ratios.std(), rel=0.1)
    assert p01 - 1e-12 <= row["ci_low"] <= p05 + 1e-12
    assert p95 - 1e-12 <= row["ci_high"] <= p99 + 1e-12


def test_confidence_intervals_match_reference_bootstrap(spark, source_dir):
    games_query = f"""
        SELECT season, team, list(total_epa) AS epa, list(plays) AS plays FROM ({load_sql_definition("regular_team_games")})
        WHERE total_epa IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
    """
    expected = {
        (row["season"], row["team"]): row
        for row in sql_records(games_query, source_dir)
    }
    actual = records_by_key(
        analytics.bootstrap_team_epa(spark, source_dir), "season", "team"
    )
    assert actual.keys() == expected.keys()
    for key, team in expected.items():
        assert (actual[key]["games"], actual[key]["epa_per_play"]) == pytest.approx(
            (len(team["epa"]), sum(team["epa"]) / sum(team["plays"]))
        )
        assert_matches_reference_bootstrap(actual[key], team["epa"], team["plays"])


def test_bootstrap_resamples_entire_group_across_small_blocks(spark):
    rng = np.random.default_rng(4)
    games = [
        {
            "team": "HOT",
            "game": n,
            "epa": rng.exponential() ** 2,
            "plays": int(rng.integers(40, 80)),
        }
        for n in range(60)
    ]
    games += [{"team": "ONE", "game": 0, "epa": 3.0, "plays": 6}]

    def compute_intervals(rows):
        df = make_dataframe(spark, "team string, game int, epa double, plays int", rows)
        return sorted(
            collect_records(
                bootstrap_ratio(df, ["team"], "game", "epa", "plays", block_rows=2)
            ),
            key=lambda row: row["team"],
        )

    hot_key, singleton = compute_intervals(games)
    assert_matches_reference_bootstrap(
        hot_key,
        [game["epa"] for game in games[:60]],
        [game["plays"] for game in games[:60]],
    )
    assert (singleton["std_error"], singleton["ci_low"], singleton["ci_high"]) == (
        0,
        0.5,
        0.5,
    )
    assert_same_rows(
        compute_intervals(games[::-1]), [hot_key, singleton], tolerance=1e-14
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.approx_epa_quantiles,
        analytics.approx_distinct_players,
        analytics.bootstrap_team_epa,
        quality.approx_source_profile,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
