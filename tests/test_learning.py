"""Test the machine learning models, evaluating them on held-out plays."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playmart.definitions import load_sql_definition
from playmart.functions.bands import log_bucket
from playmart.learning import evaluation, probabilities, queries
from playmart.learning.expected_points import expected_points
from playmart.learning.styles import RATE_NUMERATORS
from playmart.marts.play_order import BUCKETS_PER_DOUBLING, look_ahead
from playmart.operators.clustering import with_clusters
from playmart.sources.readers import read_source
from tests.leagues import play, rush, pass_play
from tests.support import (
    assert_same_rows,
    records_by_key,
    make_dataframe,
    collect_records,
    sql_records,
    write_sources,
)

PLAYS = f"""(
    FROM ({load_sql_definition("raw_pbp")})
    WHERE coalesce(two_point_attempt, 0) = 0 AND week + down + ydstogo + yardline_100 IS NOT NULL
)"""
SNAPS = f"""(
    FROM {PLAYS}
    WHERE play_type IN ('pass', 'run') AND posteam IS NOT NULL
        AND score_differential + game_seconds_remaining IS NOT NULL
)"""

# Model -> (label column, minimum relative log loss improvement over the base rate, SQL for the expected scored rows).
MODELS = {
    queries.completion_probability_model: (
        "completed",
        0.07,
        f"""SELECT game_id, play_id, passer_player_id, week > 9 AS is_test, complete_pass = 1 AS completed FROM {PLAYS}
            WHERE play_type = 'pass' AND complete_pass IN (0, 1) AND air_yards + qb_hit IS NOT NULL""",
    ),
    queries.pass_call_model: (
        "is_pass",
        0.2,
        f"""SELECT game_id, play_id, posteam AS team, week > 9 AS is_test, play_type = 'pass' AS is_pass FROM {SNAPS}
            WHERE shotgun IS NOT NULL""",
    ),
    queries.win_probability_model: (
        "won",
        0.2,
        f"""SELECT game_id, play_id, posteam AS team, p.week > 9 AS is_test,
                (posteam = s.home_team) = (home_score > away_score) AS won
            FROM {SNAPS} p JOIN schedules s USING (game_id)
            WHERE home_score <> away_score AND (posteam = s.home_team) <> (posteam = s.away_team)""",
    ),
}
parametrize_models = pytest.mark.parametrize(
    "model", MODELS, ids=lambda model: model.__name__
)


def log_loss(probability, outcome):
    return -np.mean(np.log(np.where(outcome, probability, 1 - probability)))


@parametrize_models
def test_model_outperforms_base_rate_on_holdout_weeks(spark, sample_dir, model):
    label, min_improvement, _ = MODELS[model]
    scored = model(spark, sample_dir).toArrow().to_pandas()
    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    assert log_loss(test.probability, test[label]) < (1 - min_improvement) * log_loss(
        train[label].mean(), test[label]
    )
    assert test.probability.mean() == pytest.approx(test[label].mean(), abs=0.02)


@parametrize_models
def test_model_scores_exactly_the_rows_with_complete_inputs(spark, rough_dir, model):
    scored = collect_records(model(spark, rough_dir))
    assert all(0 < row.pop("probability") < 1 for row in scored)
    assert_same_rows(scored, sql_records(MODELS[model][2], rough_dir))


def test_holdout_labels_do_not_leak_into_training(spark, rough_dir):
    plays_df = read_source(spark, rough_dir, "pbp").where("complete_pass IN (0, 1)")
    flipped_df = plays_df.withColumn(
        "complete_pass", expr("if(week > 9, 1 - complete_pass, complete_pass)")
    )
    assert_same_rows(
        *(
            collect_records(
                probabilities.predict_completion_probability(df).drop("completed")
            )
            for df in (plays_df, flipped_df)
        )
    )


@pytest.mark.parametrize("week", [1, 12])
def test_single_class_or_empty_training_set_yields_valid_probabilities(spark, week):
    situation = {
        "yardline_100": 50.0,
        "down": 1.0,
        "ydstogo": 10.0,
        "qb_hit": 0.0,
        "complete_pass": 1.0,
        "week": week,
    }
    passes = [
        pass_play("Q", air_yards=yards, **situation)
        for yards in (5.0, 5.0, -1e300, float("inf"))
    ]
    probs = [
        row.probability
        for row in probabilities.predict_completion_probability(
            make_dataframe(spark, "pbp", passes)
        ).collect()
    ]
    assert (
        len(probs) == 4 and probs[0] == probs[1] and all(0 < prob < 1 for prob in probs)
    )


def test_model_distinguishes_large_nearly_equal_feature_values(spark):
    situation = {"yardline_100": 99.0, "down": 1.0, "ydstogo": 10.0, "qb_hit": 0.0}
    completions_by_air_yards = {70.0: 8, 70.25: 8, 90.0: 2}
    passes = [
        pass_play(
            str(yards),
            air_yards=yards,
            complete_pass=float(n < completions),
            **situation,
        )
        for yards, completions in completions_by_air_yards.items()
        for n in range(10)
    ]
    scored_df = probabilities.predict_completion_probability(
        make_dataframe(spark, "pbp", passes)
    )
    prob_70, prob_70_25, prob_90 = (
        row[1]
        for row in sorted(
            set(scored_df.select("passer_player_id", "probability").collect())
        )
    )
    assert prob_70 > prob_70_25 > 0.7 > 0.3 > prob_90


def test_every_pass_is_scored_or_counted_as_unscored(spark, tmp_path):
    passes = [
        pass_play("Q", air_yards=5.0, complete_pass=float(n < 150)) for n in range(200)
    ]
    passes += [pass_play("Q", complete_pass=float(n < 10)) for n in range(100)]
    passes += [
        pass_play("uncharted", game_id="G2", week=12, complete_pass=float(n < 60))
        for n in range(100)
    ]
    passes += [
        pass_play("late", week=None),
        pass_play("late", complete_pass=None),
        pass_play("late", complete_pass=2.0),
    ]
    passes += [
        pass_play("late", sack=1.0),
        pass_play("late", two_point_attempt=1.0),
        pass_play("late", season_type="POST"),
    ]
    actual = records_by_key(
        queries.completion_over_expected(spark, write_sources(tmp_path, pbp=passes)),
        "passer_player_id",
    )
    metrics = {
        passer: [row["throws"], row["scored_throws"], row["expected_rate"]]
        for passer, row in actual.items()
    }
    assert metrics.pop("Q") == pytest.approx([300, 300, 160 / 300], abs=0.01)
    assert metrics.pop("uncharted") == pytest.approx([100, 100, 0.6], abs=0.01)
    assert metrics == {"late": pytest.approx([3, 1, 0.1], abs=0.01)}


def test_over_expected_aggregates_by_group(spark):
    rows = [
        {"season": 2024, "team": "A", "is_pass": n < 3, "probability": 0.5}
        for n in range(4)
    ] + [{"season": 2024}]
    scored_df = make_dataframe(
        spark, "season int, team string, is_pass boolean, probability double", rows
    )
    assert [
        tuple(row)
        for row in evaluation.over_expected(scored_df, "team", "is_pass").collect()
    ] == [(2024, "A", 4, 0.75, 0.5, 4, 0.25, 1.0)]


@pytest.mark.parametrize(
    ("job", "plays"),
    [
        (queries.pass_rate_over_expected, "plays"),
        (queries.completion_over_expected, "scored_throws"),
    ],
)
def test_over_expected_averages_to_zero_and_varies_more_than_chance(
    spark, sample_dir, job, plays
):
    group_stats = job(spark, sample_dir).toArrow().to_pandas()
    assert group_stats.over_expected.isna().equals(group_stats[plays] == 0)
    assert np.average(
        group_stats.over_expected.fillna(0), weights=group_stats[plays]
    ) == pytest.approx(0, abs=0.01)
    assert group_stats.z_score[group_stats[plays] > 100].std() > 1.2


def test_calibration_bins_include_only_holdout_plays(spark):
    plays = [
        (True, True, 0.75),
        (True, False, 0.75),
        (True, False, 0.05),
        (False, True, 0.75),
    ]
    rows = [dict(zip(("is_test", "won", "probability"), values)) for values in plays]
    bins_df = evaluation.compute_calibration(
        make_dataframe(spark, "is_test boolean, won boolean, probability double", rows),
        "won",
    )
    low_bin, high_bin = sorted(map(tuple, bins_df.collect()))
    assert low_bin == pytest.approx((0, 1, 0, 0.05, -np.log(0.95)))
    assert high_bin == pytest.approx((0.7, 2, 0.5, 0.75, -np.log(0.75 * 0.25) / 2))


def test_win_probabilities_are_calibrated(spark, sample_dir):
    bins = queries.win_probability_calibration(spark, sample_dir).toArrow().to_pandas()
    assert len(bins) == 10
    assert (
        np.average(abs(bins.actual_rate - bins.expected_rate), weights=bins.plays)
        < 0.06
    )


def test_refitted_epa_correlates_with_source_epa_on_holdout_and_fills_nulls(
    spark, sample_dir
):
    plays = queries.expected_points_model(spark, sample_dir).toArrow().to_pandas()
    assert plays.delivered_epa.isna().any() and not plays.epa.isna().any()
    test = plays[plays.is_test].dropna()
    assert test.epa.corr(test.delivered_epa) > 0.9
    assert (
        (test.next_score - test.expected_points) ** 2
    ).mean() < 0.9 * test.next_score.var()
    assert test.expected_points.mean() == pytest.approx(test.next_score.mean(), abs=0.3)


def test_dirty_input_yields_one_epa_per_play(spark, rough_dir):
    plays = records_by_key(
        queries.expected_points_model(spark, rough_dir), "game_id", "play_id"
    )
    plays_with_offense = sql_records(
        "SELECT DISTINCT game_id, play_id FROM pbp WHERE posteam IS NOT NULL", rough_dir
    )
    assert {tuple(row.values()) for row in plays_with_offense} <= plays.keys()
    assert all(
        abs(row["expected_points"]) < 7 and abs(row["epa"]) < 14
        for row in plays.values()
    )


@pytest.mark.parametrize("gap", [0.001, 1.0, 1e9])
def test_play_buckets_stay_small_and_preserve_order_at_any_id_scale(spark, gap):
    plays_df = spark.range(-400, 4000).select(
        lit("G1").alias("game_id"), "id", (gap * col("id")).alias("play_id")
    )
    bucket_counts_df = plays_df.groupBy(
        log_bucket(col("play_id"), BUCKETS_PER_DOUBLING)
    ).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 50
    result_df = look_ahead(plays_df, ["game_id"], ["play_id"], following="id")
    assert [
        row.id for row in result_df.where("NOT following <=> id + 1").collect()
    ] == [3999]


def test_next_score_and_epa_follow_play_sequence(spark):
    away = {"posteam": "BBB", "defteam": "AAA"}
    plays = [
        rush("R", qtr=1.0, score_differential=0.0),
        play(posteam=None, defteam=None, play_type="no_play", qtr=1.0),
        pass_play(
            "Q", qtr=1.0, score_differential=0.0, interception=1.0, touchdown=1.0
        ),
        play(**away, play_type="extra_point", qtr=1.0, score_differential=6.0),
        play(play_type="field_goal", qtr=2.0, score_differential=-7.0),
        rush("S", **away, qtr=2.0, score_differential=7.0),
        play(**away, play_type="punt", qtr=3.0, score_differential=7.0),
        play(play_type="field_goal", qtr=4.0, score_differential=-7.0),
    ]
    plays_df = make_dataframe(
        spark,
        "pbp",
        [
            row | {"play_id": 6000.0 * n, "yardline_100": 80.0 - 9 * n}
            for n, row in enumerate(plays)
        ]
        * 2,
    )
    schedule_df = make_dataframe(
        spark,
        "schedules",
        [
            {
                "game_id": "G1",
                "home_team": "AAA",
                "away_team": "BBB",
                "home_score": 3,
                "away_score": 7,
            }
        ],
    )
    rows = sorted(
        collect_records(expected_points(plays_df, schedule_df)),
        key=lambda row: row["play_id"],
    )
    assert [row["next_score"] for row in rows] == [-7, -7, None, 0, 0, -3, 3]
    ep_before = [row["expected_points"] for row in rows]
    ep_after = [ep_before[1], -7, 1, -ep_before[4], 0, -ep_before[6], 3]
    assert [row["epa"] for row in rows] == pytest.approx(
        np.subtract(ep_after, ep_before)
    )


def test_style_clusters_converge_with_low_inertia(spark, sample_dir):
    team_seasons = queries.team_style_clusters(spark, sample_dir).toArrow().to_pandas()
    rates = team_seasons[list(RATE_NUMERATORS)].to_numpy()
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    clusters = team_seasons.cluster.to_numpy()

    def compute_squared_distances(assignment):
        centroids = np.array(
            [
                points[assignment == cluster].mean(axis=0)
                for cluster in np.unique(assignment)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_final_inertia(assignment):
        for _ in range(20):
            assignment = compute_squared_distances(assignment).argmin(axis=1)
        return compute_squared_distances(assignment).min(axis=1).sum()

    rng = np.random.default_rng(0)
    assert set(clusters) == {0, 1, 2, 3}
    assert (compute_squared_distances(clusters).argmin(axis=1) == clusters).all()
    assert compute_final_inertia(clusters) <= 1.25 * min(
        compute_final_inertia(rng.integers(4, size=len(points))) for _ in range(100)
    )


def test_clustering_separates_distinct_points_despite_duplicates_and_constant_column(
    spark,
):
    rows = [{"x": x, "y": 0.1} for x in [0.0] * 200 + [1e-4, 1.0, 100.0]]
    clusters = (
        with_clusters(make_dataframe(spark, "x double, y double", rows), ["x", "y"], 4)
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in clusters) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "job",
    [
        queries.win_probability_model,
        queries.expected_points_model,
        queries.team_style_clusters,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
