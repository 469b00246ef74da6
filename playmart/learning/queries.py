"""Entry points that train and apply each model directly from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import evaluation, probabilities
from playmart.learning.expected_points import expected_points
from playmart.learning.styles import cluster_offensive_styles
from playmart.marts.filters import filter_regular_season
from playmart.marts.team_game import fct_team_game
from playmart.sources.readers import read_source


def completion_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the completion probability of each pass attempt."""
    return probabilities.predict_completion_probability(
        read_source(spark, source_dir, "pbp")
    ).drop("season")


def pass_call_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each scrimmage play is a pass."""
    return probabilities.predict_pass_call_probability(
        read_source(spark, source_dir, "pbp")
    ).drop("season")


def win_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the offense's win probability for each scrimmage play."""
    plays = read_source(spark, source_dir, "pbp")
    schedules = read_source(spark, source_dir, "schedules")
    return probabilities.predict_win_probability(plays, schedules).drop("season")


def pass_rate_over_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each offense's regular-season pass rate over expected, given its game situations."""
    predictions = probabilities.predict_pass_call_probability(
        filter_regular_season(read_source(spark, source_dir, "pbp"))
    )
    return evaluation.over_expected(predictions, "team", "is_pass").drop("scored_plays")


def completion_over_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each passer's regular-season completion rate over expected, including attempts with no source CPOE."""
    predictions = probabilities.score_all_pass_attempts(
        filter_regular_season(read_source(spark, source_dir, "pbp"))
    )
    passer_stats = evaluation.over_expected(
        predictions, "passer_player_id", "completed"
    )
    return passer_stats.withColumnsRenamed(
        {"plays": "throws", "scored_plays": "scored_throws"}
    )


def win_probability_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the calibration of the win probability model on the held-out weeks."""
    return evaluation.compute_calibration(
        win_probability_model(spark, source_dir), "won"
    )


def expected_points_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the expected points model and compute EPA for every play, including those with no source EPA."""
    return expected_points(
        read_source(spark, source_dir, "pbp"),
        read_source(spark, source_dir, "schedules"),
    )


def team_style_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster team-seasons into four offensive styles."""
    return cluster_offensive_styles(
        fct_team_game(read_source(spark, source_dir, "pbp"), ["season", "season_type"])
    )
