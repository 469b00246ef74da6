"""Completion, pass call and win probability models, trained on early-season plays and applied to all weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from playmart.learning.evaluation import LAST_TRAINING_WEEK
from playmart.marts.filters import scrimmage_plays, exclude_two_point_attempts
from playmart.operators.joins import lookup_join
from playmart.operators.keys import drop_null_keys
from playmart.operators.logistic import fit_logistic

_SITUATION_FEATURES = ("down", "ydstogo", "yardline_100")

_COMPLETION_FEATURES = (*_SITUATION_FEATURES, "air_yards", "qb_hit")
_COMPLETION_TERMS = (
    "air_yards",
    "greatest(air_yards, 0)",
    "greatest(air_yards - 15, 0)",
    "yardline_100",
    "least(yardline_100, 20)",
    "down",
    "ydstogo",
    "qb_hit",
)

_PASS_CALL_FEATURES = (
    *_SITUATION_FEATURES,
    "score_differential",
    "game_seconds_remaining",
    "shotgun",
)
_PASS_CALL_TERMS = (
    "down >= 2",
    "down >= 3",
    "down >= 4",
    "ydstogo",
    "log1p(ydstogo)",
    "if(down >= 2, log1p(ydstogo), 0)",
    "if(down >= 3, log1p(ydstogo), 0)",
    "yardline_100",
    "score_differential",
    "game_seconds_remaining",
    "score_differential * game_seconds_remaining",
    "shotgun",
)

# Uncertainty in the final margin grows with the square root of the time remaining, so scale features by it.
_WIN_FEATURES = (*_SITUATION_FEATURES, "score_differential", "game_seconds_remaining")
_WIN_TERMS = (
    "score_differential",
    *(
        f"{term} / sqrt(game_seconds_remaining + 120)"
        for term in ("1", "score_differential", "yardline_100", "down", "ydstogo")
    ),
)


def predict_completion_probability(
    plays: DataFrame, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Predict completion probability for pass attempts, including those with no CPOE in the source data."""
    pass_attempts = exclude_two_point_attempts(plays).filter(
        "play_type = 'pass' AND complete_pass IN (0, 1)"
    )
    labeled_plays = pass_attempts.selectExpr("*", "complete_pass = 1 AS completed")
    return _fit_and_score(
        labeled_plays,
        "passer_player_id",
        "completed",
        _COMPLETION_FEATURES,
        _COMPLETION_TERMS,
        last_training_week,
    )


def score_all_pass_attempts(plays: DataFrame) -> DataFrame:
    """Like :func:`predict_completion_probability`, but train on all weeks and return every non-sack pass.

    The model includes missing-value indicators: null air yards usually mean a throwaway, unless they are
    missing for the whole game. ``completed`` is null only when the outcome is unknown, in which case
    ``probability`` is also null.
    """
    pass_attempts = exclude_two_point_attempts(plays).filter(
        "play_type = 'pass' AND NOT sack <=> 1"
    )
    game_flags = pass_attempts.groupBy("game_id").agg(
        (count("air_yards") == 0).alias("uncharted")
    )
    completed = expr("CASE complete_pass WHEN 1 THEN true WHEN 0 THEN false END")
    pass_attempts = lookup_join(pass_attempts, game_flags, ["game_id"]).withColumn(
        "completed", completed
    )
    terms = (
        *_COMPLETION_TERMS,
        *(f"{feature} IS NULL" for feature in _COMPLETION_FEATURES),
        "uncharted",
    )
    model = fit_logistic(
        drop_null_keys(pass_attempts, "completed"),
        "completed",
        (*_COMPLETION_FEATURES, "uncharted"),
        terms,
    )
    return model.score(pass_attempts).selectExpr(
        "season",
        "passer_player_id",
        "completed",
        "if(completed IS NULL, NULL, probability) AS probability",
    )


def predict_pass_call_probability(
    raw_plays: DataFrame, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Predict the probability that each scrimmage play is a pass, given the pre-snap situation."""
    labeled_plays = scrimmage_plays(raw_plays).selectExpr(
        "*", "posteam AS team", "play_type = 'pass' AS is_pass"
    )
    return _fit_and_score(
        labeled_plays,
        "team",
        "is_pass",
        _PASS_CALL_FEATURES,
        _PASS_CALL_TERMS,
        last_training_week,
    )


def predict_win_probability(
    raw_plays: DataFrame,
    schedules: DataFrame,
    last_training_week: int = LAST_TRAINING_WEEK,
) -> DataFrame:
    """Predict the offense's win probability for each scrimmage play in games that had a winner."""
    game_results = schedules.filter(
        "home_score <> away_score AND home_team <> away_team"
    ).selectExpr(
        "game_id",
        "if(home_score > away_score, home_team, away_team) AS winner",
        "if(home_score > away_score, away_team, home_team) AS loser",
    )
    labeled_plays = (
        scrimmage_plays(raw_plays)
        .join(game_results, "game_id")
        .filter("posteam IN (winner, loser)")
        .selectExpr("*", "posteam AS team", "posteam = winner AS won")
    )
    return _fit_and_score(
        labeled_plays, "team", "won", _WIN_FEATURES, _WIN_TERMS, last_training_week
    )


def _fit_and_score(
    plays: DataFrame,
    group_col: str,
    label_col: str,
    features: Sequence[str],
    terms: Sequence[str],
    last_training_week: int,
) -> DataFrame:
    """Train on plays through ``last_training_week`` and score all plays with a non-null week and features."""
    examples = drop_null_keys(plays, "week", *features).selectExpr(
        "season",
        "game_id",
        "play_id",
        group_col,
        f"week > {last_training_week} AS is_test",
        label_col,
        *features,
    )
    return fit_logistic(
        examples.filter("NOT is_test"), label_col, features, terms
    ).score(examples)
