"""Expected points model refitted on play-by-play data, and the EPA derived from it.

The expected points of a situation are the mean value of the next score in the same half, from the
offense's perspective: 7 for a touchdown, 3 for a field goal, 2 for a safety, negative if the opponent
scores, and 0 if the half ends first. A play's EPA is the value after it minus the value before it. See
Yurko, Ventura and Horowitz (2019), Journal of Quantitative Analysis in Sports 15(3).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr

from playmart.functions.aggregates import alias_expressions
from playmart.learning.evaluation import LAST_TRAINING_WEEK
from playmart.marts.filters import filter_completed_games
from playmart.marts.play_order import LookAhead, apply_per_game
from playmart.marts.revisions import PLAY_KEY
from playmart.operators.keys import first_per_key
from playmart.operators.logistic import LogisticModel, fit_logistic
from playmart.sources.scratch import spool

# A touchdown counts as six points plus the expected value of the conversion attempt.
EXTRA_POINT_VALUE = 1
TOUCHDOWN_POINTS = 6 + EXTRA_POINT_VALUE

_FEATURES = ("down", "ydstogo", "yardline_100", "half_seconds_remaining")
_FIELD_POSITION_TERMS = (
    "yardline_100",
    "least(yardline_100, 10)",
    "least(yardline_100, 35)",
    "least(yardline_100, 50)",
)
_TERMS = (
    *_FIELD_POSITION_TERMS,
    "down >= 2",
    "down >= 3",
    "down >= 4",
    "ydstogo",
    "log1p(ydstogo)",
    "if(down >= 3, log1p(ydstogo), 0)",
    *(f"if(down >= 4, {term}, 0)" for term in _FIELD_POSITION_TERMS),
    # Time-decay terms: late in the half, the next possession loses value first, then the current one.
    *(
        f"{term} * exp(-half_seconds_remaining / {decay_seconds})"
        for decay_seconds in (60, 300)
        for term in ("1", "down", "yardline_100", "least(yardline_100, 35)")
    ),
)

# Value a kickoff as the first down it usually leads to. Impute other missing features with typical values.
_SITUATION = """
    named_struct(
        'down', coalesce(down, if(kind = 'kickoff' OR ydstogo = 10, 1, 2)),
        'ydstogo', if(kind = 'kickoff', 10, coalesce(ydstogo, 10)),
        'yardline_100', if(kind = 'kickoff', 75, coalesce(yardline_100, 50)),
        'half_seconds_remaining', coalesce(game_seconds_remaining - if(half = 1, 1800, 0), 900)
    )
"""

# Touchdowns have explicit flags. Field goals and safeties must be inferred from `swing`, the
# change in the offense's score differential from this play to the next.
_POINTS = f"""
    CASE
        WHEN is_try THEN NULL
        WHEN offense_scored THEN {TOUCHDOWN_POINTS}
        WHEN touchdown = 1 OR touchdown IS NULL AND abs(swing) >= 6 THEN if(swing > 0, {TOUCHDOWN_POINTS}, {-TOUCHDOWN_POINTS})
        WHEN kind = 'field_goal' AND swing >= 3 THEN 3
        WHEN swing = -2 THEN -2
    END
"""


def build_play_outcomes(raw_plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return one row per play with a known offense, with its points, the next snap and the half's next score."""
    final_scores = filter_completed_games(schedules).selectExpr(
        "game_id",
        "named_struct('team', upper(home_team), 'lead', double(home_score) - away_score) AS final_board",
    )

    def compute_outcomes(snaps: DataFrame, look_ahead: LookAhead) -> DataFrame:
        snaps_with_next = look_ahead(
            _deduplicate_snaps(snaps),
            ["game_id"],
            ["play_id"],
            next_board="board",
            next_snap="snap",
        )
        snaps_with_points = (
            snaps_with_next.join(final_scores, "game_id", "left")
            .withColumn("board_after", coalesce("next_board", "final_board"))
            .withColumn(
                "swing",
                expr(
                    "if(board_after.team = team, 1, -1) * board_after.lead - board.lead"
                ),
            )
            .withColumn("points", expr(_POINTS))
            .withColumn(
                "score", expr("if(points IS NULL, NULL, struct(team, half, points))")
            )
            .drop("board", "next_board", "final_board", "board_after")
        )
        next_score_expr = "if(upcoming.half = half, if(upcoming.team = team, 1, -1) * upcoming.points, 0)"
        return (
            look_ahead(snaps_with_points, ["game_id"], ["play_id"], later_score="score")
            .withColumn("upcoming", coalesce("score", "later_score"))
            .withColumn("next_score", expr(f"if(is_try, NULL, {next_score_expr})"))
            .drop("score", "later_score", "upcoming")
        )

    return apply_per_game(_prepare_snaps(raw_plays), compute_outcomes)


def expected_points(
    raw_plays: DataFrame,
    schedules: DataFrame,
    last_training_week: int = LAST_TRAINING_WEEK,
) -> DataFrame:
    """Refit the model and return each play's ``expected_points`` and ``epa`` alongside the source EPA.

    Plays are deduplicated, and period markers and timeouts are excluded. Conversion attempts are
    handled separately: their EPA is the points scored minus ``EXTRA_POINT_VALUE``.
    """
    is_test = expr(f"week IS NULL OR week > {last_training_week}")
    plays = spool(
        build_play_outcomes(raw_plays, schedules).withColumn("is_test", is_test)
    )
    # Scale the target to [0, 1] so the logistic fit bounds every prediction to +/- TOUCHDOWN_POINTS.
    model = fit_logistic(
        plays.filter("NOT is_test AND NOT is_try").select(
            "next_score", "snap.situation.*"
        ),
        f"(next_score + {TOUCHDOWN_POINTS}) / {2 * TOUCHDOWN_POINTS}",
        _FEATURES,
        _TERMS,
    )
    predictions = _with_expected_points(
        _with_expected_points(plays, model, "snap", "before"),
        model,
        "next_snap",
        "following",
    )
    ep_after_expr = f"""
        CASE
            WHEN is_try THEN if(swing BETWEEN -2 AND 2, swing, {EXTRA_POINT_VALUE})
            WHEN points IS NOT NULL THEN points
            WHEN next_snap.half = half THEN if(next_snap.team = team, following, -following)
            ELSE 0
        END
    """
    return predictions.withColumn(
        "expected_points", expr(f"if(is_try, {EXTRA_POINT_VALUE}, before)")
    ).selectExpr(
        *PLAY_KEY,
        "season",
        "offense AS team",
        "play_type",
        "is_test",
        "next_score",
        "expected_points",
        f"{ep_after_expr} - expected_points AS epa",
        "delivered_epa",
    )


def _prepare_snaps(raw_plays: DataFrame) -> DataFrame:
    """Normalize plays, deriving a missing offense or half from other columns.

    ``team`` and ``kind`` are the case-normalized offense and play type. Inconsistent casing would
    otherwise look like a change of possession. ``board`` holds the team and its pre-play score differential.
    """
    inferred_offense_expr = "CASE upper(defteam) WHEN upper(home_team) THEN away_team WHEN upper(away_team) THEN home_team END"
    normalized_plays = raw_plays.select(
        "*",
        *alias_expressions(
            offense=f"coalesce(posteam, {inferred_offense_expr})",
            team=f"upper(coalesce(posteam, {inferred_offense_expr}))",
            kind="lower(trim(play_type))",
            half="coalesce(ceil(qtr / 2), if(game_seconds_remaining > 1800, 1, 2))",
            is_try="lower(trim(play_type)) <=> 'extra_point' OR two_point_attempt <=> 1",
        ),
    )
    return normalized_plays.filter("team IS NOT NULL").select(
        *PLAY_KEY,
        "season",
        "week",
        "offense",
        "team",
        "play_type",
        "kind",
        "half",
        "is_try",
        "touchdown",
        *alias_expressions(
            offense_scored="pass_touchdown <=> 1 OR rush_touchdown <=> 1",
            board="if(score_differential IS NULL, NULL, named_struct('team', team, 'lead', score_differential))",
            snap=f"if(is_try, NULL, named_struct('team', team, 'half', half, 'situation', {_SITUATION}))",
            delivered_epa="epa",
        ),
    )


def _deduplicate_snaps(snaps: DataFrame) -> DataFrame:
    """Deduplicate on ``PLAY_KEY``, ordering by the remaining columns descending with nulls last."""
    sort_order = [
        desc_nulls_last(name) for name in snaps.columns if name not in PLAY_KEY
    ]
    return first_per_key(snaps, PLAY_KEY, sort_order)


def _with_expected_points(
    plays: DataFrame, model: LogisticModel, snap_col: str, output_col: str
) -> DataFrame:
    predictions = model.score(plays.select("*", f"{snap_col}.situation.*"), output_col)
    return predictions.withColumn(
        output_col, (2 * col(output_col) - 1) * TOUCHDOWN_POINTS
    )
