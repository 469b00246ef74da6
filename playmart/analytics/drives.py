"""Drive analytics. A drive is one team's uninterrupted possession within a game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.aggregates import alias_expressions
from playmart.marts.filters import (
    IS_SCRIMMAGE,
    scrimmage_plays,
    exclude_two_point_attempts,
)
from playmart.marts.play_order import look_ahead
from playmart.operators.keys import drop_null_keys
from playmart.operators.markov import success_probability

DRIVE_KEY = ("game_id", "posteam", "drive")

_IS_OFFENSIVE_TOUCHDOWN = "pass_touchdown <=> 1 OR rush_touchdown <=> 1"
_STEP_COLUMNS = ("play_id", "down", "ydstogo", "yardline_100")
_MAX_YARDS_TO_GO = 15
# Sentinel play id for the synthetic touchdown step.
_END_ZONE = "double('infinity')"


def summarize_drives(plays: DataFrame) -> DataFrame:
    """Return the starting yard line, scrimmage totals and outcome of each drive with at least one pass or run."""
    outcome_expr = f"""
        CASE
            WHEN any({_IS_OFFENSIVE_TOUCHDOWN}) THEN 'touchdown'
            WHEN any(interception = 1 OR fumble_lost = 1 AND fumbled_1_team = posteam) THEN 'turnover'
            WHEN any(play_type = 'field_goal') THEN 'field_goal'
            WHEN any(play_type = 'punt') THEN 'punt'
            ELSE 'other'
        END
    """
    scrimmage_filter = f"FILTER (WHERE {IS_SCRIMMAGE})"
    drives = (
        drop_null_keys(exclude_two_point_attempts(plays), *DRIVE_KEY)
        .groupBy(*DRIVE_KEY)
        .agg(
            *alias_expressions(
                plays=f"count(*) {scrimmage_filter}",
                yards=f"sum(yards_gained) {scrimmage_filter}",
                total_epa=f"sum(epa) {scrimmage_filter}",
                start_yardline=f"(max(struct(0 - play_id, yardline_100)) {scrimmage_filter}).yardline_100",
                outcome=outcome_expr,
            )
        )
    )
    return drives.filter("plays > 0").withColumnRenamed("posteam", "team")


def build_drive_transitions(plays: DataFrame) -> DataFrame:
    """Return one row per distinct drive step, with its ``state`` and either ``next_state`` or the drive's ``success``.

    A state consists of the down, yards to go (capped at 15) and ten-yard field position bucket. Touchdowns
    are appended as a synthetic final step to avoid joining each drive to its outcome. A touchdown
    still counts if the scoring play is dropped for having null state columns.
    """
    stack_expr = f"stack(2, {', '.join(_STEP_COLUMNS)}, if({_IS_OFFENSIVE_TOUCHDOWN}, {_END_ZONE}, NULL), 0d, 0d, 0d) AS ({', '.join(_STEP_COLUMNS)})"
    steps = drop_null_keys(
        scrimmage_plays(plays).selectExpr(*DRIVE_KEY, stack_expr),
        *DRIVE_KEY,
        *_STEP_COLUMNS,
    ).distinct()
    states = steps.selectExpr(
        "*",
        f"struct(down, least(ydstogo, {_MAX_YARDS_TO_GO}) AS distance, ceil(yardline_100 / 10) AS field_band) AS state",
    )
    return (
        look_ahead(
            states, DRIVE_KEY, _STEP_COLUMNS, next_play="play_id", next_state="state"
        )
        .filter(f"play_id < {_END_ZONE}")
        .withColumn("success", expr(f"next_play = {_END_ZONE}"))
        .selectExpr("state", "if(success, NULL, next_state) AS next_state", "success")
    )


def compute_touchdown_probability(plays: DataFrame) -> DataFrame:
    """Compute the touchdown probability from each state, modeling drives as a Markov chain."""
    probabilities = success_probability(build_drive_transitions(plays))
    return probabilities.select(
        "state.*", "visits", col("probability").alias("td_probability")
    )
