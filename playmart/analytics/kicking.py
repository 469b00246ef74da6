"""Field goal analytics based on the distance lists in box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.aggregates import alias_expressions

BUCKET_YARDS = 5
KICK_RESULTS = ("made", "missed", "blocked")


def explode_field_goal_attempts(box_scores: DataFrame) -> DataFrame:
    """Return one row per attempt, with its ``result`` and ``yards``. Invalid distances are skipped."""
    stack_args = ", ".join(f"'{result}', fg_{result}_list" for result in KICK_RESULTS)
    return (
        box_scores.filter(
            " OR ".join(f"fg_{result}_list IS NOT NULL" for result in KICK_RESULTS)
        )
        .selectExpr(
            "season",
            "player_id",
            f"stack({len(KICK_RESULTS)}, {stack_args}) AS (result, distances)",
        )
        .selectExpr(
            "season", "player_id", "result", "explode(split(distances, ';')) AS item"
        )
        .filter(col("item").rlike(r"^ *[0-9]{1,3} *\z"))
        .selectExpr("season", "player_id", "result", "try_cast(item AS int) AS yards")
    )


def aggregate_field_goals_by_distance(
    box_scores: DataFrame, bucket_yards: int = BUCKET_YARDS
) -> DataFrame:
    """Aggregate attempts and make rate by season and distance bucket. ``from_yards`` is the bucket's lower bound."""
    buckets = explode_field_goal_attempts(box_scores).groupBy(
        "season", *alias_expressions(from_yards=f"yards - pmod(yards, {bucket_yards})")
    )
    count_exprs = {result: f"count_if(result = '{result}')" for result in KICK_RESULTS}
    return buckets.agg(
        *alias_expressions(**count_exprs, make_rate=f"{count_exprs['made']} / count(*)")
    )
