"""Health metrics for the play feed, aggregated hourly by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.functions.aggregates import alias_expressions
from playmart.functions.dates import utc_hour
from playmart.marts.filters import IS_SCRIMMAGE
from playmart.marts.player_game import ROLES
from playmart.operators.joins import lookup_join

_PLAYER_IDS = tuple(f"{role}_player_id" for role in ROLES.values())
_UNKNOWN_PLAYER = " OR ".join(
    f"{column} IS NOT NULL AND known_{column} IS NULL" for column in _PLAYER_IDS
)

MONITORED_COLUMNS = ("time_of_day", "game_id", "play_type", "epa", *_PLAYER_IDS)
HOURLY_COUNTS = {
    "row_count": "sum(plays)",
    "unrated_plays": "sum(unrated)",
    "unscheduled_rows": "sum(if(known_game_id, 0, plays))",
    "unknown_player_rows": f"sum(if({_UNKNOWN_PLAYER}, plays, 0))",
}


def hourly_health(
    raw_plays: DataFrame, schedules: DataFrame, players: DataFrame
) -> DataFrame:
    """Count total rows, passes and runs without EPA, and rows with unscheduled games or unknown players per UTC hour.

    Rows without a timestamp are excluded. The rest are pre-aggregated by hour, game and player IDs before
    the lookup joins. ``players`` must have one row per ``player_id``.
    """
    play_counts = (
        raw_plays.filter("time_of_day IS NOT NULL")
        .groupBy(
            utc_hour(col("time_of_day")).alias("hour_start"), "game_id", *_PLAYER_IDS
        )
        .agg(
            *alias_expressions(
                plays="count(*)", unrated=f"count_if({IS_SCRIMMAGE} AND epa IS NULL)"
            )
        )
    )
    known_ids = {"game_id": schedules.select("game_id")} | dict.fromkeys(
        _PLAYER_IDS, players.select("player_id")
    )
    for column, ids in known_ids.items():
        play_counts = lookup_join(
            play_counts,
            ids.toDF(column).withColumn(f"known_{column}", lit(True)),
            [column],
        )
    return play_counts.groupBy("hour_start").agg(*alias_expressions(**HOURLY_COUNTS))
