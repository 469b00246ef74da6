"""The player and team dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from playmart.operators.keys import distinct_keys, drop_null_keys, first_per_key

_PLAYER_ATTRIBUTES = (
    "player_name",
    "position",
    "birth_date",
    "college",
    "height",
    "weight",
    "entry_year",
    "rookie_year",
    "draft_club",
    "draft_number",
)


def get_latest_roster_records(
    rosters: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the ``attributes`` of the latest roster record per key, all taken from the same row.

    Ties within a week are broken by team and then by the attributes, so the result is deterministic.
    """
    renamed_df = rosters.withColumnsRenamed(
        {"gsis_id": "player_id", "full_name": "player_name"}
    )
    order = [
        *map(desc_nulls_last, ("season", "week")),
        *map(asc_nulls_last, ("team", *attributes)),
    ]
    return first_per_key(drop_null_keys(renamed_df, "player_id"), keys, order).select(
        *keys, *attributes
    )


def get_rostered_player_ids(rosters: DataFrame) -> DataFrame:
    """Return the player dimension's keys, for callers that do not need its attributes."""
    return distinct_keys(
        [rosters.select(col("gsis_id").alias("player_id"))], "player_id"
    )


def dim_player(rosters: DataFrame) -> DataFrame:
    """Return each player's latest attributes. Team is omitted because it changes; the facts store it per game."""
    return get_latest_roster_records(rosters, ["player_id"], _PLAYER_ATTRIBUTES)


def dim_team(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return the distinct team codes in either fact table, unchanged. A relocated team has one row per code."""
    return distinct_keys([player_games, team_games], "team")
