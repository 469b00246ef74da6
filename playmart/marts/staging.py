"""Staging models: conform each source to its schema, with no filtering or business logic.

Extra source columns are allowed. A missing staged column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from playmart.functions.dates import as_date, as_time
from playmart.sources import schemas
from playmart.sources.readers import conform_to_schema

_SCHEDULE_PARSERS = {"gameday": as_date, "gametime": as_time}


def stg_pbp(pbp: DataFrame) -> DataFrame:
    """Stage plays, pruned to the 51 modelled columns."""
    return conform_to_schema(pbp, schemas.PLAY)


def stg_player_stats(player_stats: DataFrame) -> DataFrame:
    """Stage the 150 columns of the official box scores."""
    return conform_to_schema(player_stats, schemas.PLAYER_STATS)


def stg_rosters(rosters: DataFrame) -> DataFrame:
    """Stage the 36 roster columns, casting ``birth_date`` to a date."""
    return conform_to_schema(rosters, schemas.ROSTERS)


def stg_schedules(schedules: DataFrame) -> DataFrame:
    """Stage the 46 schedule columns. Unparseable game dates and kickoff times become null."""
    parsed_cols = {name: parse(col(name)) for name, parse in _SCHEDULE_PARSERS.items()}
    return conform_to_schema(schedules, schemas.SCHEDULES).withColumns(parsed_cols)


def find_unparsed_schedule_values(schedules: DataFrame) -> DataFrame:
    """Return the raw game dates and kickoff times that fail to parse and become null in staging."""
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            when(parse(col(name)).isNull(), col(name)).alias("delivered_value"),
        )
        for name, parse in _SCHEDULE_PARSERS.items()
    ]
    return schedules.select("game_id", "season", inline(array(*value_structs))).filter(
        "delivered_value IS NOT NULL"
    )
