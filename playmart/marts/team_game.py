"""The team-game fact: one row per offense and game, over scrimmage plays.

The fact is derived from tallies, which hold only what can be added up. A single play is a tally, and
any tallies of a game can be merged into one, so the batch build and the stream share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.aggregates import max_columns, alias_expressions, sum_columns
from playmart.marts.filters import scrimmage_plays
from playmart.operators.keys import pre_aggregate

KEY = ("team", "game_id")
CONTEXT_COLUMNS = (
    "season",
    "week",
    "season_type",
    "opponent",
    "home_team",
    "away_team",
)

# What one play adds to each tally.
_ADDITIVE_MEASURES = {
    "plays": "1L",
    "total_yards": "yards_gained",
    "pass_attempts": "pass_attempt",
    "completions": "complete_pass",
    "passing_yards": "passing_yards",
    "rush_attempts": "rush_attempt",
    "rushing_yards": "rushing_yards",
    "interceptions": "interception",
    # The flag marks the play, whichever side fumbled. Only the offense's own fumbles are its turnovers.
    "own_fumbles": "if(fumbled_1_team = team, fumble_lost, 0)",
    "touchdowns": "touchdown",
    "first_downs": "first_down",
    "total_epa": "epa",
    "epa_plays": "bigint(epa IS NOT NULL)",
    "pass_epa": "if(pass_attempt = 1, epa, NULL)",
    "rush_epa": "if(rush_attempt = 1, epa, NULL)",
    "successes": "success",
    "success_plays": "bigint(success IS NOT NULL)",
}


def fct_team_game(
    plays: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Each offense's volume and efficiency per game. A team's defense is its opponent's row.

    Sums and means skip nulls and are null without values. Spark prunes unused figures by itself
    but not grouping columns, so a caller that needs only some of the ``context`` can name it.
    """
    return build_fact_from_aggregates(merge_tallies(play_tallies(plays, context)))


def play_tallies(
    plays: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """One tally per scrimmage play."""
    offense = scrimmage_plays(plays).withColumnsRenamed(
        {"posteam": "team", "defteam": "opponent"}
    )
    return offense.select(*KEY, *context, *alias_expressions(**_ADDITIVE_MEASURES))


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """One tally per offense and game. Where their context differs, the greatest value wins."""
    context = _get_context_columns(tallies)
    return (
        pre_aggregate(tallies, KEY, context, _ADDITIVE_MEASURES)
        .groupBy(*KEY)
        .agg(*max_columns(*context), *sum_columns(*_ADDITIVE_MEASURES))
    )


def build_fact_from_aggregates(tallies: DataFrame) -> DataFrame:
    """The fact's columns from merged tallies."""
    return tallies.selectExpr(
        *KEY,
        *_get_context_columns(tallies),
        "plays",
        "total_yards",
        "pass_attempts",
        "completions",
        "passing_yards",
        "rush_attempts",
        "rushing_yards",
        "interceptions + own_fumbles AS turnovers",
        "touchdowns",
        "first_downs",
        "total_epa",
        "try_divide(total_epa, epa_plays) AS epa_per_play",
        "pass_epa",
        "rush_epa",
        "try_divide(successes, success_plays) AS success_rate",
    )


def _get_context_columns(tallies: DataFrame) -> list[str]:
    return [name for name in tallies.columns if name in CONTEXT_COLUMNS]
