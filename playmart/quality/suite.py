"""The warehouse's suite of 21 data quality checks."""

from __future__ import annotations

from playmart.marts import player_game, team_game
from playmart.quality.checks import (
    AcceptedValues,
    AtMost,
    Check,
    ForeignKey,
    InRange,
    NotNull,
    Unique,
)

# Plays are labeled regular season or postseason; the schedule also identifies the playoff round.
SEASON_TYPES = ("REG", "POST")
GAME_TYPES = ("REG", "WC", "DIV", "CON", "SB")

CHECKS: tuple[Check, ...] = (
    AcceptedValues("stg_pbp", "season_type", SEASON_TYPES),
    AcceptedValues("stg_schedules", "game_type", GAME_TYPES),
    Unique("fct_player_game", player_game.KEY),
    *(NotNull("fct_player_game", column) for column in player_game.KEY),
    ForeignKey("fct_player_game", "player_id", "dim_player"),
    ForeignKey("fct_player_game", "team", "dim_team"),
    *(
        InRange("fct_player_game", f"{role}_success_rate", 0, 1)
        for role in player_game.ROLES
    ),
    AtMost("fct_player_game", "completions", "pass_attempts"),
    AtMost("fct_player_game", "receptions", "targets"),
    Unique("fct_team_game", team_game.KEY),
    *(NotNull("fct_team_game", column) for column in team_game.KEY),
    ForeignKey("fct_team_game", "team", "dim_team"),
    InRange("fct_team_game", "success_rate", 0, 1),
    Unique("dim_player", ("player_id",)),
    NotNull("dim_player", "player_id"),
    Unique("dim_team", ("team",)),
    NotNull("dim_team", "team"),
)

FOREIGN_KEYS = tuple(check for check in CHECKS if isinstance(check, ForeignKey))


def get_single_table_checks(model: str) -> list[Check]:
    """Return a model's single-table checks, which determine whether downstream models are built."""
    return [
        check for check in CHECKS if check.model == model and check not in FOREIGN_KEYS
    ]


def find_check(model: str, name: str) -> Check:
    """Look up a check by the model and name shown in a report, e.g. to inspect its violations."""
    for check in CHECKS:
        if (check.model, check.name) == (model, name):
            return check
    raise LookupError(f"{model} has no check named {name}")
