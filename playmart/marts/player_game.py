"""The player-game fact table: passing, rushing and receiving in one row per player and game.

Plays are scanned once. Each is exploded into one partial aggregate per role, with nulls in the other
roles' columns, so summing a player's partial aggregates pivots the roles into one row without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.marts.filters import exclude_two_point_attempts
from playmart.operators.keys import pre_aggregate

KEY = ("player_id", "game_id")
CONTEXT_COLUMNS = ("player_name", "season", "week", "season_type", "team", "opponent")

# Maps each role to the prefix of its id and name columns, in order of precedence for context columns.
ROLES = {"passing": "passer", "rushing": "rusher", "receiving": "receiver"}

# Additive measures per role, each mapped to its per-play SQL expression.
_ROLE_TOTALS = {
    "passing": {
        "pass_attempts": "pass_attempt",
        "completions": "complete_pass",
        "passing_yards": "passing_yards",
        "passing_tds": "pass_touchdown",
        "interceptions": "interception",
        "sacks": "sack",
        "air_yards": "air_yards",
    },
    "rushing": {
        "carries": "rush_attempt",
        "rushing_yards": "rushing_yards",
        "rushing_tds": "rush_touchdown",
    },
    "receiving": {
        "targets": "1L",
        "receptions": "complete_pass",
        "receiving_yards": "receiving_yards",
        "receiving_tds": "pass_touchdown",
    },
}
# Metrics averaged per role. Each is accumulated as a sum and a count, such as
# ``passing_epa`` and ``passing_epa_plays``.
_ROLE_RATINGS = {
    "passing": ("epa", "success", "cpoe"),
    "rushing": ("epa", "success"),
    "receiving": ("epa", "success"),
}


def fct_player_game(
    plays: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Aggregate passing, rushing and receiving metrics per player and game, across all play types.

    ``pass_attempts`` counts dropbacks, including sacks. Metrics for a role the player did not have
    are null, never 0. Spark prunes unused metrics automatically but not grouping columns, so
    callers can limit ``context`` to the columns they need.
    """
    return build_fact_from_aggregates(
        merge_partial_aggregates(build_partial_aggregates(plays, context))
    )


def explode_player_roles(plays: DataFrame) -> DataFrame:
    """Return one row per play and role that has a player, adding ``player_id`` and a 1-based ``role`` index."""
    role_indices = ", ".join(str(role_index) for role_index in range(1, len(ROLES) + 1))
    return (
        plays.filter(
            " OR ".join(f"{prefix}_player_id IS NOT NULL" for prefix in ROLES.values())
        )
        .selectExpr("*", f"explode(array({role_indices})) AS role")
        .selectExpr("*", f"{_role_column_expr('player_id')} AS player_id")
        .filter("player_id IS NOT NULL")
    )


def build_partial_aggregates(
    plays: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Build one partial aggregate per play and role."""
    source_exprs = {
        "player_name": _role_column_expr("player_name"),
        "team": "posteam",
        "opponent": "defteam",
    }
    context_exprs = {name: source_exprs.get(name, name) for name in context}
    measure_exprs = {}
    for role_index, role in enumerate(ROLES, start=1):
        role_measures = {f"{role}_plays": "1L", **_ROLE_TOTALS[role]}
        for metric in _ROLE_RATINGS[role]:
            role_measures |= {
                f"{role}_{metric}": metric,
                f"{role}_{metric}_plays": f"bigint({metric} IS NOT NULL)",
            }
        measure_exprs |= {
            name: f"if(role = {role_index}, {expr}, NULL)"
            for name, expr in role_measures.items()
        }
    return explode_player_roles(exclude_two_point_attempts(plays)).select(
        *KEY, *alias_expressions(**context_exprs, **measure_exprs)
    )


def merge_partial_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per player and game.

    Each context column takes its maximum within each role, then coalesces those values in the order
    passing, rushing, receiving.
    """
    context = _get_context_columns(aggregates)
    sum_cols = [name for name in aggregates.columns if name not in (*KEY, *context)]
    context_exprs = {
        name: f"coalesce({', '.join(f'max(if({role}_plays > 0, {name}, NULL))' for role in ROLES)})"
        for name in context
    }
    return (
        pre_aggregate(aggregates, KEY, context, sum_cols)
        .groupBy(*KEY)
        .agg(*alias_expressions(**context_exprs), *sum_columns(*sum_cols))
    )


def build_fact_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Derive the fact table's columns from merged aggregates."""

    def mean_expr(role: str, metric: str) -> str:
        return f"try_divide({role}_{metric}, {role}_{metric}_plays)"

    columns = [*KEY, *_get_context_columns(aggregates)]
    for role in ROLES:
        columns += _ROLE_TOTALS[role]
        if "cpoe" in _ROLE_RATINGS[role]:
            columns.append(f"{mean_expr(role, 'cpoe')} AS cpoe")
        columns.append(f"{role}_epa")
        columns.append(f"{mean_expr(role, 'epa')} AS {role}_epa_per_play")
        columns.append(f"{mean_expr(role, 'success')} AS {role}_success_rate")
    return aggregates.selectExpr(*columns)


def _role_column_expr(column: str) -> str:
    return f"elt(role, {', '.join(f'{prefix}_{column}' for prefix in ROLES.values())})"


def _get_context_columns(aggregates: DataFrame) -> list[str]:
    return [name for name in aggregates.columns if name in CONTEXT_COLUMNS]
