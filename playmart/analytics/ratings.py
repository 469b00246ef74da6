"""Opponent-adjusted team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playmart.analytics.teams import unpivot_games_by_team
from playmart.functions.aggregates import alias_expressions
from playmart.marts.filters import filter_regular_season, scrimmage_plays
from playmart.operators import elo, linear_systems
from playmart.operators.keys import drop_null_keys
from playmart.sources.scratch import pin

# Shrinks each rating toward zero, equivalent to adding this many league-average plays.
RIDGE_PENALTY = 100.0
RATING_TOLERANCE = 1e-10


def compute_opponent_adjusted_epa(
    plays: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Jointly fit offense and defense ratings for each regular season using ridge regression.

    A play's EPA is modeled as the season mean plus the offense rating plus the defense rating, so a
    lower defense rating is better. The normal equations need only the play count and total EPA
    per matchup, so plays are scanned once and the solver iterates over those aggregates.
    """
    valid_plays = drop_null_keys(
        filter_regular_season(scrimmage_plays(plays)), "defteam", "epa"
    )
    matchups = pin(
        valid_plays.groupBy("season", "posteam", "defteam").agg(
            *alias_expressions(plays="count(*)", epa="sum(epa)")
        )
    )
    # Safe to broadcast: there is one mean per season, regardless of the number of teams.
    league_means = broadcast(
        matchups.groupBy("season").agg(
            *alias_expressions(league_epa="sum(epa) / sum(plays)")
        )
    )

    # Each unit (an offense or a defense) is keyed by its team code prefixed with 'o' or 'd'.
    offense_key = "concat('o', posteam)"
    defense_key = "concat('d', defteam)"
    off_diagonal = matchups.selectExpr(
        "*",
        f"stack(2, {offense_key}, {defense_key}, {defense_key}, {offense_key}) AS (row, column)",
    )
    unit_totals = (
        off_diagonal.groupBy("season", "row")
        .agg(*alias_expressions(plays="sum(plays)", epa="sum(epa)"))
        .join(league_means, "season")
    )
    equations = off_diagonal.selectExpr(
        "season", "row", "column", "double(plays) AS coefficient", "0d AS target"
    ).union(
        unit_totals.selectExpr(
            "season",
            "row",
            "row",
            f"plays + double({penalty})",
            "epa - plays * league_epa",
        )
    )
    # The matrix is diagonally dominant with a margin equal to the penalty, so each rating's error is
    # bounded by the maximum absolute residual divided by the penalty.
    tolerance = RATING_TOLERANCE * penalty
    ratings = linear_systems.solve_symmetric(equations, "season", tolerance=tolerance)
    return (
        unit_totals.join(ratings, ["season", "row"])
        .groupBy("season", expr("substring(row, 2) AS team"))
        .agg(
            *alias_expressions(
                offense_plays="sum(if(row LIKE 'o%', plays, 0))",
                defense_plays="sum(if(row LIKE 'd%', plays, 0))",
                league_epa="max(league_epa)",
                offense="sum(if(row LIKE 'o%', solution, 0))",
                defense="sum(if(row LIKE 'd%', solution, 0))",
            )
        )
    )


def compute_elo_ratings(
    schedules: DataFrame, k_factor: float = elo.K_FACTOR
) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played.

    Ratings start at 1500 and carry over between seasons. No home-field advantage is applied.
    """
    # Pack the 32-bit season and week into a single sortable 64-bit period key.
    results = unpivot_games_by_team(
        schedules.filter("home_team <> away_team")
    ).selectExpr(
        f"shiftleft(bigint(season), 32) + week + {2**31} AS period",
        "team",
        "opponent",
        "(1 + signum(bigint(scored) - allowed)) / 2 AS outcome",
    )
    return elo.elo_history(results, k_factor=k_factor).selectExpr(
        "team",
        "int(shiftright(period, 32)) AS season",
        f"int(pmod(period, {2**32}) - {2**31}) AS week",
        "games",
        "rating_before",
        "rating_after",
    )
