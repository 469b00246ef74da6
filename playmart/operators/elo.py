"""Elo ratings for all teams and periods, computed by fixed-point iteration.

A sequential computation needs one step per period. Instead, each iteration recomputes every team's history in
parallel, using opponent ratings from the previous iteration. The true history is the only fixed point. Each
iteration makes at least one more period exact, and hundreds of periods converge in a few dozen iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from playmart.functions.aggregates import alias_expressions
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release, spool

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating advantage of this many points gives a team 10:1 odds of winning.
RATING_SCALE = 400.0
TOLERANCE = 1e-9

_RATING_HISTORY_TYPE = "array<struct<period: bigint, games: bigint, rating_before: double, rating_after: double, moved: double>>"


def elo_history(results: DataFrame, *, k_factor: float = K_FACTOR) -> DataFrame:
    """Return each ``team``'s rating before and after every ``period`` it played in, with its ``games`` count.

    ``results`` has one row per team and game: ``period`` (a number that increases over time),
    ``team``, ``opponent`` and ``outcome`` (1, 0.5 or 0). A rating changes by ``k_factor`` times the period's
    mean of outcome minus expected score, so game order within a period does not matter.
    """
    matchups = spool(
        results.groupBy("period", "team", "opponent").agg(
            *alias_expressions(games="count(*)", points="sum(outcome)")
        )
    )
    rated_matchups = matchups.withColumns(
        dict.fromkeys(["team_rating", "opponent_rating"], lit(INITIAL_RATING))
    )
    history = spool(_recompute_ratings(rated_matchups, k_factor))
    while not history.filter(col("moved") > TOLERANCE).isEmpty():
        rated_matchups = matchups
        for side in ("team", "opponent"):
            ratings = history.select("period", "team", "rating_before").toDF(
                "period", side, f"{side}_rating"
            )
            rated_matchups = lookup_join(rated_matchups, ratings, ["period", side])
        previous_history = history
        history = spool(_recompute_ratings(rated_matchups, k_factor))
        release(previous_history)
    release(matchups)
    return history.drop("moved")


def _recompute_ratings(rated_matchups: DataFrame, k_factor: float) -> DataFrame:
    """Recompute every team's rating history. ``moved`` is the absolute change from the previous estimate.

    A team's games in a period are first aggregated to the mean residual and the slope of the expected score, both
    at the previous estimate. Each team's array therefore has one entry per period, regardless of its game count.
    """
    expected_score = (
        f"1 / (1 + pow(10, (opponent_rating - team_rating) / {RATING_SCALE}))"
    )
    period_stats = (
        rated_matchups.withColumn("expected", expr(expected_score))
        .groupBy("team", "period")
        .agg(
            *alias_expressions(
                games="sum(games)",
                assumed="max(team_rating)",
                surplus="sum(points - games * expected) / sum(games)",
                slope=f"sum(games * expected * (1 - expected)) / sum(games) * ln(10) / {RATING_SCALE}",
            )
        )
    )

    def append_rating(acc: Column, period: Column) -> Column:
        before = coalesce(
            try_element_at(acc, lit(-1))["rating_after"], lit(INITIAL_RATING)
        )
        delta = before - period["assumed"]
        after = before + k_factor * (period["surplus"] - period["slope"] * delta)
        return concat(
            acc,
            array(
                struct(period["period"], period["games"], before, after, F.abs(delta))
            ).cast(_RATING_HISTORY_TYPE),
        )

    sorted_periods = sort_array(
        collect_list(struct("period", "games", "assumed", "surplus", "slope"))
    )
    team_periods = period_stats.groupBy("team").agg(sorted_periods.alias("periods"))
    return team_periods.select(
        "team",
        inline(aggregate("periods", array().cast(_RATING_HISTORY_TYPE), append_rating)),
    )
