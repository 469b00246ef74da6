"""Regression of a team's late-season efficiency on its early-season efficiency.

Seasons are split by week rather than by game count: week 9 is a reasonable midpoint for both the
17-week and the 18-week regular season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, expr, lit

from playmart.functions.aggregates import ratio_of_sums, sum_if, sum_columns
from playmart.functions.display import display_round, format_label
from playmart.marts.filters import filter_regular_season
from playmart.operators import regression
from playmart.sources.readers import create_local_dataframe
from playmart.sources.scratch import pin

SPLIT_WEEK = 9
MIN_GAMES = 3
CANDIDATE_SPLIT_WEEKS = range(3, 16)


def aggregate_season_halves(
    team_games: DataFrame, split_week: int = SPLIT_WEEK, min_games: int = MIN_GAMES
) -> DataFrame:
    """Aggregate each team-season's game count and EPA per play through ``split_week`` and after it.

    ``in_fit`` requires a non-null rate and at least ``min_games`` in each half, since a very small
    sample would produce a noisy, high-leverage point.
    """
    games = filter_regular_season(team_games).withColumn("games", lit(1))
    return _aggregate_halves(games, ["team", "season"], lit(split_week), min_games)


def fit_early_late_regression(
    team_games: DataFrame, split_week: int = SPLIT_WEEK, min_games: int = MIN_GAMES
) -> DataFrame:
    """Regress late on early efficiency across all seasons, returning one row of fit statistics and display labels."""
    observations = aggregate_season_halves(team_games, split_week, min_games).filter(
        "in_fit"
    )
    return regression.ols_inference(observations, "late_epa", "early_epa").withColumns(
        {
            "slope_label": format_label("%.3f", display_round(col("slope"), 3)),
            "r_squared_label": format_label("%.3f", display_round(col("r_squared"), 3)),
            "p_label": format_label("%.2e", col("slope_p")),
        }
    )


def early_late_points(
    team_games: DataFrame, split_week: int = SPLIT_WEEK, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return every team-season with its fitted value and residual, for the scatter plot and regression line."""
    halves = aggregate_season_halves(team_games, split_week, min_games)
    fitted = regression.ols_fitted(halves, "late_epa", "early_epa", where="in_fit")
    return fitted.withColumnRenamed("fitted", "fitted_late_epa")


def compute_early_late_diagnostics(
    team_games: DataFrame, split_week: int = SPLIT_WEEK, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return one row of diagnostics for the OLS assumptions, with residuals ordered by team and season."""
    observations = aggregate_season_halves(team_games, split_week, min_games).filter(
        "in_fit"
    )
    return regression.ols_summary(
        observations, "late_epa", "early_epa", ["team", "season"]
    )


def sweep_split_weeks(
    team_games: DataFrame,
    weeks: Sequence[int] = CANDIDATE_SPLIT_WEEKS,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Fit the regression for each candidate split week.

    Weekly totals are repartitioned by team and season before being exploded by split week, so the
    exploded rows are never shuffled.
    """
    grouped_by_week = filter_regular_season(team_games).groupBy(
        "team", "season", "week"
    )
    exploded_totals = (
        grouped_by_week.agg(
            count("*").alias("games"), *sum_columns("plays", "total_epa")
        )
        .repartition("team", "season")
        .withColumn("split_week", explode(lit(list(weeks))))
    )
    observations = _aggregate_halves(
        exploded_totals, ["team", "season", "split_week"], col("split_week"), min_games
    ).filter("in_fit")
    split_weeks = create_local_dataframe(
        team_games.sparkSession, [(week,) for week in weeks], "split_week int"
    )
    fits = split_weeks.join(
        regression.ols_fit(observations, "late_epa", "early_epa", ["split_week"]),
        "split_week",
        "left",
    )
    return fits.selectExpr(
        "split_week", "coalesce(n, 0) AS n", "slope", "intercept", "r_squared"
    )


def forecast_late_epa(
    team_games: DataFrame, split_week: int = SPLIT_WEEK, min_games: int = MIN_GAMES
) -> DataFrame:
    """Forecast each team's late-season efficiency as of the split week, training on earlier seasons only."""
    team_seasons = aggregate_season_halves(team_games, split_week, min_games).filter(
        col("early_games") >= min_games
    )
    team_seasons = pin(
        team_seasons.filter("early_epa IS NOT NULL").withColumn(
            "late_epa", expr("if(in_fit, late_epa, NULL)")
        )
    )
    fits = regression.expanding_window_ols(
        team_seasons, "late_epa", "early_epa", "season"
    )
    # Safe to broadcast: there is one fit per season, regardless of the number of teams.
    forecasts = team_seasons.join(broadcast(fits), "season").selectExpr(
        "team",
        "season",
        "n AS training_points",
        "early_epa",
        "intercept + slope * early_epa AS forecast",
        "late_epa",
    )
    return forecasts.withColumn("forecast_error", expr("late_epa - forecast"))


def _aggregate_halves(
    games: DataFrame, group_cols: Sequence[str], split_week: Column, min_games: int
) -> DataFrame:
    half_conditions = {
        "early": col("week") <= split_week,
        "late": col("week") > split_week,
    }
    counts = [
        coalesce(sum_if(condition, "games"), lit(0)).alias(f"{half}_games")
        for half, condition in half_conditions.items()
    ]
    rates = [
        ratio_of_sums("total_epa", "plays", condition).alias(f"{half}_epa")
        for half, condition in half_conditions.items()
    ]
    in_fit_expr = " AND ".join(
        f"{half}_games >= {min_games} AND {half}_epa IS NOT NULL"
        for half in half_conditions
    )
    return (
        games.groupBy(*group_cols)
        .agg(*counts, *rates)
        .withColumn("in_fit", expr(in_fit_expr))
    )
