"""Play efficiency by game situation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx

from playmart.functions.aggregates import alias_expressions, ratio_of_sums, sum_columns
from playmart.marts.filters import scrimmage_plays

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500

_DIMENSIONS = {
    "team": "posteam",
    "down": "if(down IN (1, 2, 3, 4), string(int(down)), 'unknown')",
    "distance": (
        "CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'medium' WHEN ydstogo > 7 THEN 'long'"
        " ELSE 'unknown' END"
    ),
    "zone": "CASE WHEN yardline_100 <= 20 THEN 'red' WHEN yardline_100 > 20 THEN 'open' ELSE 'unknown' END",
}


def compute_situational_efficiency(plays: DataFrame) -> DataFrame:
    """Compute efficiency per season by team, down, distance and field zone. A null dimension marks a subtotal.

    Plays are pre-aggregated at the finest grain, so the sixteen grouping sets expand aggregated rows
    rather than individual plays.
    """
    pre_aggregated = (
        scrimmage_plays(plays)
        .groupBy("season", *alias_expressions(**_DIMENSIONS))
        .agg(
            *sum_columns("epa", "success"),
            *alias_expressions(plays="count(*)", passes="count_if(play_type = 'pass')"),
            *alias_expressions(epa_plays="count(epa)", success_plays="count(success)"),
        )
    )
    subset_sizes = range(len(_DIMENSIONS) + 1)
    grouping_sets = [
        ["season", *subset]
        for size in subset_sizes
        for subset in combinations(_DIMENSIONS, size)
    ]
    return pre_aggregated.groupingSets(grouping_sets, "season", *_DIMENSIONS).agg(
        *sum_columns("plays"),
        ratio_of_sums("passes", "plays").alias("pass_rate"),
        ratio_of_sums("epa", "epa_plays").alias("epa_per_play"),
        ratio_of_sums("success", "success_plays").alias("success_rate"),
    )


def compute_epa_percentiles(plays: DataFrame) -> DataFrame:
    """Compute approximate EPA percentiles for passes and runs by season and team. A null team marks a league-wide row."""
    valid_plays = (
        scrimmage_plays(plays)
        .filter("epa IS NOT NULL")
        .withColumnRenamed("posteam", "team")
    )
    group_cols = ["season", "play_type", "team"]
    estimates = percentile_approx(
        "epa", [percentile / 100 for percentile in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        valid_plays.groupingSets([group_cols, ["season", "play_type"]], *group_cols)
        .agg(count("*").alias("plays"), estimates.alias("estimates"))
        .selectExpr(
            *group_cols,
            "plays",
            *(
                f"estimates[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )
