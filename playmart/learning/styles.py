"""Clustering of team-seasons by offensive style."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart.functions.aggregates import ratio_of_sums
from playmart.marts.filters import filter_regular_season
from playmart.operators.clustering import with_clusters
from playmart.operators.keys import drop_null_keys

NUM_CLUSTERS = 4
MIN_GAMES = 3

# Maps each clustering feature (a per-play rate) to its numerator column.
RATE_NUMERATORS = {
    "pass_rate": "pass_attempts",
    "epa_per_play": "total_epa",
    "yards_per_play": "total_yards",
    "turnover_rate": "turnovers",
}


def cluster_offensive_styles(
    team_games: DataFrame, num_clusters: int = NUM_CLUSTERS, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each team-season's four regular-season per-play rates and its ``cluster`` assignment."""
    team_seasons = (
        filter_regular_season(team_games)
        .groupBy("team", "season")
        .agg(
            count("*").alias("games"),
            *(
                ratio_of_sums(numerator, "plays").alias(rate)
                for rate, numerator in RATE_NUMERATORS.items()
            ),
        )
    )
    team_features = drop_null_keys(
        team_seasons.filter(col("games") >= min_games), *RATE_NUMERATORS
    ).drop("games")
    return with_clusters(team_features, list(RATE_NUMERATORS), num_clusters)
