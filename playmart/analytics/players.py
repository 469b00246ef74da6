"""Player analytics: season and career totals, leaders, usage and team history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from playmart.functions.aggregates import (
    max_columns,
    argmax_label,
    alias_expressions,
    ratio_of_sums,
    sum_columns,
)
from playmart.marts.dimensions import get_latest_roster_records
from playmart.marts.filters import filter_regular_season, exclude_two_point_attempts
from playmart.marts.player_game import ROLES, explode_player_roles
from playmart.operators.joins import as_of_join, lookup_join
from playmart.operators.keys import drop_null_keys
from playmart.operators.ranking import top_ranked
from playmart.operators.sequences import find_consecutive_runs
from playmart.sources.scratch import pin

TOP_N_LEADERS = 10
# A theta sketch with 2^14 entries is exact up to that many distinct ids; above that, the standard error is under 1%.
_HLL_LG_CONFIG_K = 14


def compute_season_totals(player_games: DataFrame, players: DataFrame) -> DataFrame:
    """Compute regular-season and running career totals across teams. Players missing from ``players`` are kept."""
    metric_cols = (
        "pass_attempts",
        "passing_yards",
        "carries",
        "rushing_yards",
        "targets",
        "receptions",
        "receiving_yards",
    )
    epa_expr = " + ".join(f"coalesce({role}_epa, 0)" for role in ROLES)
    player_seasons = (
        filter_regular_season(player_games)
        .groupBy("player_id", "season")
        .agg(
            *alias_expressions(games="count(*)", total_epa=f"sum({epa_expr})"),
            *sum_columns(*metric_cols),
        )
    )
    player_lookup = players.selectExpr(
        "player_id", "player_name AS full_name", "position"
    )
    career_window = Window.partitionBy("player_id").orderBy("season")
    return player_seasons.join(player_lookup, "player_id", "left").select(
        "player_id",
        "season",
        "full_name",
        "position",
        "games",
        *metric_cols,
        "total_epa",
        F.sum("games").over(career_window).alias("career_games"),
        F.sum("total_epa").over(career_window).alias("career_epa"),
    )


def get_yardage_leaders(
    player_games: DataFrame, top_n: int = TOP_N_LEADERS
) -> DataFrame:
    """Return each regular season's ``top_n`` players in passing, rushing and receiving yards, including ties."""
    player_seasons = (
        filter_regular_season(player_games)
        .groupBy("season", "player_id")
        .agg(
            *max_columns("player_name"),
            *alias_expressions(**{role: f"sum({role}_yards)" for role in ROLES}),
        )
    )
    yards = player_seasons.unpivot(
        ["season", "player_id", "player_name"], list(ROLES), "category", "yards"
    )
    ranked = top_ranked(
        yards.filter("yards IS NOT NULL"),
        ["season", "category"],
        "yards",
        "season_rank",
        top_n,
    )
    return ranked.select(
        "season", "category", "player_id", "player_name", "yards", "season_rank"
    )


def compute_target_shares(plays: DataFrame) -> DataFrame:
    """Compute each receiver's share of a team's regular-season targets, and the passer who targeted them most."""
    receiver_key = ["season", "team", "player_id"]
    targets = drop_null_keys(
        filter_regular_season(exclude_two_point_attempts(plays)),
        "receiver_player_id",
        "posteam",
    )
    passer_receiver_totals = (
        targets.withColumnsRenamed(
            {"posteam": "team", "receiver_player_id": "player_id"}
        )
        .groupBy(*receiver_key, "passer_player_id")
        .agg(
            *sum_columns("epa"),
            *alias_expressions(targets="count(*)", rated="count(epa)"),
        )
        .withColumn("thrown", expr("if(passer_player_id IS NULL, NULL, targets)"))
    )
    receiver_totals = pin(
        passer_receiver_totals.groupBy(*receiver_key).agg(
            *sum_columns("targets"),
            ratio_of_sums("epa", "rated").alias("epa_per_target"),
            argmax_label("passer_player_id", "thrown").alias("top_passer_id"),
            F.max("thrown").alias("top_passer_targets"),
        )
    )
    # Aggregate and join to avoid skew: a window would send all receivers of a very large team to one task.
    team_totals = receiver_totals.groupBy("season", "team").agg(
        F.sum("targets").alias("team_targets")
    )
    return lookup_join(receiver_totals, team_totals, ["season", "team"]).selectExpr(
        *receiver_key,
        "targets",
        "targets / team_targets AS target_share",
        "epa_per_target",
        "top_passer_id",
        "top_passer_targets",
    )


def compute_position_efficiency(
    player_games: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Compute rushing and receiving efficiency by player position as of each season.

    The player dimension stores only the latest position, so using it would reclassify a player's earlier seasons.
    """
    metric_cols = ("carries", "targets", "rushing_epa", "receiving_epa")
    player_seasons = (
        filter_regular_season(player_games)
        .groupBy("player_id", "season")
        .agg(count("*").alias("games"), *sum_columns(*metric_cols))
    )
    positions = get_latest_roster_records(
        rosters, ["player_id", "season"], ["position"]
    )
    return (
        as_of_join(player_seasons, positions, ["player_id"], "season")
        .groupBy("season", "position")
        .agg(
            *alias_expressions(player_games="sum(games)", players="count(*)"),
            *sum_columns("carries", "targets"),
            ratio_of_sums("rushing_epa", "carries").alias("epa_per_carry"),
            ratio_of_sums("receiving_epa", "targets").alias("epa_per_target"),
        )
    )


def build_team_history(player_games: DataFrame) -> DataFrame:
    """Build each player's sequence of team stints. A stint ends only when the player plays for another team."""
    games = drop_null_keys(player_games, "team", "season", "week")
    return find_consecutive_runs(
        games, ["player_id"], ["season", "week"], ["game_id"], "team"
    ).selectExpr(
        "player_id",
        "run AS stint_number",
        "team",
        *(
            f"`{bound}`.{field} AS {bound}_{field}"
            for bound in ("from", "to")
            for field in ("season", "week")
        ),
        "length AS games",
        "is_last AS is_latest",
    )


def estimate_distinct_players(plays: DataFrame) -> DataFrame:
    """Estimate the distinct count of passers, rushers and receivers by season and team, with all subtotals.

    One theta sketch is built per team-season, and the subtotals are unions of those sketches.
    """
    offensive_plays = plays.filter("posteam IS NOT NULL").withColumnRenamed(
        "posteam", "team"
    )
    appearance_counts = (
        explode_player_roles(offensive_plays)
        .groupBy("season", "team", "player_id")
        .count()
    )
    sketches = appearance_counts.groupBy("season", "team").agg(
        *alias_expressions(
            appearances="sum(count)",
            sketch=f"theta_sketch_agg(xxhash64(player_id), {_HLL_LG_CONFIG_K})",
        )
    )
    return sketches.cube("season", "team").agg(
        *sum_columns("appearances"),
        *alias_expressions(
            players=f"theta_sketch_estimate(theta_union_agg(sketch, {_HLL_LG_CONFIG_K}))"
        ),
    )
