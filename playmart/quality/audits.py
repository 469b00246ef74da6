"""Audits of individual source and fact tables, covering check failure details and known data pitfalls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, inline, lit, struct, try_divide

from playmart.functions.aggregates import (
    alias_expressions,
    ratio_of_sums,
    weighted_mean,
)
from playmart.functions.dates import kickoff_of, season_of
from playmart.marts.filters import filter_regular_season
from playmart.marts.player_game import (
    merge_partial_aggregates,
    build_partial_aggregates,
)
from playmart.operators.profiling import find_key_violations, sparse_columns
from playmart.quality.checks import AcceptedValues, BoundCheck, Tables
from playmart.quality.suite import (
    GAME_TYPES,
    SEASON_TYPES,
    find_check,
    get_single_table_checks,
)

# Expected primary keys for sources whose grain is not enforced.
SOURCE_KEYS = {
    "pbp": ("game_id", "play_id"),
    "rosters": ("gsis_id", "season"),
    "player_stats": ("player_id", "game_id"),
}
SOURCE_VALUE_CHECKS = (
    AcceptedValues("pbp", "season_type", SEASON_TYPES),
    AcceptedValues("pbp_revisions", "season_type", SEASON_TYPES),
    AcceptedValues("schedules", "game_type", GAME_TYPES),
)
_FLOAT_TOLERANCE = 1e-9


def source_key_violations(sources: Tables) -> DataFrame:
    """Find null and duplicate keys in plays, rosters and box scores. Columns outside a table's key are null."""
    violations = [
        find_key_violations(sources[name], key)
        .withColumnRenamed("gsis_id", "player_id")
        .withColumn("table_name", lit(name))
        for name, key in SOURCE_KEYS.items()
    ]
    all_violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violations,
    )
    key_columns = ["game_id", "play_id", "player_id", "season"]
    return all_violations.select(
        "table_name", *key_columns, "problem", "row_count", "distinct_rows"
    )


def unaccepted_values(sources: Tables) -> DataFrame:
    """Report each season type or game type that would block a build, with its row count, game count and season range."""
    violations = [
        check.violations(sources).select(
            lit(check.model).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("bad_value"),
            "game_id",
            "season",
        )
        for check in SOURCE_VALUE_CHECKS
    ]
    aggregations = alias_expressions(
        row_count="count(*)",
        games="count(DISTINCT game_id)",
        first_season="min(season)",
        last_season="max(season)",
    )
    return (
        reduce(DataFrame.unionByName, violations)
        .groupBy("table_name", "column_name", "bad_value")
        .agg(*aggregations)
    )


def orphan_players(player_games: DataFrame, players: DataFrame) -> DataFrame:
    """Return player-game rows whose player is missing from the player dimension."""
    check = find_check("fct_player_game", "references:player_id")
    orphans = check.violations({"fct_player_game": player_games, "dim_player": players})
    return orphans.select("player_id", "game_id", "player_name", "season", "team")


def bound_violations(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return every out-of-bounds value in the two fact tables, with the bound it violates."""

    def find_violations(model: str, fact: DataFrame, entity_column: str) -> DataFrame:
        check_results = [
            struct(
                lit(check.column).alias("column_name"),
                col(check.column).cast("double").alias("found"),
                check.broken_bound().cast("double").alias("bound"),
            )
            for check in get_single_table_checks(model)
            if isinstance(check, BoundCheck)
        ]
        id_columns = [
            lit(model).alias("model"),
            col(entity_column).alias("entity_id"),
            "game_id",
        ]
        return fact.select(*id_columns, inline(array(*check_results))).filter(
            "bound IS NOT NULL"
        )

    player_violations = find_violations("fct_player_game", player_games, "player_id")
    return player_violations.unionByName(
        find_violations("fct_team_game", team_games, "team")
    )


def sparse_source_columns(sources: Tables) -> DataFrame:
    """Find columns that are entirely null in one season but populated in another. These break schema inference."""
    reports = [
        sparse_columns(df, "season").selectExpr(
            f"'{name}' AS table_name",
            "column_name",
            "season",
            "row_count AS season_rows",
            "first_filled AS first_filled_season",
            "filled_groups AS filled_seasons",
        )
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def name_collisions(player_games: DataFrame) -> DataFrame:
    """Find short names shared by multiple players in a season. Grouping by name would merge those players."""
    player_counts = (
        player_games.filter("player_name IS NOT NULL")
        .groupBy("season", "player_name", "player_id")
        .count()
    )
    return (
        player_counts.groupBy("season", "player_name")
        .agg(
            *alias_expressions(
                players="count(*)",
                player_ids="array_join(sort_array(collect_list(player_id)), ',')",
                player_games="sum(count)",
            )
        )
        .filter("players > 1")
    )


def fumble_attribution(plays: DataFrame) -> DataFrame:
    """Count lost fumbles per play type by which side fumbled. On punts it is usually not the possession team."""
    counts = alias_expressions(
        lost_fumbles="count(*)",
        own_fumbles="count_if(fumbled_1_team = posteam)",
        other_team_fumbles="count_if(fumbled_1_team <> posteam)",
        unknown_fumbles="count_if(fumbled_1_team IS NULL OR posteam IS NULL)",
    )
    fumbles = plays.filter("fumble_lost = 1").groupBy("play_type").agg(*counts)
    return fumbles.withColumn(
        "misattributed_share", expr("other_team_fumbles / lost_fumbles")
    )


def cpoe_rollup_error(plays: DataFrame) -> DataFrame:
    """Compare weighted and unweighted rollups of per-game CPOE with each passer's play-level mean.

    Sacks and throwaways have no CPOE, so weighting games by dropbacks is only an approximation.
    The fact's partial aggregates hold the sum and count of CPOE, so one scan of the plays yields all three means.
    """
    aggregates = filter_regular_season(
        merge_partial_aggregates(
            build_partial_aggregates(plays, ["season", "season_type"])
        )
    )
    games = aggregates.withColumn(
        "cpoe", try_divide("passing_cpoe", "passing_cpoe_plays")
    )
    passers = games.groupBy("season", "player_id").agg(
        F.sum("pass_attempts").alias("dropbacks"),
        ratio_of_sums("passing_cpoe", "passing_cpoe_plays").alias("play_cpoe"),
        weighted_mean("cpoe", "pass_attempts").alias("reweighted_cpoe"),
        avg("cpoe").alias("plain_cpoe"),
    )
    abs_errors = {
        f"{method}_error": f"abs({method}_cpoe - play_cpoe)"
        for method in ("reweighted", "plain")
    }
    errors = {
        name: f"if({abs_error} < {_FLOAT_TOLERANCE}, 0, {abs_error})"
        for name, abs_error in abs_errors.items()
    }
    return passers.filter("dropbacks > 0 AND plain_cpoe IS NOT NULL").select(
        "*", *alias_expressions(**errors)
    )


def season_rollover(staged_schedules: DataFrame) -> DataFrame:
    """Check whether the loader's season rollover rule maps each game's date to its scheduled season."""
    return (
        staged_schedules.select(
            "game_id",
            "season",
            "gameday",
            season_of(col("gameday")).alias("season_in_progress"),
        )
        .withColumn("kickoff_date", kickoff_of(col("season_in_progress")))
        .withColumn("agrees", expr("season_in_progress = season"))
    )


def revision_delays(revisions: DataFrame, staged_schedules: DataFrame) -> DataFrame:
    """Count corrections per season by the number of whole weeks between the game and the correction.

    ``share_so_far`` is the cumulative share, which shows how stable a game's stats are after that many weekly runs.
    Corrections to games with no known date sort last, with null ``weeks_after_game``. Days are counted in UTC.
    """
    distinct_revisions = revisions.select(
        "revision_id", "season", "game_id", "revised_at"
    ).distinct()
    delay_days_sql = "floor(unix_seconds(revised_at) / 86400) - unix_date(gameday)"
    weekly_counts = (
        distinct_revisions.join(
            staged_schedules.select("game_id", "gameday"), "game_id", "left"
        )
        .groupBy(
            "season",
            *alias_expressions(weeks_after_game=f"floor(({delay_days_sql}) / 7)"),
        )
        .agg(*alias_expressions(revisions="count(*)", games="count(DISTINCT game_id)"))
    )
    running_total_sql = (
        "sum(revisions) OVER (PARTITION BY season ORDER BY weeks_after_game NULLS LAST)"
    )
    return weekly_counts.withColumn(
        "share_so_far",
        expr(f"{running_total_sql} / sum(revisions) OVER (PARTITION BY season)"),
    )
