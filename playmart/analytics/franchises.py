"""Track franchises across team code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lead,
    sort_array,
    struct,
    when,
)

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.marts.dimensions import get_latest_roster_records
from playmart.marts.filters import filter_regular_season
from playmart.operators.joins import lookup_join
from playmart.operators.keys import drop_null_keys
from playmart.sources.scratch import pin, spool

# A team code is inactive when its roster is below this fraction of the adjacent season's, which tolerates spurious records.
MAX_NOISE_RATIO = 0.25


def detect_relocations(rosters: DataFrame) -> DataFrame:
    """Return the old and new team codes of each relocation, with the first ``season`` under the new code.

    The marts preserve source team codes, so a relocation splits a team's history in two. Relocations are
    inferred from rosters: one code becomes inactive as another becomes active, and the new code has most
    of the old code's players who remain in the league. ``carried_share`` is that fraction.
    """
    roster_records = get_latest_roster_records(
        drop_null_keys(rosters, "team"), ["player_id", "season"], ["team"]
    )
    career_window = Window.partitionBy("player_id").orderBy("season")
    next_team = when(
        lead("season").over(career_window) - 1 == col("season"),
        lead("team").over(career_window),
    )
    transition_counts = pin(
        roster_records.withColumn("new_team", next_team)
        .groupBy("season", "team", "new_team")
        .count()
    )

    roster_sizes = pin(
        transition_counts.groupBy("team", "season").agg(
            *alias_expressions(
                size="sum(count)", staying="sum(if(new_team IS NULL, 0, count))"
            )
        )
    )
    candidates = lookup_join(
        transition_counts, roster_sizes, ["team", "season"]
    ).filter("new_team <> team AND 2 * count > staying")
    candidates = candidates.selectExpr(
        "season + 1 AS season",
        "team AS old_team",
        "new_team",
        "count AS carried_players",
        "count / staying AS carried_share",
    )

    stacked_sizes = roster_sizes.selectExpr(
        "team", "stack(2, season, 0L, size, season + 1, size, 0L) AS (season, was, now)"
    )
    size_changes = stacked_sizes.groupBy("team", "season").agg(
        *sum_columns("was", "now")
    )
    retired_codes = size_changes.filter(f"now < {MAX_NOISE_RATIO} * was").selectExpr(
        "team AS old_team", "season"
    )
    new_codes = size_changes.filter(f"was < {MAX_NOISE_RATIO} * now").selectExpr(
        "team AS new_team", "season"
    )
    return lookup_join(
        lookup_join(candidates, retired_codes, retired_codes.columns, "semi"),
        new_codes,
        new_codes.columns,
        "semi",
    )


def history(
    standings: DataFrame, team_games: DataFrame, relocations: DataFrame
) -> DataFrame:
    """Return each team-season's ``franchise``, with the franchise's cumulative regular-season record and efficiency."""
    efficiency = (
        filter_regular_season(team_games)
        .groupBy("season", "team")
        .agg(*sum_columns("plays", "total_epa"))
    )
    team_seasons = _with_latest_code(
        standings.join(efficiency, ["season", "team"], "left"), pin(relocations)
    )

    metric_cols = ("wins", "losses", "ties", "plays", "total_epa")
    cumulative_window = Window.partitionBy("franchise").orderBy("season")
    running_totals = team_seasons.groupBy("franchise", "season").agg(
        *sum_columns(*metric_cols)
    )
    running_totals = running_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_cols}
    )
    running_totals = running_totals.withColumn(
        "seasons", count("*").over(cumulative_window)
    )
    return lookup_join(
        team_seasons.drop(*metric_cols), running_totals, ["franchise", "season"]
    ).selectExpr(
        "season",
        "team",
        "franchise",
        "moves_since",
        "seasons",
        *(f"{name} AS total_{name}" for name in ("wins", "losses", "ties")),
        "(wins + ties / 2) / (wins + losses + ties) AS win_pct",
        "total_epa / plays AS epa_per_play",
    )


def _with_latest_code(team_seasons: DataFrame, relocations: DataFrame) -> DataFrame:
    """Iteratively resolve each team-season's latest team code. Each step advances the season, so the loop terminates."""
    sorted_relocations = sort_array(collect_list(struct("season", "new_team"))).alias(
        "later"
    )
    relocations = relocations.groupBy(col("old_team").alias("franchise")).agg(
        sorted_relocations
    )
    team_seasons = team_seasons.select(
        "*", *alias_expressions(franchise="team", since="season", moves_since="0")
    )
    while True:
        joined = lookup_join(team_seasons, relocations, ["franchise"])
        joined = joined.withColumn(
            "move", expr("get(filter(later, move -> move.season > since), 0)")
        ).drop("later")
        team_seasons = spool(
            joined.withColumns(
                {
                    "franchise": coalesce("move.new_team", "franchise"),
                    "since": coalesce("move.season", "since"),
                    "moves_since": expr("moves_since + int(move IS NOT NULL)"),
                }
            )
        )
        if team_seasons.filter("move IS NOT NULL").isEmpty():
            return team_seasons
