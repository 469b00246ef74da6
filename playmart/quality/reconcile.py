"""Reconcile marts against box scores, fact tables against each other, and loaded data against the schedule.

Most comparisons union both sides and aggregate once. This replaces one aggregation per side plus a
full outer join, and skewed keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.operators.keys import drop_null_keys

MIN_DROPBACKS = 200

# Maps each counting stat to its (player-game fact, box score) SQL expressions.
_BOX_SCORE_METRICS = {
    **{
        name: (name, name)
        for name in (
            "completions",
            "passing_yards",
            "passing_tds",
            "carries",
            "rushing_yards",
            "rushing_tds",
            "targets",
            "receptions",
            "receiving_yards",
            "receiving_tds",
        )
    },
    "dropbacks": (
        "pass_attempts",
        "coalesce(attempts, 0d) + coalesce(sacks_suffered, 0d)",
    ),
    "sacks": ("sacks", "sacks_suffered"),
    "interceptions": ("interceptions", "passing_interceptions"),
}

# Maps each gap column to the (player-game fact, team-game fact) columns it compares.
_TEAM_GAPS = {
    "dropback_gap": ("pass_attempts", "pass_attempts"),
    "carry_gap": ("carries", "rush_attempts"),
    "passing_yards_gap": ("passing_yards", "passing_yards"),
    "rushing_yards_gap": ("rushing_yards", "rushing_yards"),
}


def dropback_parity(
    player_games: DataFrame, box_scores: DataFrame, min_dropbacks: int = MIN_DROPBACKS
) -> DataFrame:
    """Compare each qualifying passer's season dropbacks with their official attempts plus sacks."""
    key_columns = ["season", "player_id"]
    combined_df = player_games.select(*key_columns, "pass_attempts").unionByName(
        drop_null_keys(box_scores, "player_id").select(
            *key_columns, "attempts", "sacks_suffered"
        ),
        allowMissingColumns=True,
    )
    agg_exprs = alias_expressions(
        mart_dropbacks="sum(pass_attempts)",
        official_attempts="sum(attempts)",
        official_sacks="sum(sacks_suffered)",
    )
    return (
        combined_df.groupBy(*key_columns)
        .agg(*agg_exprs)
        .filter(col("mart_dropbacks") >= min_dropbacks)
        .withColumn("official_dropbacks", F.expr("official_attempts + official_sacks"))
        .withColumn("difference", F.expr("mart_dropbacks - official_dropbacks"))
        .withColumn("agrees", F.expr("difference <=> 0"))
    )


def box_score_differences(player_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the player-game counting stats that differ between the two sources. Missing values count as 0."""
    key_columns = ["player_id", "game_id"]
    mart_exprs = {
        f"mart_{stat}": f"double({expr})"
        for stat, (expr, _) in _BOX_SCORE_METRICS.items()
    }
    official_exprs = {
        f"official_{stat}": f"double({expr})"
        for stat, (_, expr) in _BOX_SCORE_METRICS.items()
    }
    combined_df = player_games.select(
        *key_columns, *alias_expressions(in_mart="true", **mart_exprs)
    ).unionByName(
        drop_null_keys(box_scores, *key_columns).select(
            *key_columns, *alias_expressions(in_mart="false", **official_exprs)
        ),
        allowMissingColumns=True,
    )
    found_in = "CASE WHEN every(in_mart) THEN 'mart' WHEN any(in_mart) THEN 'both' ELSE 'official' END"
    stack_args = [
        f"'{stat}', coalesce(mart_{stat}, 0d), coalesce(official_{stat}, 0d)"
        for stat in _BOX_SCORE_METRICS
    ]
    return (
        combined_df.groupBy(*key_columns)
        .agg(
            *sum_columns(*mart_exprs, *official_exprs),
            *alias_expressions(found_in=found_in),
        )
        .selectExpr(
            *key_columns,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (stat, mart_value, official_value)",
            "found_in",
        )
        .filter("mart_value <> official_value")
    )


def team_total_gaps(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return team-games where summed player stats differ from team totals, with gaps as players minus team.

    Only the team fact is limited to passes and runs, so kneel-downs and spikes are the usual cause.
    """
    key_columns = ["team", "game_id"]
    player_exprs = {
        gap: f"coalesce({column}, 0)" for gap, (column, _) in _TEAM_GAPS.items()
    }
    negated_team_exprs = {
        gap: f"0 - coalesce({column}, 0)" for gap, (_, column) in _TEAM_GAPS.items()
    }
    combined_df = player_games.select(
        *key_columns, *alias_expressions(**player_exprs)
    ).unionByName(
        team_games.select(*key_columns, *alias_expressions(**negated_team_exprs))
    )
    gaps = (
        drop_null_keys(combined_df, *key_columns)
        .groupBy(*key_columns)
        .agg(*sum_columns(*_TEAM_GAPS))
    )
    return gaps.filter(" OR ".join(f"{gap} <> 0" for gap in _TEAM_GAPS))


def schedule_coverage(
    schedules: DataFrame, plays: DataFrame, box_scores: DataFrame
) -> DataFrame:
    """Return play and box score row counts, and the first matching coverage status, for every game in any source."""

    def tag_source(df: DataFrame, source: str, played: str = "false") -> DataFrame:
        return df.selectExpr(
            "game_id", "season", f"'{source}' AS source", f"{played} AS played"
        )

    combined_df = (
        tag_source(
            schedules,
            "schedule",
            played="home_score IS NOT NULL AND away_score IS NOT NULL",
        )
        .unionByName(tag_source(plays, "plays"))
        .unionByName(tag_source(box_scores, "box_scores"))
    )
    season_exprs = ", ".join(
        f"max(if(source = '{source}', season, NULL))"
        for source in ("schedule", "plays", "box_scores")
    )
    games = (
        drop_null_keys(combined_df, "game_id")
        .groupBy("game_id")
        .agg(
            *alias_expressions(
                season=f"coalesce({season_exprs})",
                play_rows="count_if(source = 'plays')",
                box_score_rows="count_if(source = 'box_scores')",
                scheduled="any(source = 'schedule')",
                played="any(played)",
            )
        )
    )
    status = """
        CASE
            WHEN NOT scheduled THEN 'unscheduled'
            WHEN NOT played THEN 'not_played'
            WHEN play_rows = 0 THEN 'missing_plays'
            WHEN box_score_rows = 0 THEN 'missing_box_scores'
            ELSE 'complete'
        END
    """
    return games.select(
        "game_id",
        "season",
        "play_rows",
        "box_score_rows",
        *alias_expressions(status=status),
    )
