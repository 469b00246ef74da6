"""Late-arriving corrections: apply the latest revision of each play and compute the resulting restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct

from playmart.functions.aggregates import alias_expressions
from playmart.marts import player_game
from playmart.operators.joins import lookup_join, without_keys
from playmart.operators.keys import first_per_key
from playmart.sources.schemas import PLAY

PLAY_KEY = ("game_id", "play_id")
RESTATED_METRICS = (
    "pass_attempts",
    "passing_yards",
    "carries",
    "rushing_yards",
    "targets",
    "receiving_yards",
)


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each play, including deletes. The highest revision id breaks timestamp ties."""
    return first_per_key(revisions, PLAY_KEY, [desc("revised_at"), desc("revision_id")])


def get_upserted_plays(latest_revisions: DataFrame) -> DataFrame:
    """Return the new versions of revised plays, excluding deletes."""
    return latest_revisions.filter("NOT is_deleted").select(*PLAY.names)


def apply_revisions(plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the staged plays. A revision replaces or deletes all rows with its play key."""
    unrevised_plays = without_keys(
        plays.select(*PLAY.names), revisions.select(*PLAY_KEY).distinct()
    )
    return unrevised_plays.unionByName(get_upserted_plays(winning_revisions(revisions)))


def get_affected_games(revisions: DataFrame) -> DataFrame:
    """Return the ids of games with at least one revision."""
    return revisions.select("game_id").distinct()


def compute_restatements(plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the player-game rows added, removed or changed by revisions, with a delta for each metric.

    Only games with revisions can differ, so the before and after facts are built for those games alone.
    """
    affected_plays = lookup_join(
        plays, get_affected_games(revisions), ["game_id"], "semi"
    )

    def compute_metrics(snapshot_df: DataFrame, alias: str) -> DataFrame:
        fact_df = player_game.fct_player_game(snapshot_df, context=())
        return fact_df.select(*player_game.KEY, struct(*RESTATED_METRICS).alias(alias))

    before_df = compute_metrics(affected_plays, "old")
    after_df = compute_metrics(apply_revisions(affected_plays, revisions), "new")
    return (
        before_df.join(after_df, list(player_game.KEY), "full")
        .filter("NOT old <=> new")
        .select(
            *player_game.KEY,
            *alias_expressions(
                change="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
                **{
                    f"{name}_delta": f"coalesce(new.{name}, 0) - coalesce(old.{name}, 0)"
                    for name in RESTATED_METRICS
                },
            ),
        )
    )
