"""Serve dashboard queries from the stored marts."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.analytics import early_late, passers, teams
from playmart.plans.build import MARTS, STAGING, Model
from playmart.sources.schemas import RAW_TABLES
from playmart.sources.scratch import pin
from playmart.sources.tables import MissingTableError, Snapshot
from playmart.sources.warehouse import Warehouse, publish_view

MAX_CACHED_RESULTS = 256


class Reports:
    """An LRU cache of query results that is invalidated when any table changes.

    Every request checks the tables' published versions, so rebuilds by other applications are
    also detected. ``season`` defaults to the latest season.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables = {model.name: warehouse.mart(model.name) for model in MARTS}
        self._tables |= {name: warehouse.raw(name) for name in RAW_TABLES}
        self._snapshots: dict[str, Snapshot | None] = {}
        self._answers: dict[Hashable, DataFrame] = {}

    def seasons(self) -> DataFrame:
        """Return the available seasons, newest first."""
        return self._answer(
            "seasons", lambda: teams.list_seasons(self._table("fct_team_game"))
        )

    def latest_season(self) -> int | None:
        """Return the default season, or None if there are no games."""
        default_row = self.seasons().filter("is_default").first()
        return default_row.season if default_row else None

    def team_rankings(self, season: int | None = None) -> DataFrame:
        """Return a season's offense rankings, best first, formatted for display."""
        season = season or self.latest_season()
        return self._answer(
            ("team_rankings", season),
            lambda: teams.format_rankings(
                teams.team_rankings(self._table("fct_team_game"), season)
            ),
        )

    def passer_leaderboard(self, season: int | None = None) -> DataFrame:
        """Return a season's qualified passers, best first, formatted for display."""
        return passers.format_leaderboard(
            self._qualified_passers(season or self.latest_season())
        )

    def qualifier(self, season: int | None = None) -> DataFrame:
        """Return the minimum attempts required to qualify for a season's leaderboard."""
        season = season or self.latest_season()
        return passers.compute_qualifying_threshold(
            self._qualified_passers(season),
            self.seasons().filter(col("season") == season),
        )

    def regression(self) -> DataFrame:
        """Return the linear regression of late-season on early-season efficiency."""
        return self._answer(
            "regression",
            lambda: early_late.fit_early_late_regression(self._table("fct_team_game")),
        )

    def regression_points(self) -> DataFrame:
        """Return the team-seasons used in the regression, with their fitted values."""
        return self._answer(
            "points", lambda: early_late.early_late_points(self._table("fct_team_game"))
        )

    def regression_diagnostics(self) -> DataFrame:
        """Return residual diagnostics for the regression."""
        return self._answer(
            "diagnostics",
            lambda: early_late.compute_early_late_diagnostics(
                self._table("fct_team_game")
            ),
        )

    def sql(self, query: str, **parameters: Hashable) -> DataFrame:
        """Run SQL against the staging views and marts, binding ``parameters`` to named markers such as ``:season``."""

        def run_query() -> DataFrame:
            tables = {
                name: self._table(name)
                for name, snapshot in self._snapshots.items()
                if snapshot
            }
            for model in filter(self._snapshot_behind, STAGING + MARTS):
                publish_view(
                    model.plan(tables) if model in STAGING else tables[model.name],
                    model.name,
                )
            return self._warehouse.spark.sql(query, args=parameters)

        return self._answer(("sql", query, *sorted(parameters.items())), run_query)

    def inventory(self) -> DataFrame:
        """Return each model's row count, last season and unscheduled-game row count. Unavailable metrics are null."""

        def build_summary_sql(model: Model) -> str:
            select_prefix = f"SELECT '{model.name}' AS model, '{'view' if model in STAGING else 'table'}' AS kind"
            if not self._snapshot_behind(model):
                return f"{select_prefix}, bigint(NULL), int(NULL), bigint(NULL)"
            columns = self._snapshot_behind(model).schema.names
            select_metrics = f"{select_prefix}, count(*), {'max(season)' if 'season' in columns else 'int(NULL)'}"
            if "game_id" not in columns:
                return f"{select_metrics}, bigint({0 if 'season' in columns else 'NULL'}) FROM {model.name}"
            return f"""
                {select_prefix}, coalesce(sum(n), 0), max(season),
                    coalesce(sum(n) FILTER (WHERE game_id IS NOT NULL AND scheduled IS NULL), 0)
                FROM (SELECT game_id, count(*) AS n, max(season) AS season FROM {model.name} GROUP BY game_id)
                LEFT JOIN (SELECT DISTINCT game_id AS scheduled FROM stg_schedules) ON game_id = scheduled
            """

        self._look_up_versions()
        summary = self.sql(" UNION ALL ".join(map(build_summary_sql, STAGING + MARTS)))
        return summary.toDF(
            "model", "kind", "row_count", "last_season", "unscheduled_rows"
        )

    def _snapshot_behind(self, model: Model) -> Snapshot | None:
        return self._snapshots[model.needs[0] if model in STAGING else model.name]

    def _qualified_passers(self, season: int | None) -> DataFrame:
        return self._answer(
            ("passers", season),
            lambda: passers.rank_qb_efficiency(
                self._table("fct_player_game"), self._table("fct_team_game"), season
            ),
        )

    def _answer(
        self, cache_key: Hashable, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        self._look_up_versions()
        self._answers[cache_key] = (
            self._answers.pop(cache_key)
            if cache_key in self._answers
            else pin(compute())
        )
        if len(self._answers) > MAX_CACHED_RESULTS:
            del self._answers[next(iter(self._answers))]
        return self._answers[cache_key]

    def _look_up_versions(self) -> None:
        snapshots = {name: table.snapshot() for name, table in self._tables.items()}
        if snapshots != self._snapshots:
            self._snapshots, self._answers = snapshots, {}

    def _table(self, name: str) -> DataFrame:
        if self._snapshots[name] is None:
            raise MissingTableError(
                f"{name} has not been built in {self._warehouse.root}"
            )
        return self._tables[name].read(self._snapshots[name])
