"""Build models in dependency order, gating downstream models on upstream data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playmart.marts import dimensions, player_game, staging, team_game
from playmart.operators.concurrency import run_concurrently
from playmart.quality.checks import Tables, audit, run_checks
from playmart.quality.suite import FOREIGN_KEYS, get_single_table_checks
from playmart.sources.warehouse import Warehouse, publish_view


@dataclass(frozen=True)
class Model:
    """A table defined by a transformation of the upstream tables in ``needs``, and named after that function."""

    define: Callable[..., DataFrame]
    needs: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.define.__name__

    def plan(self, tables: Tables) -> DataFrame:
        """Return the model's lazily evaluated DataFrame."""
        return self.define(*(tables[dep] for dep in self.needs))


STAGING = (
    Model(staging.stg_pbp, ("pbp",)),
    Model(staging.stg_player_stats, ("player_stats",)),
    Model(staging.stg_rosters, ("rosters",)),
    Model(staging.stg_schedules, ("schedules",)),
)
_BUILT_ON_STAGING = (
    Model(player_game.fct_player_game, ("stg_pbp",)),
    Model(team_game.fct_team_game, ("stg_pbp",)),
    Model(dimensions.dim_player, ("stg_rosters",)),
)
_BUILT_ON_FACTS = (Model(dimensions.dim_team, ("fct_player_game", "fct_team_game")),)
MARTS = _BUILT_ON_STAGING + _BUILT_ON_FACTS


class BuildError(RuntimeError):
    """A model failed a check or had to be skipped."""


@dataclass(frozen=True)
class Outcome:
    """The result of building one model. ``row_count`` is the output row count, or None if the model was skipped."""

    row_count: int | None = None
    failed_checks: tuple[str, ...] = ()
    published: bool = False

    @property
    def status(self) -> str:
        """``skipped``, ``failed`` or ``built``."""
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_checks else "built"


@dataclass(frozen=True)
class BuildReport:
    """The results of all models, in build order."""

    outcomes: Mapping[str, Outcome]

    @property
    def ok(self) -> bool:
        """Whether every model was built and passed its checks."""
        return all(result.status == "built" for result in self.outcomes.values())

    def raise_for_failure(self) -> None:
        """Raise :class:`BuildError` if any model failed or was skipped."""
        errors = [
            " ".join((name, result.status, *result.failed_checks))
            for name, result in self.outcomes.items()
            if result.status != "built"
        ]
        if errors:
            raise BuildError("; ".join(errors))


def require_staged_columns(sources: Tables) -> None:
    """Raise if a source schema is missing a column required by staging. No rows are read."""
    for model in STAGING:
        model.plan(sources)


def build_marts(
    warehouse: Warehouse,
    raw_tables: Tables,
    *,
    audit_first: bool = False,
    raw_is_stored: bool = False,
) -> BuildReport:
    """Publish the staging views and rebuild the marts downstream of ``raw_tables``.

    If a model fails a single-table check, its downstream models are skipped and keep their previous
    data, while independent models are still built. By default the failing mart itself is published
    so that its invalid rows can be inspected. With ``audit_first`` (write-audit-publish) it is not,
    and readers continue to see its previous version.

    Foreign keys are checked last, between tables that were both published in this build. Violations fail
    the build but do not block publishing, because the team dimension is derived from the facts that reference it.

    Set ``raw_is_stored`` when ``raw_tables`` are the warehouse's own published tables. A staging view
    without checks then reuses its source table's row count instead of being scanned.
    """
    results, published = build_models(
        warehouse, raw_tables, audit_first=audit_first, raw_is_stored=raw_is_stored
    )
    fk_checks = [
        check
        for check in FOREIGN_KEYS
        if all(name in published for name in check.tables)
    ]
    for name, check_name, _, passed in sorted(
        run_checks(published, fk_checks).collect() if fk_checks else []
    ):
        if not passed:
            results[name] = replace(
                results[name], failed_checks=(*results[name].failed_checks, check_name)
            )
    return BuildReport(results)


def build_models(
    warehouse: Warehouse,
    raw_tables: Tables,
    *,
    audit_first: bool,
    raw_is_stored: bool = False,
) -> tuple[dict[str, Outcome], Tables]:
    """Build and validate models layer by layer, without foreign key checks. Return the results and published tables."""
    valid_tables, published, results = dict(raw_tables), {}, {}
    for layer in (STAGING, _BUILT_ON_STAGING, _BUILT_ON_FACTS):
        models = [
            model
            for model in layer
            if all(dep in raw_tables or dep in results for dep in model.needs)
        ]
        results |= {model.name: Outcome() for model in models}
        runnable_models = [
            model for model in models if all(dep in valid_tables for dep in model.needs)
        ]
        layer_outputs = run_concurrently(
            warehouse.spark,
            lambda model: _build(
                warehouse, model, valid_tables, audit_first, raw_is_stored
            ),
            runnable_models,
        )
        for model, (df, result) in layer_outputs.items():
            results[model.name] = result
            if result.published:
                published[model.name] = df
            if not result.failed_checks:
                valid_tables[model.name] = df
    return results, published


def _build(
    warehouse: Warehouse,
    model: Model,
    inputs: Tables,
    audit_first: bool,
    raw_is_stored: bool,
) -> tuple[DataFrame, Outcome]:
    """Build one model and run its single-table checks. Marts are audited after writing and before publishing."""
    df = model.plan(inputs)
    checks = get_single_table_checks(model.name)
    if model in STAGING:
        view = publish_view(df, model.name)
        if raw_is_stored and not checks:
            return view, Outcome(warehouse.raw(model.needs[0]).count(), published=True)
        return view, Outcome(*audit(model.name, df, checks), published=True)

    table = warehouse.mart(model.name)
    staged_snapshot = table.stage(df, rebalance=True)
    staged_df = table.read(staged_snapshot)
    row_count, failed_checks = audit(model.name, staged_df, checks)
    skip_publish = audit_first and bool(failed_checks)
    if not skip_publish:
        table.publish(staged_snapshot)
    return staged_df, Outcome(row_count, failed_checks, published=not skip_publish)
