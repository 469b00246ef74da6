"""Weekly refresh: reload the raw layer, then rebuild and check all downstream models."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.concurrency import run_concurrently
from playmart.plans.build import (
    MARTS,
    STAGING,
    BuildReport,
    build_marts,
    require_staged_columns,
)
from playmart.plans.load import load_to_date
from playmart.sources.readers import create_local_dataframe
from playmart.sources.schemas import RAW_TABLES
from playmart.sources.warehouse import Warehouse

# Retain the previous version so reads that started before a refresh can finish.
KEEP_VERSIONS = 2


@dataclass(frozen=True)
class RefreshReport(BuildReport):
    """Build outcomes plus the number of rows loaded into each raw table."""

    loaded_rows: Mapping[str, int]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per raw table and model."""
        rows = [
            ("raw", name, "loaded", 0, count, self.ok)
            for name, count in self.loaded_rows.items()
        ]
        rows += [
            (
                "analytics",
                name,
                outcome.status,
                len(outcome.failed_checks),
                outcome.row_count,
                self.ok,
            )
            for name, outcome in self.outcomes.items()
        ]
        schema = "layer string, name string, status string, failed_checks int, row_count bigint, run_ok boolean"
        return create_local_dataframe(spark, rows, schema)


def refresh(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    run_date: datetime.date,
    *,
    audit_first: bool = False,
    keep_versions: int = KEEP_VERSIONS,
) -> RefreshReport:
    """Load the sources through the season in progress on ``run_date``, and build the marts from them.

    A failed load is not retried and raises before the build starts, leaving the marts unchanged.
    To recover, rerun the refresh. Failed checks do not raise; they are recorded in the report.
    Finally, all but the latest ``keep_versions`` versions of each table are expired.
    """
    require_staged_columns(sources)
    raw_tables = load_to_date(warehouse, sources, run_date)
    outcomes = build_marts(
        warehouse, raw_tables, audit_first=audit_first, raw_is_stored=True
    ).outcomes
    warehouse.expire(keep_versions)
    # Staging models preserve every row, so reuse their row counts for the raw tables.
    return RefreshReport(
        outcomes, {model.needs[0]: outcomes[model.name].row_count for model in STAGING}
    )


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Report readable ``versions`` per raw table and mart, with row counts for the latest two and across all files."""
    tables = {name: warehouse.raw(name) for name in RAW_TABLES}
    tables |= {model.name: warehouse.mart(model.name) for model in MARTS}

    def get_table_stats(name: str) -> tuple:
        history = list(tables[name].history())
        counts = [
            partitions.total()
            for partitions in tables[name].partition_counts(history[:2])
        ]
        latest_count, previous_count, *_ = [*counts, None, None]
        return (
            name,
            len(history),
            latest_count,
            previous_count,
            tables[name].stored_rows(counted=zip(history, counts)),
        )

    schema = "table_name string, versions int, row_count bigint, previous_rows bigint, stored_rows bigint"
    return create_local_dataframe(
        warehouse.spark,
        list(run_concurrently(warehouse.spark, get_table_stats, tables).values()),
        schema,
    )
