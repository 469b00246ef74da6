"""Write-audit-publish: rebuild the marts and publish only those that pass their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.concurrency import run_concurrently
from playmart.plans.build import MARTS, build_models
from playmart.quality.checks import Tables
from playmart.sources.readers import create_local_dataframe
from playmart.sources.warehouse import Warehouse

_REPORT_SCHEMA = "model string, status string, failed_checks int, candidate_rows bigint, previous_rows bigint, visible_rows bigint"


def audit_and_publish(warehouse: Warehouse, raw_tables: Tables) -> DataFrame:
    """Build a candidate for each mart, publish those that pass, and report visible row counts before and after.

    A mart's status is ``published``, ``rejected``, or ``skipped`` if an upstream dependency did not pass.
    A rejected candidate stays on disk in one of the table's unused directories and is not visible to readers.
    """
    spark = warehouse.spark
    mart_names = [model.name for model in MARTS]
    previous_rows = run_concurrently(
        spark, lambda name: warehouse.mart(name).count(), mart_names
    )
    outcomes, _ = build_models(warehouse, raw_tables, audit_first=True)
    visible_rows = run_concurrently(
        spark, lambda name: warehouse.mart(name).count(), mart_names
    )

    report = []
    for name in (name for name in mart_names if name in outcomes):
        outcome = outcomes[name]
        if outcome.status == "skipped":
            status, failed_checks = "skipped", None
        else:
            status = "published" if outcome.published else "rejected"
            failed_checks = len(outcome.failed_checks)
        report.append(
            (
                name,
                status,
                failed_checks,
                outcome.row_count,
                previous_rows[name],
                visible_rows[name],
            )
        )
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)
