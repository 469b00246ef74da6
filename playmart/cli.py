"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, 1 if a check failed or a model was skipped, and 2 if a required
table or column is missing.
"""

from __future__ import annotations

import argparse
import datetime
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import corrections, load
from playmart.plans.build import MARTS, STAGING, BuildReport, build_marts
from playmart.plans.refresh import KEEP_VERSIONS, refresh
from playmart.plans.serving import Reports
from playmart.quality.checks import run_checks
from playmart.quality.suite import CHECKS, find_check
from playmart.session import start_session
from playmart.sources.readers import SchemaError, read_source, read_sources
from playmart.sources.scratch import pin
from playmart.sources.tables import MissingTableError
from playmart.sources.warehouse import Warehouse
from playmart.streaming import queries as streams

SEASON_REPORTS = {
    "teams": Reports.team_rankings,
    "passers": Reports.passer_leaderboard,
    "qualifier": Reports.qualifier,
}
ALL_SEASON_REPORTS = {
    "seasons": Reports.seasons,
    "regression": Reports.regression,
    "points": Reports.regression_points,
    "diagnostics": Reports.regression_diagnostics,
}
STREAMS = {
    "plays": streams.stream_load_plays,
    "team-games": streams.stream_team_game,
    "passers": streams.stream_passer_totals,
    "revisions": streams.stream_revision_upsert,
    "health": streams.stream_feed_health,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    try:
        return 0 if args.run(Warehouse(spark, args.warehouse), args) else 1
    except (MissingTableError, SchemaError) as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 2


def _run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Reload the raw tables, then build and check the marts."""
    sources = read_sources(warehouse.spark, args.sources)
    report = refresh(
        warehouse,
        sources,
        args.run_date,
        audit_first=args.audit_first,
        keep_versions=args.keep_versions,
    )
    for name, row_count in report.loaded_rows.items():
        print(f"{name}: loaded, {row_count} rows")
    return _print_build_report(report)


def _run_build(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Build and check the marts from the stored raw tables."""
    return _print_build_report(
        build_marts(warehouse, warehouse.read_raw(), audit_first=args.audit_first)
    )


def _run_check(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run all data quality checks on the published tables, or show the rows that violate one check."""
    raw_tables = warehouse.read_raw()
    tables = {model.name: model.plan(raw_tables) for model in STAGING}
    marts = {model.name: warehouse.mart(model.name) for model in MARTS}
    tables |= {name: mart.read() for name, mart in marts.items() if mart.snapshot()}
    if args.violations:
        violations = find_check(*args.violations).violations(tables)
        _write_or_show(violations, args)
        return violations.isEmpty()
    runnable_checks = [
        check for check in CHECKS if all(name in tables for name in check.tables)
    ]
    results = pin(run_checks(tables, runnable_checks))
    _write_or_show(results.orderBy("passed", "model", "check_name"), args)
    if len(runnable_checks) < len(CHECKS):
        print(
            f"{len(CHECKS) - len(runnable_checks)} checks did not run, because their tables have not been built"
        )
    return (
        len(runnable_checks) == len(CHECKS) and results.filter("NOT passed").isEmpty()
    )


def _run_correct(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Apply late-arriving corrections to the stored plays and update the marts for games that pass their checks."""
    game_statuses = corrections.apply_corrections(
        warehouse, read_source(warehouse.spark, args.sources, "pbp_revisions")
    )
    held_games = game_statuses.filter("status = 'held'")
    print(
        f"{game_statuses.count() - held_games.count()} games corrected, {held_games.count()} held"
    )
    _write_or_show(held_games, args)
    return held_games.isEmpty()


def _run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Parse landing records, load valid ones into the raw plays table and quarantine the rest."""
    records = load.land_plays(
        warehouse, read_source(warehouse.spark, args.sources, "pbp_landing")
    )
    rejected_count = records.filter("reject_reason IS NOT NULL").count()
    print(
        f"{records.count() - rejected_count} lines accepted, {rejected_count} quarantined"
    )
    return True


def _run_list_unused(warehouse: Warehouse, _args: argparse.Namespace) -> bool:
    """List paths that no retained version references. They are safe to delete when no write is in progress."""
    for table in warehouse.tables():
        for path in table.unused_paths():
            print(path)
    return True


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Update a streaming table from newly arrived source files."""
    table = STREAMS[args.table](warehouse.spark, args.sources, root=warehouse.root)
    print(f"{args.table}: {table.count()} rows")
    return True


def _run_report(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a report on the stored marts."""
    report_cache = Reports(warehouse)
    if args.name in SEASON_REPORTS:
        _write_or_show(SEASON_REPORTS[args.name](report_cache, args.season), args)
    else:
        _write_or_show(ALL_SEASON_REPORTS[args.name](report_cache), args)
    return True


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a query over the staging views and the stored marts."""
    _write_or_show(Reports(warehouse).sql(args.query), args)
    return True


def _print_build_report(report: BuildReport) -> bool:
    for name, outcome in report.outcomes.items():
        row_count_parts = (
            [] if outcome.row_count is None else [f"{outcome.row_count} rows"]
        )
        print(
            f"{name}: "
            + ", ".join([outcome.status, *row_count_parts, *outcome.failed_checks])
        )
    return report.ok


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    source_options, audit_options, output_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source_options.add_argument(
        "--sources", required=True, help="folder that holds the source tables"
    )
    audit_options.add_argument(
        "--audit-first",
        action="store_true",
        help="do not publish a mart that fails its own checks",
    )
    output_options.add_argument(
        "--rows", type=int, default=50, help="number of rows to print"
    )
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, source_options, audit_options)
    refresh_parser.add_argument(
        "--keep-versions",
        type=int,
        default=KEEP_VERSIONS,
        help="versions that stay readable",
    )
    refresh_parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="decides the current season",
    )
    add_command("build", _run_build, audit_options)
    add_command("check", _run_check, output_options).add_argument(
        "--violations", nargs=2, metavar=("MODEL", "CHECK")
    )
    add_command("correct", _run_correct, source_options, output_options)
    add_command("ingest", _run_ingest, source_options)
    add_command("unused", _run_list_unused)
    add_command("stream", _run_stream, source_options).add_argument(
        "table", choices=STREAMS
    )
    report_parser = add_command("report", _run_report, output_options)
    report_parser.add_argument("name", choices=[*SEASON_REPORTS, *ALL_SEASON_REPORTS])
    report_parser.add_argument(
        "--season", type=int, help="the latest season if left out"
    )
    add_command("sql", _run_sql, output_options).add_argument("query")
    return parser
