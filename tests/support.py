"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.sources.schemas import SOURCE_SCHEMAS

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling omitted columns with nulls."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame using a source table's schema or a ``name type, ...`` DDL string."""
    schema = SOURCE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_sources(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def source_database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect(config={"threads": 2})
    for file in Path(source_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
        )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    if any(isinstance(field.dataType, StructType) for field in df.schema):
        return [row.asDict(recursive=True) for row in df.collect()]
    return df.toArrow().to_pylist()


def sql_records(query: str, source_dir: str) -> list[dict]:
    """Run a DuckDB query against the source tables and return its rows as dictionaries."""
    with source_database(source_dir) as connection:
        return _fetch(connection, query)


def records_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that the key is unique."""
    rows = collect_records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: Sequence[Mapping], expected: Sequence[Mapping], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ: found {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query."""
    with source_database(source_dir) as connection:
        connection.execute(f"CREATE TABLE expected AS {query}")
        expected = connection.table("expected")
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"

        # Remove exact matches in DuckDB so that only the remaining rows need an approximate comparison.
        connection.register("actual", df.toArrow())
        only_actual = _fetch(connection, "FROM actual EXCEPT ALL FROM expected")
        only_expected = _fetch(connection, "FROM expected EXCEPT ALL FROM actual")
    assert_same_rows(only_actual, only_expected)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def reading(spark: SparkSession):
    """Capture the block's input metrics, set on exit: ``rows`` read from storage and ``stages`` with input."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    input_counts = [
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]
    metrics.rows, metrics.stages = sum(input_counts), sum(map(bool, input_counts))


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _fetch(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    relation = connection.sql(query)
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def _sort_key(row: Mapping) -> tuple:
    exact_values, float_values = [], []
    for name in sorted(row):
        value = row[name]
        if isinstance(value, float):
            float_values.append(round(value, 6))
            exact_values.append("")
        else:
            exact_values.append(
                repr(
                    value.timestamp() if isinstance(value, datetime.datetime) else value
                )
            )
    return exact_values, float_values


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
