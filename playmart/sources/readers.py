"""Read source tables and enforce their declared schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from playmart.operators.concurrency import run_concurrently
from playmart.session import apply_query_defaults
from playmart.sources.layouts import read_schema_groups
from playmart.sources.schemas import OPTIONAL_COLUMNS, RAW_TABLES, SOURCE_SCHEMAS

FIRST_SEASON = 2014


class SchemaError(ValueError):
    """Raised when source data is incompatible with its declared schema."""


def source_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{source_dir.rstrip('/')}/{table_name}.parquet"


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names, raising :class:`SchemaError` if any differ only in case."""
    lowercase_names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(lowercase_names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"column names differ only in case: {', '.join(duplicates)}")
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, replacing NaN with null.

    NaN means "missing" in the sources, but would propagate through sums and averages. Missing columns
    and fractional values in integer columns raise an error. Extra columns are dropped.
    """
    df = normalize_names(df)
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(_cast_to_declared_sql(field, source_types[field.name]) for field in schema)
    )


def require_columns(
    schema_groups: Mapping[str, DataFrame], declared_schema: StructType
) -> None:
    """Raise :class:`SchemaError` if any schema group is missing a required column."""
    for file, df in schema_groups.items():
        present_or_optional = {*normalize_names(df).columns, *OPTIONAL_COLUMNS}
        if missing := [
            column
            for column in declared_schema.names
            if column not in present_or_optional
        ]:
            raise SchemaError(f"missing columns: {', '.join(missing)} in {file}")


def read_source(
    spark: SparkSession, source_dir: str, table_name: str, **filters: float | str
) -> DataFrame:
    """Read a source table with its declared columns and types, lowercase names and NaN replaced with null.

    To handle schema drift, each schema group is conformed separately before the union. The read fails if any
    file is missing a required column. Optional and undeclared columns are null for files that lack them.
    Undeclared columns keep their source type, or are cast to string if the type varies between files.

    ``filters`` are equality predicates on columns. They are pushed down to the file scan, unlike filters
    applied after NaN replacement.
    """
    schema_groups = read_schema_groups(
        apply_query_defaults(spark), source_path(source_dir, table_name)
    )
    schema_groups = {file: normalize_names(df) for file, df in schema_groups.items()}
    declared_schema = SOURCE_SCHEMAS[table_name]
    extra_types = {}
    require_columns(schema_groups, declared_schema)
    for df in schema_groups.values():
        source_types = {field.name: field.dataType for field in df.schema}
        for column, data_type in source_types.items():
            if column not in declared_schema.names:
                extra_types[column] = (
                    data_type
                    if extra_types.get(column, data_type) == data_type != NullType()
                    else StringType()
                )
    schema = StructType(
        [
            *declared_schema,
            *(
                StructField(column, data_type)
                for column, data_type in extra_types.items()
            ),
        ]
    )

    def filter_and_conform(df: DataFrame) -> DataFrame:
        existing_columns = set(df.columns)
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in schema
            if field.name not in existing_columns
        }
        df = df.withColumns(null_columns) if null_columns else df
        for column, value in filters.items():
            df = df.filter(col(column).cast(schema[column].dataType) == value)
        return conform_to_schema(df, schema)

    return reduce(DataFrame.union, map(filter_and_conform, schema_groups.values()))


def read_sources(
    spark: SparkSession, source_dir: str, table_names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read source tables concurrently and return them by name. Defaults to the four tables in the weekly load."""
    return run_concurrently(
        spark, lambda name: read_source(spark, source_dir, name), table_names
    )


def read_batches(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read and union batches in any file format, handling drift in column name case and types.

    Each batch is conformed before the union. Spark cannot merge a season stored as a double with
    one stored as an integer, or an all-null numeric column with one that later holds strings.
    """
    batches = (spark.read.load(path, format=file_format, **options) for path in paths)
    return reduce(
        DataFrame.unionByName, (conform_to_schema(batch, schema) for batch in batches)
    )


def filter_seasons(
    df: DataFrame, first_season: int | Column, last_season: int | Column
) -> DataFrame:
    """Filter rows to an inclusive range of seasons."""
    return df.filter(col("season").between(first_season, last_season))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a run report, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _cast_to_declared_sql(field: StructField, source_type: DataType) -> str:
    """Build a SQL expression that casts a source column to its declared type and replaces NaN with null."""

    def nan_to_null(expr: str, data_type: DataType) -> str:
        return (
            f"nanvl({expr}, NULL)"
            if isinstance(data_type, (DoubleType, FloatType))
            else expr
        )

    expr = nan_to_null(f"`{field.name}`", source_type)
    if isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        field.dataType, IntegralType
    ):
        expr = f"if({expr} % 1 <> 0, raise_error('{field.name} must be a whole number'), {expr})"
    if source_type != field.dataType:
        expr = nan_to_null(
            f"CAST({expr} AS {field.dataType.simpleString()})", field.dataType
        )
    return f"{expr} AS `{field.name}`"
