"""Read a directory of Parquet files with schema drift between files.

Spark infers a directory's schema from one file. In the other files, missing columns become null, extra
columns are dropped, and type mismatches fail the read. To avoid this, files are first grouped by schema.
"""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, md5
from pyspark.sql.types import StructType

from playmart.sources.files import Folder


def read_schema_groups(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return one raw DataFrame per group of files with the same schema, keyed by the group's first file.

    Subdirectories are read recursively. Partition directories such as ``season=2024`` add a partition column.
    """
    df = spark.read.parquet(path, recursiveFileLookup=True)
    files = sorted(df.inputFiles())
    groups = _group_by_schema(spark, files)
    _, _, relative_path = files[0].partition(f"/{PurePosixPath(path).name}/")
    if len(groups) == 1 and "=" not in relative_path:
        return {files[0]: df}
    return _read_groups(spark, path, groups)


def list_files(spark: SparkSession, path: str) -> set[str]:
    """Return the URIs of the data files at or under ``path`` without opening them."""
    return set(
        spark.read.schema(StructType())
        .parquet(path, recursiveFileLookup=True)
        .inputFiles()
    )


def read_schema_groups_from_files(
    spark: SparkSession, path: str, files: set[str]
) -> dict[str, DataFrame]:
    """Like :func:`read_schema_groups`, but for a subset of the files returned by :func:`list_files`."""
    return _read_groups(spark, path, _group_by_schema(spark, sorted(files)))


def _read_groups(
    spark: SparkSession, path: str, groups: list[list[str]]
) -> dict[str, DataFrame]:
    # Partition discovery starts at basePath, which Spark requires to be a directory.
    options = {} if Folder(spark, path).is_file() else {"basePath": path}
    return {
        group[0]: spark.read.options(**options).parquet(*map(_uri_to_glob, group))
        for group in groups
    }


def _group_by_schema(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """Group files by schema, reading footers on executors. Files PyArrow cannot open fall back to Spark, serially."""
    if len(files) < 2:
        return [files] if files else []

    def read_footer_schema(uri: str) -> str | None:
        try:
            filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            return pq.read_schema(path, filesystem=filesystem).to_string(
                show_schema_metadata=False
            )
        except (OSError, pa.ArrowException):
            return None

    read_schema_udf = arrow_udf(
        lambda uris: pa.array(map(read_footer_schema, uris.to_pylist()), pa.string()),
        "string",
    )
    schema_hashes_df = spark.createDataFrame(pa.table({"uri": files})).select(
        "uri", md5(read_schema_udf("uri"))
    )
    groups = defaultdict(list)
    for uri, schema_hash in schema_hashes_df.collect():
        groups[
            schema_hash or spark.read.parquet(_uri_to_glob(uri)).schema.json()
        ].append(uri)
    return list(groups.values())


def _uri_to_glob(uri: str) -> str:
    """Decode a URI and escape its glob characters. Spark lists files as encoded URIs but reads paths as plain globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
