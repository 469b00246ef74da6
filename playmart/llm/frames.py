"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from playmart.session import apply_query_defaults
from playmart.sources.readers import source_path
from playmart.sources.scratch import spool

ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table, such as ``documents``, from a corpus directory."""
    return apply_query_defaults(spark).read.parquet(source_path(source_dir, name))


def doc_id() -> Column:
    """Return the document id, cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last.

    The key depends only on the row, so it is stable across task retries. Rows with the same id and
    text share a key.
    """
    key = struct(isnull("doc_id"), doc_id(), xxhash64(text()))
    # Match the nullable fields of a materialized key. Otherwise, joining to one would add a cast and another shuffle.
    return key.cast(ROW_KEY_TYPE).alias("key")


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, update it for the rows that changed."""
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(new_text != col("text"), length(new_text)).otherwise(
            col("n_chars")
        )
    return docs.withColumns(updates)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back. Spark cleans up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spool(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
