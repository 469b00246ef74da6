"""Spark configuration for warehouse jobs. These settings affect only speed and memory use, never results."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import SparkSession

# Runtime settings, applied to any session that has not set them explicitly.
QUERY_DEFAULTS = {
    # Whole-stage codegen over all play columns generates a method so large that the JVM compiles it slowly
    # or not at all. Loads run about twice as fast when these wide stages use a short method per column.
    "spark.sql.codegen.maxFields": "45",
    # Play data compresses more than 10x, so even a split of a few megabytes justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM and the Python worker each buffer several Arrow batches off-heap, and larger batches are no faster.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Keep one writer open per season partition. Otherwise each write task would first sort and spill all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets streaming and reporting jobs run for weeks without filling the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keeps streaming aggregation state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A refresh generates several hundred classes, which would thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    return apply_query_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_query_defaults(spark: SparkSession) -> SparkSession:
    """Apply :data:`QUERY_DEFAULTS` without overriding values set explicitly on the session."""
    for key, value in QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@lru_cache(maxsize=1)
def counting_session(spark: SparkSession) -> SparkSession:
    """Return a separate session that gets row counts from Parquet footers instead of scanning the data.

    Aggregate pushdown requires DataSource V2, and enabling it on ``spark`` would affect every other read and write.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session
