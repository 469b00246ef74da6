"""Helpers for reading a source as a stream and writing its micro-batches to a table.

Plays can arrive weeks late and must still be included, so no stream uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playmart.session import apply_query_defaults
from playmart.sources.files import Folder
from playmart.sources.layouts import list_files, read_schema_groups_from_files
from playmart.sources.readers import conform_to_schema, require_columns, source_path
from playmart.sources.schemas import SOURCE_SCHEMAS
from playmart.sources.scratch import pin
from playmart.sources.tables import Table

# A backlog is processed in micro-batches of this size, each committed separately.
BATCH_BYTES = 256 * 2**30
BATCHES_PER_COMPACTION = 50

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame, ``rows``, and a ``check`` callback that raises if a new source file is invalid."""

    rows: DataFrame
    check: Callable[[], None]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a copy of the feed with ``func`` applied to its rows."""
        return Feed(func(self.rows), self.check)


def read_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    *,
    files_per_batch: int | None = None,
) -> Feed:
    """Read a source as a file stream, with the declared schema and no NaN values.

    Spark would read a missing column as nulls, so the stream does not start if any file lacks one, and fails before
    its next batch if such a file arrives. Each file is validated once per run. Fix the file in place and restart.
    """
    path = source_path(source_dir, name)
    schema = SOURCE_SCHEMAS[name]
    validated_files = set()

    def validate_new_files() -> None:
        if Folder(spark, source_dir).exists(f"{name}.parquet"):
            new_files = list_files(spark, path) - validated_files
            require_columns(
                read_schema_groups_from_files(spark, path, new_files), schema
            )
            validated_files.update(new_files)

    validate_new_files()
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default Spark ignores files that are more than a week older than the newest one.
    reader = (
        apply_query_defaults(spark)
        .readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
    )
    # A glob pattern lets the path match either a single file or a directory.
    return Feed(
        conform_to_schema(
            reader.parquet(source_path(source_dir, f"{{{name}}}")), schema
        ),
        validate_new_files,
    )


def create_stream_writer(
    feed: Feed, table: Table, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` on each micro-batch and periodically compacts and expires ``table``.

    The checkpoint is stored inside the table's directory, so the two cannot be separated. The last
    batch may be replayed after a restart, so ``handler`` must be idempotent. Spark cannot prune
    columns across ``foreachBatch``, so ``feed`` should contain only the columns the handler needs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.check()
        handler(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()
            table.expire(keep_versions=BATCHES_PER_COMPACTION)

    return feed.rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{table.path}/stream"
    )


def make_upsert_handler(
    table: Table,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchHandler:
    """Create a handler that reduces each micro-batch to one row per key and merges it with the existing rows.

    ``summarize`` does the first step; omit it if the batch has the table's columns, so that
    ``combine`` can do both.

    The table is the stream's only state, so there is no state store that grows with history. Each
    version records its batch ID, which is used to detect and skip a replayed batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = table.snapshot()
        if current is None or current.batch_id != batch_id:
            updates_df = pin((summarize or combine)(batch_df))
            table.upsert(
                updates_df,
                updates_df.select(*key_columns),
                combine=combine,
                batch_id=batch_id,
            )

    return upsert_batch


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
