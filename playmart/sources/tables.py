"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory first deletes it, so a failed load leaves a partial table. Here every
write goes to a new directory, and a small versioned manifest then lists the parts that make up the
table. A part is a directory or, once some of a directory's files have been replaced, a file::

    <table>/data/load_id=<id>/season=2024/part-....parquet
    <table>/versions/0000000007.json

Readers use the latest manifest. They never see incomplete or rejected writes, and a DataFrame
keeps reading the version it started with until that expires. A run deletes only files it wrote itself;
:meth:`Table.unused_paths` lists unreferenced paths from earlier runs for a retention job.
A table supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.operators.concurrency import run_concurrently
from playmart.operators.joins import with_keys, without_keys
from playmart.operators.keys import filter_to_key_range
from playmart.session import apply_query_defaults, counting_session
from playmart.sources.files import Folder
from playmart.sources.readers import SchemaError

# An upsert rewrites whole files, so this limits the write amplification of one changed key.
FILE_ROWS = 1_000_000
SMALL_PART_BYTES = 16 * 2**20

_PARQUET_OPTIONS = {
    # A task buffers one row group in memory for each season partition that it writes.
    "parquet.block.size": 16 * 2**20,
    # Every retained version is a full copy. At this level, Zstandard is as fast as Snappy and makes smaller files.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class MissingTableError(LookupError):
    """No version of the table has been published."""


@dataclass(frozen=True)
class Snapshot:
    """The schema, directories and files that make up one version of a table.

    ``version`` is 0 until it is published. ``batch_id`` is the last micro-batch that it includes.
    """

    schema: StructType
    parts: tuple[str, ...]
    version: int = 0
    batch_id: int | None = None


class Table:
    """A versioned Parquet table at ``path``, optionally partitioned by season."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        by_season: bool = False,
        file_rows: int = FILE_ROWS,
    ):
        self.spark = spark
        self._files = Folder(spark, path)
        self.path = self._files.path
        self._partitions = ["season"] if by_season else []
        self._file_rows = file_rows
        self._unpublished: set[str] = set()

    def snapshot(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none."""
        version = self._latest_version()
        return self._read_manifest(version) if version else None

    def history(self) -> Iterator[Snapshot]:
        """Yield the published snapshots that have not expired, newest first."""
        for version in range(self._latest_version(), 0, -1):
            if self._files.exists(_expiry_name(version)):
                return
            yield self._read_manifest(version)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the given snapshot, defaulting to the latest published one."""
        snapshot = snapshot or self.snapshot()
        if snapshot is None:
            raise MissingTableError(f"nothing has been published at {self.path}")
        return self._scan(snapshot.schema, snapshot.parts).select(
            *snapshot.schema.names
        )

    def count(self) -> int | None:
        """Return the published row count, or None if the table was never published."""
        snapshot = self.snapshot()
        return self.partition_counts([snapshot])[0].total() if snapshot else None

    def partition_counts(self, snapshots: Sequence[Snapshot]) -> list[Counter[tuple]]:
        """Count each snapshot's rows by partition, keyed by ``(season,)``, or ``()`` if unpartitioned.

        A single query over the Parquet footers covers all snapshots and returns one row per directory.
        """
        parts = {part for snapshot in snapshots for part in snapshot.parts}
        counts = [Counter() for _ in snapshots]
        if not parts:
            return counts
        schema = snapshots[0].schema
        # After an upsert, versions reference different files of one load, which per-directory counts cannot separate.
        if any(
            s.schema != schema or _loads_of(s.parts) & _loads_of(parts - set(s.parts))
            for s in snapshots
        ):
            return [self.partition_counts([snapshot])[0] for snapshot in snapshots]
        scan_df = self._scan(schema, sorted(parts), counting_session(self.spark))
        directory_counts = (
            scan_df.groupBy("load_id", *self._partitions).count().collect()
        )
        for snapshot, counter in zip(snapshots, counts):
            load_dirs = _loads_of(snapshot.parts)
            for load_id, *partition, row_count in directory_counts:
                if f"load_id={load_id}" in load_dirs:
                    counter[tuple(partition)] += row_count
        return counts

    def stage(self, rows: DataFrame, *, rebalance: bool = False) -> Snapshot:
        """Write ``rows`` to a new load directory and return the unpublished snapshot.

        After a shuffle, rows are spread over all tasks, and each task would write a small file
        for every season. ``rebalance`` repartitions them into full-size files, still splitting large
        seasons over many tasks, and clusters rows by game. Rows read directly from files do not
        need it, and are neither shuffled nor sorted.
        """
        apply_query_defaults(rows.sparkSession)
        load_dir = f"load_id={uuid.uuid4().hex}"
        self._files.make(f"data/{load_dir}")
        self._unpublished.add(load_dir)
        if rebalance and self._partitions:
            sort_columns = [
                name for name in ("season", "game_id") if name in rows.columns
            ]
            rows = rows.hint("rebalance", *self._partitions).sortWithinPartitions(
                *sort_columns
            )
        writer = rows.write.partitionBy(*self._partitions).option(
            "maxRecordsPerFile", self._file_rows
        )
        writer.options(**_PARQUET_OPTIONS).parquet(
            f"{self.path}/data/{load_dir}", mode="append"
        )
        return Snapshot(rows.schema, self._folders_of(load_dir))

    def discard_staged(self) -> None:
        """Delete this instance's unpublished writes, including partial ones."""
        while self._unpublished:
            self._files.remove_own(f"data/{self._unpublished.pop()}")

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged or earlier snapshot as the latest version, replacing the table's contents."""
        self._commit(
            self.snapshot(), snapshot.schema, snapshot.parts, snapshot.batch_id
        )

    def replace(self, rows: DataFrame, *, rebalance: bool = False) -> DataFrame:
        """Create or overwrite the table and return the stored rows."""
        snapshot = self.stage(rows, rebalance=rebalance)
        self.publish(snapshot)
        return self.read(snapshot)

    def create(self, schema: StructType) -> None:
        """Publish an empty table if the table does not exist."""
        if self.snapshot() is None:
            self._commit(None, schema, ())

    def append(self, rows: DataFrame, *, rebalance: bool = False) -> None:
        """Append rows, creating the table if it does not exist."""
        current = self._snapshot_for(rows)
        self._commit(
            current,
            current.schema,
            current.parts + self.stage(rows, rebalance=rebalance).parts,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically delete the existing rows that match ``keys_df`` and insert ``rows``.

        ``keys_df`` must be distinct and contain only the join keys; a key without new rows is a
        delete. If given, ``combine`` is applied to the union of the matched and new rows, and its
        result is inserted instead. Only files that contain a match are rewritten. New rows go to
        separate files, so updating the same keys again rewrites little data.
        """
        current = self._snapshot_for(rows)
        matched_files = self._files_matching(current, keys_df)
        writes = {"new": rows}
        if matched_files:
            existing_df = self.read(Snapshot(current.schema, matched_files))
            writes["kept"] = without_keys(existing_df, keys_df)
            if combine:
                writes["new"] = combine(
                    with_keys(existing_df, keys_df).unionByName(rows)
                )
        staged = run_concurrently(
            self.spark,
            lambda name: self.stage(writes[name], rebalance=name == "new"),
            writes,
        )
        new_parts = [part for snapshot in staged.values() for part in snapshot.parts]
        self._commit(
            current,
            current.schema,
            self._without(current.parts, matched_files) + new_parts,
            batch_id,
        )

    def compact(self, min_bytes: int = SMALL_PART_BYTES) -> None:
        """Compact the small parts left by frequent appends and upserts, without changing any rows."""
        current = self.snapshot()
        is_small = {
            part: self._files.size(f"data/{part}") < min_bytes
            for part in (current.parts if current else ())
        }
        small_parts = tuple(part for part in is_small if is_small[part])
        if len(_loads_of(small_parts)) > 1:
            merged = self.stage(
                self.read(Snapshot(current.schema, small_parts)), rebalance=True
            )
            self._commit(
                current,
                current.schema,
                [*(part for part in is_small if not is_small[part]), *merged.parts],
            )

    def expire(self, keep_versions: int) -> None:
        """Expire all but the latest ``keep_versions`` versions and delete unreferenced files this instance wrote.

        That includes its rejected and abandoned writes. Must not run while a write to the table is in progress.
        """
        if keep_versions < 1:
            raise ValueError("the published version must be kept")
        for snapshot in islice(self.history(), keep_versions, keep_versions + 1):
            self._files.create_text(_expiry_name(snapshot.version), "")
        for part in self._unused_parts():
            if self._files.owns(f"data/{part}"):
                self._files.remove_own(f"data/{part}")

    def unused_paths(self) -> list[str]:
        """Return the paths that no retained version references: expired, rejected and incomplete writes."""
        return [f"{self.path}/data/{part}" for part in self._unused_parts()]

    def stored_rows(self, counted: Iterable[tuple[Snapshot, int]] = ()) -> int:
        """Count the rows in all of the table's fully written files, published or not.

        ``counted`` pairs snapshots with their freshly computed row counts. Their files are not scanned again.
        """
        total, counted_parts = 0, []
        for snapshot, row_count in counted:
            # Appends and upserts let versions share files, which must not be double-counted.
            if _loads_of(snapshot.parts).isdisjoint(_loads_of(counted_parts)):
                total += row_count
                counted_parts += snapshot.parts
        load_dirs = [name for name in self._files.list("data") if name[0] not in "_."]
        if uncounted_paths := [
            f"{self.path}/data/{part}"
            for part in self._without(load_dirs, counted_parts)
        ]:
            reader = counting_session(self.spark).read.schema(StructType())
            total += reader.parquet(*uncounted_paths, recursiveFileLookup=True).count()
        return total

    def _unused_parts(self) -> list[str]:
        return self._without(
            self._files.list("data"),
            [part for snapshot in self.history() for part in snapshot.parts],
        )

    def _without(self, parts: Sequence[str], excluded: Sequence[str]) -> list[str]:
        """Return the minimal list of directories and files that covers ``parts`` minus ``excluded``."""
        excluded = set(excluded)
        ancestor_dirs = {
            str(parent) for path in excluded for parent in PurePosixPath(path).parents
        }
        stack, remaining = list(parts), []
        while stack:
            part = stack.pop()
            if part in excluded:
                continue
            if part in ancestor_dirs:
                stack += [
                    f"{part}/{name}"
                    for name in self._files.list(f"data/{part}")
                    if name[0] not in "_."
                ]
            else:
                remaining.append(part)
        return sorted(remaining)

    def _read_manifest(self, version: int) -> Snapshot:
        manifest = json.loads(self._files.read_text(_manifest_name(version)))
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            schema, tuple(manifest["folders"]), version, manifest["batch_id"]
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, or return 0 if there is none.

        Versions are contiguous from 1, so there is no need to list the thousands that a stream creates.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _snapshot_for(self, rows: DataFrame) -> Snapshot:
        """Return the base snapshot for a write, validating that ``rows`` has the same columns and types."""
        current = self.snapshot() or Snapshot(rows.schema, ())
        table_dtypes = {
            (field.name, field.dataType.simpleString()) for field in current.schema
        }
        if table_dtypes != set(rows.dtypes):
            raise SchemaError(
                f"new rows and {self.path} differ in {sorted(table_dtypes ^ set(rows.dtypes))}"
            )
        return current

    def _folders_of(self, load_dir: str) -> tuple[str, ...]:
        if not self._partitions:
            return (load_dir,)
        return tuple(
            f"{load_dir}/{d}"
            for d in self._files.list(f"data/{load_dir}")
            if d.startswith("season=")
        )

    def _scan(
        self,
        schema: StructType,
        parts: Sequence[str],
        session: SparkSession | None = None,
    ) -> DataFrame:
        reader = (session or self.spark).read.schema(
            StructType(list(schema)).add("load_id", "string")
        )
        if parts:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{part}" for part in parts))

    def _files_matching(
        self, snapshot: Snapshot, keys_df: DataFrame
    ) -> tuple[str, ...]:
        """Return the files containing any of the keys, reading only key columns and collecting one row per file."""
        if not snapshot.parts:
            return ()
        existing_df = self._scan(snapshot.schema, snapshot.parts).select(
            *keys_df.columns, "_metadata.file_path"
        )
        files_df = (
            with_keys(filter_to_key_range(existing_df, keys_df), keys_df)
            .select("file_path")
            .distinct()
        )
        return tuple(
            sorted(path[path.rindex("load_id=") :] for (path,) in files_df.collect())
        )

    def _commit(
        self,
        parent: Snapshot | None,
        schema: StructType,
        parts: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        """Write the manifest for the version after ``parent``. Fails if another writer has already committed it."""
        version = parent.version + 1 if parent else 1
        if batch_id is None and parent:
            batch_id = parent.batch_id
        manifest = {
            "batch_id": batch_id,
            "folders": parts,
            "schema": schema.jsonValue(),
        }
        # The manifest may exist even if the write below fails, so its directories are no longer safe to discard.
        self._unpublished -= _loads_of(parts)
        self._files.create_text(_manifest_name(version), json.dumps(manifest))


def _manifest_name(version: int) -> str:
    return f"versions/{version:010d}.json"


def _expiry_name(version: int) -> str:
    """Return the path of the marker file that expires ``version`` and all earlier versions."""
    return f"versions/{version:010d}.expired"


def _loads_of(parts: Iterable[str]) -> set[str]:
    return {part.split("/")[0] for part in parts}
