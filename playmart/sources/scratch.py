"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import Folder

_SETUP_LOCK = threading.Lock()
_SPOOLED: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or _local_folder(sc.master)
            )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` for a plan that reads it multiple times.

    Besides avoiding repeated scans, this gives every consumer the same floating-point sums, which
    could differ in the last bit if each branch recomputed them.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. Use this instead of :func:`pin` for iterative state.

    A checkpoint inherits its plan's size estimate, which grows without bound over repeated joins.
    Reading from Parquet resets the estimate to the actual size.
    """
    spark = df.sparkSession
    checkpoint_dir = Folder(spark, shared_folder(spark))
    name = f"spool-{uuid.uuid4().hex}"
    checkpoint_dir.make(name)
    df.write.parquet(f"{checkpoint_dir.path}/{name}", mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(
        f"{checkpoint_dir.path}/{name}"
    )
    _SPOOLED[materialized_df] = checkpoint_dir, name
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`spool` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _SPOOLED:
            checkpoint_dir, name = _SPOOLED.pop(df)
            checkpoint_dir.remove_own(name)


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
