"""Helpers for running NumPy and Arrow code on texts in size-bounded chunks inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from playmart.llm import ragged

# Target chunk size in bytes, which bounds task memory. A single text is never split across chunks.
CHUNK_BYTES = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes(batch["text"], chunk_bytes)
        )
        # Arrow's memory pool would otherwise retain freed memory while NumPy allocates more.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, CHUNK_BYTES)
            ]
        )

    return arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each chunk of ``df`` (see :func:`split_batches`) to the columns returned by ``func``."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in split_batches(batches)
        ),
        schema,
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its class definition. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return ragged.slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )
