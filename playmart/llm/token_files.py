"""Read and write a corpus as bit-packed token files sorted by document id.

Tasks write directly to shared storage, using file names unique to each task attempt. A Parquet manifest then lists
the files from the attempts Spark accepted. A lost executor may leave orphaned files, but readers never see them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from playmart.llm import ragged
from playmart.llm.bit_packing import PackedFile, get_bit_width, write_packed
from playmart.llm.byte_pairs import TextEncoder
from playmart.llm.frames import doc_id, materialize, text
from playmart.llm.tasks import broadcast_with_code, split_batches
from playmart.llm.texts import to_binary_array
from playmart.llm.vocabularies import BYTE_PAIR_FILE, read_vocabulary
from playmart.sources.files import Folder

TOKENS_PER_FILE = 1 << 23

_CHUNK_BYTES = 1 << 21
_CHUNK_TOKENS = 1 << 20

_EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str = BYTE_PAIR_FILE,
    file_ids: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids to ``folder``, about ``file_ids`` per file.

    Returns the manifest: each ``file`` with its global ``start`` offset, ``n_tokens``, ``n_docs``,
    ``first_doc_id`` and ``last_doc_id``. The folder must not already contain token files and must be accessible
    to both Spark and PyArrow. A document is never split across files.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are all written. Ties on document id are
    broken by text hash, and null ids sort last. Other columns are ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(read_vocabulary(tokenizer_file))
    width = get_bit_width(max(encoder.vocabulary_size, end_id + 1))
    target = Folder(spark, folder)
    target.make("ids")

    write_partition = partial(
        _write_partition,
        encoder=broadcast_with_code(spark, encoder),
        uri=target.uri,
        end_id=end_id,
        width=width,
        file_ids=file_ids,
    )
    # The last sort key lets range partitioning split identical rows across partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    files = materialize(
        docs.select(
            doc_id(),
            text(),
            xxhash64(text()).alias("text_hash"),
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            write_partition,
            "part long, file string, start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long",
        )
    )

    # An unpartitioned window is safe here: it only processes one row per task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part", zeroifnull(F.sum("size").over(preceding_window)).alias("before")
    )
    manifest = (
        files.join(partitions, "part")
        .withColumn("start", col("before") + col("start"))
        .drop("part", "before")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that lists the token files in ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    ``ids`` is binary and can be decoded with ``numpy.frombuffer(ids, "<u4")``. If an inclusive ``doc_ids`` range is
    given, only the files and blocks containing those documents are read.
    """
    files = read_manifest(spark, folder)
    if doc_ids:
        files = files.filter(
            (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
        )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(
        _read_files, uri=Folder(spark, folder).uri, doc_ids=doc_ids
    )
    repartitioned = files.select("file", "start").repartition(n_partitions)
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_EncodedChunk]:
    """Yield the document ids, concatenated token ids and per-document token counts of each chunk."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        # Copy the ids, since a slice would keep the whole batch of texts in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        yield doc_ids, token_ids.astype(np.min_scalar_type(token_ids.max())), np.diff(
            offsets
        ) + 1


def _group_into_files(
    chunks: Iterable[_EncodedChunk], file_ids: int
) -> Iterator[list[_EncodedChunk]]:
    """Group documents into files, rolling over once a file has at least ``file_ids`` tokens."""
    file_chunks, remaining = [], file_ids
    for doc_ids, token_ids, lengths in chunks:
        while len(lengths):
            n_docs = int(np.searchsorted(np.cumsum(lengths), remaining)) + 1
            n_tokens = int(lengths[:n_docs].sum())
            file_chunks.append(
                (doc_ids[:n_docs], token_ids[:n_tokens], lengths[:n_docs])
            )
            doc_ids = doc_ids[n_docs:]
            token_ids = token_ids[n_tokens:]
            lengths = lengths[n_docs:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield file_chunks
                file_chunks, remaining = [], file_ids
    if file_chunks:
        yield file_chunks


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    uri: str,
    end_id: int,
    width: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    start = 0
    for file_index, chunks in enumerate(
        _group_into_files(_encode_batches(batches, encoder.value, end_id), file_ids)
    ):
        doc_ids, token_ids, lengths = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = ragged.lengths_to_offsets(np.concatenate(lengths))
        file_name = f"ids/{partition_id:07d}-{file_index:05d}-{attempt_id}.bin"
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            write_packed(file, doc_ids, np.concatenate(token_ids), offsets, width)
        id_range = doc_ids.drop_null() or doc_ids
        yield pa.record_batch(
            {
                "part": [partition_id],
                "file": [file_name],
                "start": [start],
                "n_tokens": offsets[-1:],
                "n_docs": [len(doc_ids)],
                "first_doc_id": id_range[:1],
                "last_doc_id": id_range[-1:],
            }
        )
        start += int(offsets[-1])


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            packed = PackedFile(file)
            selected_ids, offsets = packed.doc_ids, packed.offsets
            if doc_ids:
                non_null_ids = selected_ids.drop_null().to_numpy()
                low, high = np.searchsorted(non_null_ids, doc_ids[0]), np.searchsorted(
                    non_null_ids, doc_ids[1], side="right"
                )
                selected_ids, offsets = selected_ids[low:high], offsets[low : high + 1]
            for row_slice in ragged.slice_by_size(np.diff(offsets), _CHUNK_TOKENS):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": selected_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            packed.read(int(bounds[0]), int(bounds[-1])),
                            4 * (bounds - bounds[0]),
                        ),
                    }
                )
