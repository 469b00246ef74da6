"""Fuzzy document fingerprints from the quartiles of byte-triplet counts.

Based on Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013). The hash table and header are specific
to this library, so digests are not compatible with other TLSH implementations.

A digest is 68 hex digits: two for the log of the length, one each for the Q1/Q3 and Q2/Q3 ratios, and two bits per
bucket for the quartile of its count.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    conv,
    greatest,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from playmart.llm.frames import doc_id, text
from playmart.llm.tasks import make_text_udf
from playmart.llm.texts import mix64, to_bytes

NUM_BUCKETS = 128
WINDOW_BYTES = 5
LENGTH_STEP = 1.3

# Distances are capped at this value, at which texts are considered unrelated.
MAX_DIGEST_DISTANCE = 300

# Each triplet combines the last byte of the sliding window with two earlier bytes.
_TRIPLETS = list(combinations(range(WINDOW_BYTES - 1), 2))
_CHUNK_BYTES = 1 << 18


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, computed by :func:`digest`.

    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(doc_id(), digest(text()).alias("fingerprint"))


def digest(texts: Column) -> Column:
    """Compute the digest of each text from all of its UTF-8 bytes.

    There is no minimum or maximum length. Null and empty texts get an all-zero digest. A count equal to a
    quartile boundary is assigned to the quartile below it.
    """
    return make_text_udf(_compute_digests, "string")(texts)


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to :data:`MAX_DIGEST_DISTANCE`, or null if either is null.

    Each bucket adds the difference between its quartile codes, doubled if they are at opposite extremes. Each
    header field adds 1 for the first unit of difference and 12 for each additional unit.
    """

    def parse_field(start: int, digits: int) -> list[Column]:
        return [
            conv(substring(col, start + 1, digits), 16, 10).cast("long")
            for col in (left, right)
        ]

    def header_distance(a: Column, b: Column) -> Column:
        return greatest(F.abs(a - b), 12 * F.abs(a - b) - 11)

    def count_buckets(bits: Column) -> Column:
        return bit_count(bits.bitwiseAND(0x55555555))

    def bucket_distance(a: Column, b: Column) -> Column:
        low_xor = a.bitwiseXOR(b)
        high_xor = shiftright(low_xor, 1)
        is_extreme = bitwise_not(a.bitwiseXOR(shiftright(a, 1)))
        diff_two = high_xor.bitwiseAND(bitwise_not(low_xor))
        diff_three = high_xor.bitwiseAND(low_xor).bitwiseAND(is_extreme)
        return (
            count_buckets(low_xor)
            + 2 * count_buckets(diff_two)
            + 5 * count_buckets(diff_three)
        )

    header = sum(
        header_distance(*parse_field(start, digits))
        for start, digits in ((0, 2), (2, 1), (3, 1))
    )
    body = sum(
        bucket_distance(*parse_field(start, 8))
        for start in range(4, 4 + NUM_BUCKETS // 2, 8)
    )
    return when(
        left.isNotNull() & right.isNotNull(),
        least(header + body, lit(MAX_DIGEST_DISTANCE)),
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1.0 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes(texts)
    counts = _compute_bucket_counts(data, offsets)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    log_lengths = np.log1p(np.diff(offsets)) // np.log(LENGTH_STEP)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1) @ [16, 1]
    return pa.array(
        [
            row.tobytes().hex()
            for row in np.column_stack([log_lengths, ratios, body]).astype(np.uint8)
        ]
    )


def _compute_bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's triplets by Pearson hash, keeping the first :data:`NUM_BUCKETS` buckets.

    Hash states up to the second byte are precomputed, and the final permutation is applied to the counts.
    """
    table = np.argsort(mix64(np.arange(1, 257, dtype=np.uint64))).astype(np.uint8)
    all_bytes = np.arange(256, dtype=np.uint8)
    prefix_states = [
        table[table[table[salt] ^ all_bytes][:, None] ^ all_bytes].ravel()
        for salt in range(len(_TRIPLETS))
    ]

    counts = np.zeros((len(offsets) - 1, 256), np.int64)
    padding = np.zeros(WINDOW_BYTES - 1, np.uint8)
    for row, (start, end) in zip(counts, pairwise(offsets.tolist())):
        padded = np.concatenate([padding, data[start:end]])
        for chunk_start in range(0, end - start, _CHUNK_BYTES):
            chunk_size = min(_CHUNK_BYTES, end - start - chunk_start)
            window = [
                padded[chunk_start + i : chunk_start + i + chunk_size]
                for i in range(WINDOW_BYTES)
            ]
            high_byte = window[-1].astype(np.uint16) << 8
            for states, (second, third) in zip(prefix_states, _TRIPLETS):
                row += np.bincount(
                    states.take(high_byte | window[second]) ^ window[third],
                    minlength=256,
                )
    return counts[:, np.argsort(table)[:NUM_BUCKETS]]
