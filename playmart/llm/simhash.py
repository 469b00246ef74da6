"""Near-duplicate detection with SimHash: texts that share most of their shingles differ in few fingerprint bits."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct, xxhash64
from xxhash import xxh64_intdigest

from playmart.llm import ragged
from playmart.llm.components import find_connected_components
from playmart.llm.frames import row_key, materialize, text
from playmart.llm.gray_index import find_hamming_edges
from playmart.llm.tasks import make_text_udf
from playmart.llm.texts import LOWERCASE_TABLE, TokenizedTexts
from playmart.operators.joins import lookup_join
from playmart.operators.keys import first_per_key

SHINGLE_SEED = 42


def simhash(texts: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of
    more than half the shingles, including duplicates. A text shorter than a shingle counts as one shingle. Null
    and blank texts have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(texts)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    prefix_blocks: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id
    in the document's connected component. ``prefix_blocks`` is passed to :func:`find_hamming_edges`.

    Null and blank texts have a fingerprint of zero and are grouped like any other. Duplicate rows and ids are
    preserved. Rows with null ids are also grouped; ``component_id`` is null if every id in the group is null.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df, members_df, groups_df = _build_groups(
        docs, shingle_words, max_distance, prefix_blocks
    )
    group_lookup_df = lookup_join(
        members_df.select("fingerprint", "root"), groups_df, ["root"]
    )
    return lookup_join(fingerprints_df, group_lookup_df, ["fingerprint"]).select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    prefix_blocks: int = 2,
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, with all of its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row's content.
    """
    _, _, groups_df = _build_groups(docs, shingle_words, max_distance, prefix_blocks)
    keyed_df = docs.select(row_key(), struct("*").alias("row"))
    deduplicated_df = first_per_key(
        keyed_df, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return deduplicated_df.join(
        groups_df.select(col("first").alias("key")), "key", "left_semi"
    ).select("row.*")


def _build_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, prefix_blocks: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return DataFrames with one row per document, per fingerprint and per group, respectively.

    Fingerprints are deduplicated before the near-duplicate search.
    """
    fingerprints_df = materialize(
        docs.select(row_key(), simhash(text(), shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("size")
        )
    )
    components_df = find_connected_components(
        find_hamming_edges(distinct_df, max_distance, prefix_blocks)
    )
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    return (
        fingerprints_df,
        members_df,
        members_df.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        ),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    starts = ragged.concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = words.phrases(
        starts, starts + np.repeat(shingle_lengths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64, len(starts)
    ).view(np.int64)

    offsets = ragged.lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * ragged.sum_lists((hashes >> bit) & 1, offsets) > shingle_counts
        ).astype(np.int64) << bit
    return pa.array(fingerprints)
