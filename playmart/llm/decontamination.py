"""Detect and remove benchmark passages in training documents using only Spark SQL functions.

The hashes of the benchmark's word windows (n-grams) are broadcast. Every document window is hashed and probed
map-side, and only the candidate matches are converted to phrases, shuffled and verified against the benchmark text.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from playmart.llm import word_spans
from playmart.llm.frames import row_key, materialize, text, with_text
from playmart.operators.joins import lookup_join

_SEPARATOR_CHARS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Listed individually: Java regexes use a lookup table for single characters, but test ranges sequentially.
SEPARATORS = "".join(rf"\x{ord(character):02X}" for character in _SEPARATOR_CHARS)

MAX_BROADCAST_HASHES = 4_000_000


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Measure each row's overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. A word is matched if it lies
    within any occurrence of a window. Each output row has ``doc_id``, ``n_words``, ``n_hit`` (matched words), the
    ``spans`` of matched word positions, the sorted string ids of the matched ``items``, and ``contaminated``, which
    is true if at least one word and at least ``min_percent`` percent of all words are matched.

    Null and blank texts have no words, in either table. Item ids are deduplicated; an item without an id can match
    but is not listed. Duplicate documents each get a row, with or without an id. Other columns are ignored. Empty
    input gives empty output, and an empty benchmark matches nothing.

    The benchmark's hashes are counted first. If there are more than ``broadcast_hashes``, they are split into
    shards of about that size, and the documents are scanned once per shard.
    """
    word_counts = docs.select(row_key(), _count_words(text()).alias("n_words"))
    matches = _find_verified_matches(docs, benchmark, window_words, broadcast_hashes)
    return lookup_join(word_counts, matches.drop("n_words"), ["key"]).select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("spans", word_spans.empty_spans()).alias("spans"),
        coalesce("items", array().cast("array<string>")).alias("items"),
        coalesce(_meets_contamination_threshold(min_percent), lit(False)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`. The rest are returned unchanged, with all columns."""
    contaminated_keys = (
        _find_verified_matches(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
        .filter(_meets_contamination_threshold(min_percent))
        .select("key")
    )
    return lookup_join(
        docs.select(row_key(), struct("*").alias("row")),
        contaminated_keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove the words matched by :func:`measure_contamination`, keeping all rows and columns. Null text stays null."""
    matches = _find_verified_matches(
        docs, benchmark, window_words, MAX_BROADCAST_HASHES
    ).select("key", "spans")
    # Longer than any existing column name, to avoid a collision.
    temp_column = "_" * (1 + max(map(len, docs.columns)))
    joined = lookup_join(
        docs.select(row_key(), struct("*").alias("row")), matches, ["key"]
    )
    joined = joined.select("row.*", col("spans").alias(temp_column))
    return with_text(
        joined, word_spans.remove_spans(col("text"), SEPARATORS, col(temp_column))
    ).drop(temp_column)


def _meets_contamination_threshold(min_percent: int) -> Column:
    return 100 * col("n_hit") >= min_percent * col("n_words")


def _tokenize(texts: Column) -> Column:
    """Split text into words. A single ``translate`` lowercases and normalizes separators, avoiding a regex."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATOR_CHARS)
    return array_remove(
        split(
            translate(texts, string.ascii_uppercase + _SEPARATOR_CHARS, replacements),
            " ",
        ),
        "",
    )


def _count_words(texts: Column) -> Column:
    return size(word_spans.split_words(texts, SEPARATORS)).cast("long")


def _explode_word_positions(rows: DataFrame, *carried: Column) -> DataFrame:
    """Explode to one row per word position, each with the text's full ``words`` and ``hashes`` arrays.

    Generated code passes both arrays by reference. They must be dropped before any shuffle.
    """
    tokenized = rows.select(*carried, _tokenize(text()).alias("words"))
    hashed = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    return hashed.select(
        "*", posexplode_outer("hashes").alias("start", "first_hash")
    ).drop("first_hash")


def _window_hash(length: int) -> Column:
    """Hash the ``length`` words beginning at ``start``, or fewer if the text ends first."""
    return xxhash64(*(get("hashes", col("start") + offset) for offset in range(length)))


def _extract_phrase(length: Column | int) -> Column:
    return array_join(F.slice("words", col("start") + 1, length), " ").alias("phrase")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    return (
        _explode_word_positions(benchmark, col("item_id").cast("string").alias("item"))
        .filter(col("start") + length <= size("words"))
        .select(
            "item",
            length.alias("length"),
            _window_hash(window_words).alias("hash"),
            _extract_phrase(window_words),
        )
        .distinct()
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the windows of ``docs`` whose hash is in ``hashes``."""
    windows = _explode_word_positions(docs, row_key()).select(
        "key",
        "words",
        "start",
        posexplode(array(*map(_window_hash, lengths))).alias("choice", "hash"),
    )
    return windows.join(broadcast(hashes), "hash", "left_semi").select(
        "key",
        size("words").cast("long").alias("n_words"),
        "start",
        _extract_phrase(lit(lengths)[col("choice")]),
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_hashes: int
) -> DataFrame:
    """Return one row per document key that has verified matches."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    n_hashes, lengths = windows.agg(
        count_distinct("hash"), collect_set("length")
    ).first()
    n_shards = max(math.ceil(n_hashes / broadcast_hashes), 1)
    hashes = windows.select("hash").distinct()
    candidates = (
        materialize(
            _find_candidate_windows(
                docs,
                hashes.filter(pmod("hash", lit(n_shards)) == shard),
                sorted(lengths) or [window_words],
            )
        )
        for shard in range(n_shards)
    )
    verified = reduce(DataFrame.union, candidates).join(windows, "phrase")
    spans = collect_set(struct("start", (col("start") + col("length")).alias("end")))
    matches = verified.groupBy("key", "n_words").agg(
        word_spans.covered_positions(spans).alias("covered"),
        sort_array(collect_set("item")).alias("items"),
    )
    return matches.select(
        "key",
        "n_words",
        size("covered").cast("long").alias("n_hit"),
        word_spans.positions_to_spans(col("covered")).alias("spans"),
        "items",
    )
