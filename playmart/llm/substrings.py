"""Remove repeated passages using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. All-pairs parsing would be quadratic, so two indexes narrow down the
candidates:

1. Each word window is keyed by its anchor (minimizer), the n-gram in it with the smallest hash. Identical windows
   have the same anchor and adjacent windows usually share one, so about one row per dozen words is shuffled.
   Text with unique anchors cannot be a repeat. The remaining text is split into blocks, which are deduplicated.
2. Blocks are indexed by the hashes of all their windows. For each window, a block is joined to one other block
   that contains it. A passage in a million documents thus costs one reference per document, with no pairwise join.

Each block is then greedily factorized against its references, comparing actual words rather than hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from playmart.llm import ragged, word_spans
from playmart.llm.frames import ROW_KEY_TYPE, row_key, materialize, text
from playmart.llm.tasks import map_texts
from playmart.llm.texts import CASE_PRESERVING_TABLE, TokenizedTexts, mix64
from playmart.llm.word_spans import WHITE_SPACE
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, block_windows: int = 256
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in ``docs``.

    All occurrences are removed, including the first and repeats within a document. Words are split on ASCII
    whitespace and compared exactly. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` of word positions, and the remaining ``text`` with its original whitespace.

    A null text has no words and stays null; texts shorter than ``min_words`` are unchanged. Duplicate rows count as
    repeats of each other and each produce an output row, with or without an id. Other columns are ignored, and
    empty input yields empty output. ``block_windows`` caps the size of a block, and therefore its number of
    references; it does not affect the result.

    A 64-bit window hash collision can cause a missed repeat, but never a false removal.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be at least 1")
    passages = materialize(
        _find_candidate_passages(
            docs.select(row_key(), text()), min_words, block_windows
        )
    )
    blocks = passages.groupBy("digest", "text").agg((count("*") > 1).alias("has_twin"))
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    factors = _with_references(blocks, min_words).mapInArrow(
        partial(_factor_blocks, min_words=min_words),
        "digest binary, factors array<struct<start: int, end: int>>",
    )
    doc_factors = lookup_join(
        passages.drop("text"), factors, ["digest"], "inner"
    ).select("key", "first", inline("factors"))
    span = expr("named_struct('start', first + start, 'end', first + end)")
    covered = doc_factors.groupBy("key").agg(
        word_spans.covered_positions(collect_set(span)).alias("covered")
    )
    repeated_spans = materialize(
        covered.select(
            "key", word_spans.positions_to_spans(col("covered")).alias("spans")
        )
    )
    release(passages, blocks)

    docs_with_spans = lookup_join(
        docs.select(row_key(), col("text").cast("string")), repeated_spans, ["key"]
    )
    return docs_with_spans.withColumn(
        "spans", coalesce("spans", word_spans.empty_spans())
    ).select(
        "key.doc_id",
        size(word_spans.split_words(text(), WHITE_SPACE)).cast("long").alias("n_words"),
        word_spans.total_length(col("spans")).alias("n_removed"),
        "spans",
        word_spans.remove_spans(col("text"), WHITE_SPACE, col("spans")).alias("text"),
    )


def find_long_factors(
    block: bytes, references: list[bytes], min_words: int
) -> list[tuple[int, int]]:
    """Greedily factorize ``block`` against ``references`` and itself. Words must be separated by single spaces.

    Factors shorter than ``min_words`` are treated as literals. A standard parse resumes at the end of a factor and
    would miss repeats that cross that boundary, so this one resumes at the first window that crosses it.
    """
    padded_block = b" " + block + b" "
    dictionary = b" " + b" \n ".join(references) + b" "
    space_offsets = [0, *accumulate(len(word) + 1 for word in block.split(b" "))]

    def is_unique(start: int, end: int) -> bool:
        offset = space_offsets[start]
        phrase = padded_block[offset : space_offsets[end] + 1]
        return (
            phrase not in dictionary
            and padded_block.find(phrase) == offset
            and padded_block.find(phrase, offset + 1) < 0
        )

    factors, start = [], 0
    while start + min_words < len(space_offsets):
        if is_unique(start, start + min_words):
            start += 1
        else:
            end = (
                bisect_left(
                    range(len(space_offsets)),
                    True,
                    start + min_words + 1,
                    key=partial(is_unique, start),
                )
                - 1
            )
            factors.append((start, end))
            start = end - min_words + 1
    return factors


def _find_candidate_passages(
    docs: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Return the passages whose windows have repeated anchors, each with the position of its first word."""
    runs = materialize(
        map_texts(
            docs,
            partial(_find_anchor_runs, min_words=min_words),
            f"key {ROW_KEY_TYPE}, anchor long, first int, windows int",
        )
    )
    repeated_anchors = (
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = lookup_join(runs, repeated_anchors, ["anchor"], "left_semi").groupBy(
        "key"
    )
    candidates = materialize(
        candidates.agg(
            sort_array(collect_set(struct("first", "windows"))).alias("runs")
        )
    )
    release(runs)
    passages = map_texts(
        lookup_join(docs, candidates, ["key"], "inner"),
        partial(_extract_passages, min_words=min_words, block_windows=block_windows),
        f"key {ROW_KEY_TYPE}, first int, text binary",
    )
    return passages.withColumn("digest", unhex(sha2("text", 256)))


def _with_references(blocks: DataFrame, min_words: int) -> DataFrame:
    """Add the reference texts each block is parsed against, at most one per window."""
    windows = materialize(
        map_texts(
            blocks.select("block", "has_twin", "text"),
            partial(_index_windows, min_words=min_words),
            "block long, has_twin boolean, window long",
        )
    )
    window_index = windows.groupBy("window").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    reference_ids = materialize(
        lookup_join(
            windows.filter("NOT has_twin"),
            window_index.filter("low < high"),
            ["window"],
            "inner",
        )
        .selectExpr("block", "IF(block = low, high, low) AS reference")
        .distinct()
    )
    release(windows)
    reference_texts = lookup_join(
        reference_ids,
        blocks.selectExpr("block AS reference", "text"),
        ["reference"],
        "inner",
    )
    return blocks.join(
        reference_texts.groupBy("block").agg(collect_list("text").alias("references")),
        "block",
        "left",
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_ngrams(words: TokenizedTexts, length: int) -> np.ndarray:
    return _reduce_sliding_windows(
        words.hashes(), length, lambda left, right: mix64(left) + right
    )


def _find_window_starts(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every window that fits within a single text."""
    counts = np.maximum(words.counts - min_words + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ragged.concat_ranges(
        words.offsets[:-1], counts
    )


def _find_anchor_runs(batch: pa.RecordBatch, min_words: int) -> dict:
    """Find runs of windows sharing an anchor occurrence (rightmost on ties). Identical windows never share a run."""
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    anchor_words = max(min_words // 4, 1)
    ngrams_per_window = min_words - anchor_words + 1
    ngram_hashes = _hash_ngrams(words, anchor_words)
    rows, starts = _find_window_starts(words, min_words)
    anchors = _reduce_sliding_windows(ngram_hashes, ngrams_per_window, np.minimum)[
        starts
    ]
    positions = starts - words.offsets[rows]
    is_new_anchor = ngram_hashes[starts + ngrams_per_window - 1] == anchors
    run_starts = np.flatnonzero(
        (positions == 0) | (anchors != np.roll(anchors, 1)) | is_new_anchor
    )
    return {
        "key": batch["key"].take(rows[run_starts]),
        "anchor": anchors[run_starts].view(np.int64),
        "first": positions[run_starts].astype(np.int32),
        "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }


def _extract_passages(
    batch: pa.RecordBatch, min_words: int, block_windows: int
) -> dict:
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    runs, offsets = ragged.from_list_array(batch["runs"])
    run_starts, run_lengths = (field.to_numpy() for field in runs.flatten())
    rows = np.repeat(np.repeat(np.arange(len(batch)), np.diff(offsets)), run_lengths)
    positions = ragged.concat_ranges(run_starts, run_lengths)
    passage_starts = np.flatnonzero(
        (rows != np.roll(rows, 1)) | (positions != np.roll(positions, 1) + 1)
    )
    block_starts = np.flatnonzero(
        ragged.concat_ranges(0, np.diff(passage_starts, append=len(rows)))
        % block_windows
        == 0
    )
    word_starts = words.offsets[rows[block_starts]] + positions[block_starts]
    word_ends = word_starts + np.diff(block_starts, append=len(rows)) + min_words - 1
    return {
        "key": batch["key"].take(rows[block_starts]),
        "first": positions[block_starts].astype(np.int32),
        "text": pa.array(words.phrases(word_starts, word_ends), pa.binary()),
    }


def _index_windows(batch: pa.RecordBatch, min_words: int) -> dict:
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    rows, starts = _find_window_starts(words, min_words)
    return {
        "block": batch["block"].take(rows),
        "has_twin": batch["has_twin"].take(rows),
        "window": _hash_ngrams(words, min_words)[starts].view(np.int64),
    }


def _factor_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the long factors of each block. A block with an exact duplicate is a single factor."""
    for batch in batches:
        factors = []
        for block, has_duplicate, references in zip(
            batch["text"], batch["has_twin"].to_pylist(), batch["references"]
        ):
            if has_duplicate:
                factors.append([(0, block.as_py().count(b" ") + 1)])
            else:
                factors.append(
                    find_long_factors(
                        block.as_py(), references.as_py() or [], min_words
                    )
                )
        yield pa.record_batch(
            {"digest": batch["digest"], "factors": pa.array(factors, _SPANS_TYPE)}
        )
