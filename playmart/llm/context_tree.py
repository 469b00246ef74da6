"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of the byte, has a
context tree: the empty context, the previous byte, the previous two and so on. Every node computes a
Krichevsky-Trofimov (KT) estimate from its counts, and the estimates at all depths are weighted by how well each
fits the training texts.

The trees are stored as Spark tables, one per depth. A node has at most 256 children, so there are no hot keys and
the model can scale with the corpus.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    log10,
    shiftright,
    struct,
    zeroifnull,
)

from playmart.llm import ragged
from playmart.llm.counting import (
    MAX_BROADCAST_UNITS,
    UnitSplitter,
    UnitValues,
    sum_unit_values,
    count_units,
)
from playmart.llm.frames import doc_id, materialize
from playmart.llm.texts import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    read_uint64_windows,
    to_binary_array,
    to_bytes,
)

# Maximum depth at which a byte and its context fit in a positive long.
MAX_DEPTH = 6

# End-of-text marker, also used to pad the context before the first byte. Never occurs in a word.
_END_OF_TEXT = b"\n"


def score_texts(
    docs: DataFrame,
    is_train: Column,
    depth: int = 5,
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Train on the rows matching ``is_train``, and score every row using contexts of up to ``depth`` bytes.

    Each text is normalized to its words, with A-Z lowercased and one space after each, followed by an end-of-text
    marker. In addition to ``doc_id`` and ``held_out`` (the row was excluded from training), the result has:

    - ``score``, the model's log10 probability of the text, and ``n_bytes`` and ``bits_per_byte``, its code
      length. Low-quality and foreign-language text needs more bits.
    - ``base_score``, a baseline from a unigram model with add-half smoothing, along with ``n_tokens`` (words
      plus the end marker), ``n_known`` (tokens seen in training) and ``train_tokens``.

    A null or blank text consists of only the end marker. A null ``is_train`` holds the row out; with no training
    data, each byte costs eight bits. Duplicate rows are all counted and scored, with or without an id. Other
    columns are ignored, and empty input gives empty output. ``broadcast_units`` only affects performance.
    """
    unigram_model, train_tokens = _fit_unigram_model(docs, is_train)
    passthrough = struct(doc_id(), (~coalesce(is_train, lit(False))).alias("held_out"))
    scored = sum_unit_values(
        docs,
        passthrough,
        {"base": unigram_model, "tree": fit_byte_model(docs, is_train, depth)},
        broadcast_units,
    )
    return scored.select(
        "carried.*",
        col("base.units").alias("n_tokens"),
        col("base.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("base.total").alias("base_score"),
        col("tree.total").alias("score"),
        col("tree.units").alias("n_bytes"),
        (-col("tree.total") / math.log10(2) / col("tree.units")).alias("bits_per_byte"),
    )


def fit_byte_model(docs: DataFrame, is_train: Column, depth: int) -> UnitValues:
    """Compute the log10 probability of every byte in ``docs`` given its context.

    A unit packs a byte above its ``depth`` context bytes, with the oldest least significant. A node uses the same
    layout with the decision in place of the byte, so dropping its least significant byte gives its parent.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    splitter = UnitSplitter(partial(_pack_byte_contexts, depth=depth), "long")
    counts = materialize(count_units(docs, splitter, {"count": is_train}))
    byte_with_sentinel = f"(256 + shiftright(unit, {8 * depth}))"
    decisions = counts.withColumn("place", explode(lit(list(range(8))))).selectExpr(
        "unit",
        "count",
        f"shiftleft(shiftright({byte_with_sentinel}, place + 1), {8 * depth}) + unit % {256**depth} AS node",
        f"shiftright({byte_with_sentinel}, place) & 1 AS bit",
    )
    leaves = decisions.groupBy("node").agg(
        expr("sum(count * (1 - bit)) AS n0"), expr("sum(count * bit) AS n1")
    )
    probabilities = _compute_leaf_probabilities(_compute_weighted_levels(leaves, depth))
    log_probs = (
        decisions.join(probabilities, "node")
        .groupBy("unit", "count")
        .agg(expr("sum(log10(IF(bit = 1, p1, p0))) AS value"))
    )
    return UnitValues(splitter, materialize(log_probs))


def _compute_weighted_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Build the tree levels bottom-up, from the leaves to the roots.

    ``weighted`` is the log of a node's weighted probability of its training bits: the mean of its own KT estimate
    and the product over its children. ``share`` is the fraction contributed by the node's own estimate.
    """
    log_kt = _log_kt_estimate(col("n0"), col("n1"))
    levels = [materialize(leaves).withColumns({"weighted": log_kt, "share": lit(1.0)})]
    for _ in range(depth):
        parents = levels[-1].groupBy(shiftright("node", 8).alias("node"))
        level = parents.agg(
            F.sum("n0").alias("n0"),
            F.sum("n1").alias("n1"),
            F.sum("weighted").alias("split"),
        )
        level = level.withColumn("own", log_kt).selectExpr(
            "node",
            "n0",
            "n1",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted",
            "1 / (1 + exp(split - own)) AS share",
        )
        levels.append(materialize(level))
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p0`` and ``p1`` top-down, giving every node its ``share`` of the remaining weight."""
    mixture = None
    for level in reversed(levels):
        if mixture is None:
            level = level.withColumns(
                {"p0": lit(0.0), "p1": lit(0.0), "left": lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("node", "parent")
            level = level.join(parents, shiftright("node", 8) == col("parent"))
        mixture = level.selectExpr(
            "node",
            "p0 + left * share * (n0 + 0.5D) / (n0 + n1 + 1) AS p0",
            "p1 + left * share * (n1 + 0.5D) / (n0 + n1 + 1) AS p1",
            "left * (1 - share) AS left",
        )
    return mixture


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to ten digits."""
    shifted = x + 8
    series = (
        1 / 12 - (1 / 360 - 1 / (1260 * shifted * shifted)) / (shifted * shifted)
    ) / shifted
    rising_factorial = math.prod((x + step for step in range(1, 8)), start=x)
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _pack_byte_contexts(texts: pa.Array, depth: int) -> pa.ListArray:
    words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
    byte_offsets = words.bounds[words.offsets]
    padded = b"".join(
        _END_OF_TEXT * depth + words.data[start:end] + _END_OF_TEXT
        for start, end in pairwise(byte_offsets.tolist())
    )
    lengths = np.diff(byte_offsets) + 1
    within_text = np.ones(len(padded), bool)
    within_text[
        ragged.concat_ranges(
            np.cumsum(lengths + depth) - depth, np.full(len(lengths), depth)
        )
    ] = False
    units = read_uint64_windows(padded)[within_text]
    units &= 256 ** (depth + 1) - 1
    return ragged.to_list_array(
        units.view(np.int64), ragged.lengths_to_offsets(lengths)
    )


def _fit_unigram_model(docs: DataFrame, is_train: Column) -> tuple[UnitValues, int]:
    """Return the smoothed log10 probability of every token, and the number of training tokens."""
    splitter = UnitSplitter(_tokenize, "binary")
    counts = materialize(count_units(docs, splitter, {"count": is_train}))
    train_tokens, vocabulary_size = counts.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    log_prob = log10(
        (col("count") + 0.5) / (train_tokens + 0.5 * (vocabulary_size + 1))
    )
    return UnitValues(splitter, counts.withColumn("value", log_prob)), train_tokens


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty token as the end-of-text marker."""
    words, offsets = ragged.from_list_array(
        TokenizedTexts.of(texts, LOWERCASE_TABLE).lists()
    )
    data, byte_offsets = to_bytes(words)
    tokens = to_binary_array(
        data, np.insert(byte_offsets, offsets[1:], byte_offsets[offsets[1:]])
    )
    return ragged.to_list_array(tokens, offsets + np.arange(len(offsets)))
