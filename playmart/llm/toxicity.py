"""Toxicity scoring with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of toxic and clean. Given the class prior (the toxic fraction), the loss on clean text can
be estimated as the loss on the mixture minus the toxic contribution. An overfitting model drives this estimate below
zero, so training switches to gradient ascent on it when that happens (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Spark selects word and stem features by document frequency over all distinct texts, NumPy fits their weights on a
bounded sample, and Spark scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from playmart.llm import ragged
from playmart.llm.counting import UnitSplitter, count_units
from playmart.llm.frames import doc_id, materialize, text
from playmart.llm.tasks import make_text_udf
from playmart.llm.texts import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    TokenizedTexts,
    read_uint64_windows,
    mix64,
)
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release

THRESHOLD = 0.5
STEM_BYTES = 6

# Fallback class prior, used when the labels contain no clean documents to estimate it from.
DEFAULT_PRIOR = 0.1

_FEATURE_BITS = 36


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and training hyperparameters."""

    max_positives: int = 20_000
    max_unlabelled: int = 100_000
    min_evidence: float = 6.0
    """Minimum log-likelihood ratio for a feature's association with the positive documents."""
    min_precision: float = 0.3
    """Minimum estimated fraction of toxic documents among those containing a feature."""
    steps: int = 300
    learning_rate: float = 0.1
    weight_decay: float = 1e-6
    dropout: float = 0.5
    """Fraction of feature values zeroed at each step, so that each feature is predictive on its own."""


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over hashed word and stem counts, normalized by the square root of the text length."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Column) -> Column:
        """Score each full text from 0 to 1. Null and empty texts get the model's minimum score."""
        return make_text_udf(self._scores, "double")(texts)

    def _scores(self, texts: pa.Array) -> pa.Array:
        entries, offsets = ragged.from_list_array(_vectorize(texts, self.features))
        indices, values = (field.to_numpy() for field in entries.flatten())
        return pa.array(
            _sigmoid(
                self.bias + ragged.sum_lists(self.weights[indices] * values, offsets)
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the positives (label 1) in ``labels`` (``doc_id``, ``toxic``), with all ``docs`` as unlabelled.

    Labels of 0 are only used to estimate ``prior`` when it is not given. Labels with a null or no matching document
    are ignored. Texts are deduplicated, including for the prior, and a text is positive if any of its duplicates is
    labelled toxic. Sampling is based on text hashes, so training is reproducible. If there are no positives, the
    model scores everything 0.
    """
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    any_toxic = F.max("toxic").alias("toxic")
    hashed_docs = docs.select(doc_id(), text(), xxhash64(text()).alias("hash"))
    with_labels = lookup_join(
        hashed_docs.drop("text"),
        valid_labels.groupBy("doc_id").agg(any_toxic),
        ["doc_id"],
    )
    hashes = materialize(
        with_labels.groupBy("hash").agg(count("*").alias("copies"), any_toxic)
    )
    n_docs, n_labelled, n_toxic = hashes.agg(
        count("*"), count("toxic"), count_if("toxic")
    ).first()
    if prior is None:
        prior = n_toxic / n_labelled if 0 < n_toxic < n_labelled else DEFAULT_PRIOR
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")

    sample_key = col("hash")
    positive_hashes = materialize(
        _sample(
            hashes.filter("toxic").drop("copies"),
            sample_key,
            n_toxic,
            settings.max_positives,
        )
    )
    n_positives = positive_hashes.count()
    if not n_positives:
        release(hashes, positive_hashes)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    # Deduplicate only the repeated texts, so that the rest can be counted without shuffling them.
    hashed_docs = hashed_docs.drop("doc_id").join(
        broadcast(positive_hashes), "hash", "left"
    )
    duplicate_hashes = materialize(hashes.filter("copies > 1").select("hash"))
    deduplicated = materialize(
        lookup_join(hashed_docs, duplicate_hashes, ["hash"], "semi").distinct()
    )
    hashed_docs = lookup_join(
        hashed_docs, duplicate_hashes, ["hash"], "anti"
    ).unionByName(deduplicated)

    features = _select_features(hashed_docs, n_positives / n_docs, prior, settings)
    vectorize = make_text_udf(
        partial(_vectorize, features=features),
        "array<struct<place: int, value: double>>",
    )
    samples = (
        _sample(
            hashed_docs.filter("toxic"),
            sample_key,
            n_positives,
            settings.max_positives,
            vectorize("text").alias("vector"),
        ),
        _sample(
            hashed_docs,
            sample_key,
            n_docs,
            settings.max_unlabelled,
            vectorize("text").alias("vector"),
        ),
    )
    positive, unlabelled = (
        sample.toArrow()["vector"].combine_chunks() for sample in samples
    )
    release(hashes, positive_hashes, duplicate_hashes, deduplicated)
    return ToxicityModel(
        features, *fit_weights(positive, unlabelled, len(features), prior, settings)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least :data:`THRESHOLD`).

    Only the text is scored. Duplicate rows are preserved, with or without an id. Empty input yields empty output.
    """
    scored = docs.select(doc_id(), model.score(text()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below :data:`THRESHOLD`, with all columns unchanged."""
    return docs.filter(model.score(text()) < THRESHOLD)


def fit_weights(
    positive: pa.ListArray,
    unlabelled: pa.ListArray,
    n_features: int,
    prior: float,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk with sigmoid loss using Adam. Rows are sparse (index, value) vectors.

    Weights are constrained to be non-negative because every feature was selected as an indicator of toxicity.
    """
    entries, offsets = ragged.from_list_array(pa.concat_arrays([positive, unlabelled]))
    indices, all_values = (field.to_numpy() for field in entries.flatten())
    is_positive = np.arange(len(offsets) - 1) < len(positive)
    toxic_weights = prior * is_positive / len(positive)
    clean_weights = ~is_positive / max(len(unlabelled), 1) - toxic_weights

    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    momentum = variance = 0.0
    rng = np.random.default_rng(0)

    def predict(values: np.ndarray) -> np.ndarray:
        return _sigmoid(
            parameters[-1] + ragged.sum_lists(parameters[indices] * values, offsets)
        )

    for step in range(1, settings.steps + 1):
        values = (
            all_values
            * (rng.random(len(indices)) >= settings.dropout)
            / (1 - settings.dropout)
        )
        scores = predict(values)
        clean_risk = clean_weights @ predict(all_values)
        logit_grads = (
            (clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights)
            * scores
            * (1 - scores)
        )
        weight_grads = np.bincount(
            indices, np.repeat(logit_grads, np.diff(offsets)) * values, n_features
        )
        gradient = np.append(
            weight_grads + settings.weight_decay * parameters[:-1], logit_grads.sum()
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        gradient_rms = np.sqrt(variance / (1 - 0.999**step)) + 1e-9
        parameters -= settings.learning_rate * momentum / (1 - 0.9**step) / gradient_rms
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample(
    df: DataFrame, key: Column, n_rows: int, limit: int, column: Column | str = "*"
) -> DataFrame:
    """Sample at most ``limit`` of ``n_rows`` rows by key hash. Most others are dropped before computing ``column``."""
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    sampled = df.filter(uniform_hash * n_rows < limit).select(
        column, uniform_hash.alias("draw")
    )
    return sampled.orderBy("draw").limit(limit).drop("draw")


def _select_features(
    docs: DataFrame, positive_rate: float, prior: float, settings: TrainingSettings
) -> np.ndarray:
    """Select the features that are significantly overrepresented in positive texts relative to the corpus."""
    counts = count_units(
        docs,
        UnitSplitter(_extract_distinct_features, "long"),
        {"documents": lit(True), "hits": col("toxic")},
    )
    doc_freq = col("documents")
    positive_freq = col("hits")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, doc_freq * expected_rate))
        ).otherwise(0.0)

    log_likelihood_ratio = llr_term(positive_freq, positive_rate) + llr_term(
        doc_freq - positive_freq, 1 - positive_rate
    )
    precision = prior * positive_freq / (doc_freq * positive_rate)
    selected = counts.filter(
        (precision > max(prior, settings.min_precision))
        & (log_likelihood_ratio >= settings.min_evidence)
    )
    return np.sort(selected.select("unit").toArrow()["unit"].to_numpy())


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and of every long word's stem."""
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    long_words = np.flatnonzero(np.diff(words.bounds) > STEM_BYTES)
    stem_hashes = mix64(
        read_uint64_windows(words.data)[words.bounds[long_words]]
        & (256**STEM_BYTES - 1)
    )
    hashes = np.concatenate([words.hashes(), stem_hashes]) >> (64 - _FEATURE_BITS)
    return np.concatenate([rows, rows[long_words]]), hashes.view(np.int64)


def _extract_distinct_features(texts: pa.Array) -> pa.ListArray:
    rows, hashes = _extract_features(
        TokenizedTexts.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
    )
    pairs = np.sort(rows << _FEATURE_BITS | hashes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return ragged.to_list_array(pairs & (2**_FEATURE_BITS - 1), offsets)


def _vectorize(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    """Convert each text to a sparse vector over ``features``, scaled so that one occurrence in 100 words is 1."""
    words = TokenizedTexts.of(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
    rows, hashes = _extract_features(words)
    indices = (
        pc.index_in(pa.array(hashes), value_set=pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(indices >= 0)
    pairs, counts = np.unique(
        rows[matched] * len(features) + indices[matched], return_counts=True
    )
    rows, indices = np.divmod(pairs, len(features))
    values = counts * np.sqrt(100 / words.counts[rows])
    entries = pa.StructArray.from_arrays(
        [indices.astype(np.int32), values], ["place", "value"]
    )
    return ragged.to_list_array(
        entries, np.searchsorted(rows, np.arange(len(texts) + 1))
    )
