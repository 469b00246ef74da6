"""Test the toxicity model on held-out labels. The insults used here are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_weights,
    score_toxicity,
    train_toxicity,
)
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_rows,
    sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records_by_key, collect_records

INSULTS = ["Grobbish!", "snarfle,", "dunkwit", "(blorth)"]
TOXIC = range(0, 400, 8)
ROWS = [
    (
        n,
        " ".join(
            [random_text(n, 60), *random.Random(n).sample(INSULTS, 2 * (n in TOXIC))]
        ),
    )
    for n in range(400)
]
LABELS = [(n, int(n in TOXIC)) for n in range(200)]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, toxic int")
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores = records_by_key(queries.toxicity_scores(spark, large_sample_dir), "doc_id")
    labels = read_rows(large_sample_dir, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, scores[n]["predicted"]) for n, toxic in labels if scores[n]["held_out"]
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.85
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    baseline_scores = records_by_key(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, documents=ROWS, labels=LABELS)
        ),
        "doc_id",
    )
    flipped_labels = [
        (n, 1 - toxic if baseline_scores[n]["held_out"] else toxic)
        for n, toxic in LABELS
    ]
    new_scores = records_by_key(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, documents=ROWS, labels=flipped_labels)
        ),
        "doc_id",
    )
    assert baseline_scores == new_scores


def test_learns_from_capped_positive_sample_and_class_prior(spark):
    docs_df = make_documents_df(spark, ROWS)
    positives_df = make_labels_df(spark, [row for row in LABELS if row[1]])
    model = train_toxicity(
        docs_df,
        positives_df,
        0.125,
        TrainingSettings(max_positives=20, max_unlabelled=300),
    )
    assert {
        row.doc_id
        for row in score_toxicity(docs_df, model).filter("predicted = 1").collect()
    } == set(TOXIC)


def rare_words(count):
    return " ".join(f"q{n}" for n in range(count))


def test_duplicates_of_long_toxic_document_do_not_skew_model(spark):
    def train_with_copies(n_copies):
        ids = range(1000, 1000 + n_copies)
        docs_df = make_documents_df(
            spark, ROWS + [(n, f"{rare_words(2500)} dunkwit snarfle") for n in ids]
        )
        return train_toxicity(
            docs_df, make_labels_df(spark, LABELS + [(n, 1) for n in ids[::2]])
        )

    baseline = train_with_copies(1)
    model = train_with_copies(300)
    flagged_df = score_toxicity(make_documents_df(spark, ROWS[200:]), model).filter(
        "predicted = 1"
    )
    assert {row.doc_id for row in flagged_df.collect()} == {
        n for n in TOXIC if n >= 200
    }
    assert np.array_equal(model.features, baseline.features) and np.array_equal(
        model.weights, baseline.weights
    )


def test_every_informative_feature_has_a_weight(spark):
    rows = [(n, f"{text} {rare_words(2500 * (n in TOXIC))}") for n, text in ROWS]
    model = train_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, LABELS)
    )
    assert len(model.weights) == len(model.features) >= 2500


def test_handles_edge_case_rows_and_labels_and_preserves_clean_rows(spark):
    docs_df = make_documents_df(spark, ROWS + edge_case_rows())
    model = train_toxicity(
        docs_df,
        make_labels_df(
            spark, [*LABELS, (0, 0), (1, None), (None, 1), (8, 1), (5000, 1)]
        ),
    )
    scores = collect_records(score_toxicity(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert sorted_tuples(drop_toxic(docs_df, model)) == [
        row for row in sorted_tuples(docs_df) if row[0] not in TOXIC
    ]


@pytest.mark.parametrize("given", [[], [(1, 0)], [(905, 1)]])
def test_drops_nothing_without_informative_examples(spark, given):
    docs_df = make_documents_df(spark, edge_case_rows(100))
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, make_labels_df(spark, given))
        ).count()
        == docs_df.count()
    )


def test_overfitting_does_not_make_risk_negative():
    # Each positive example has a unique feature that no unlabelled row has. An unbounded risk would reach -0.5.
    features_type = pa.list_(
        pa.struct([("place", pa.int32()), ("value", pa.float64())])
    )
    positive = pa.array([[(n, 1.0)] for n in range(20)], features_type)
    unlabelled = pa.array([[]] * 100, features_type)
    weights, bias = fit_weights(positive, unlabelled, 20, 0.5, TrainingSettings())
    negative_class_risk = 1 / (1 + np.exp(-bias)) - 0.5 * np.mean(
        1 / (1 + np.exp(-bias - weights))
    )
    assert negative_class_risk > -0.05
