"""Test sampled segmentations against exhaustive enumeration and round-trip them through the SentencePiece library."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from playmart.llm import queries
from playmart.llm.piece_lattice import PieceVocabulary
from playmart.llm.sentence_pieces import decode_pieces, sample_segmentations
from playmart.llm.vocabularies import SENTENCE_PIECE_FILE, read_vocabulary
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_rows,
    sorted_tuples,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(SENTENCE_PIECE_FILE))


def all_segmentations(library, text, alpha):
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := library.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in iter_segmentations(suffix[length:])
                )

    log_probs = PieceVocabulary(read_vocabulary(SENTENCE_PIECE_FILE)).log_probabilities
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in iter_segmentations(library.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(spark, library):
    probs = all_segmentations(library, "then  it", 0.3)
    samples = collect_records(
        sample_segmentations(
            make_documents_df(spark, [(1, "then  it")]), len(probs) + 5, 0.3
        )
    )
    assert len(samples) == len(probs) > 50
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in samples
    } == pytest.approx(probs)
    assert {row["log_inclusion"] for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, library):
    probs = all_segmentations(library, "an it", 0.1)
    trials = 6000
    samples = collect_records(
        sample_segmentations(
            make_documents_df(spark, [(n, "an it") for n in range(trials)]), 3, 0.1
        )
    )
    draw_counts = Counter((row["sample"], tuple(row["ids"])) for row in samples)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / trials
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert [
            draw_counts[0, ids] / trials,
            draw_counts[1, ids] / trials,
        ] == pytest.approx([prob, second_prob], abs=0.018)
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.018)


def test_samples_are_distinct_and_round_trip_for_every_document(
    spark, corpus_dir, library
):
    samples = collect_records(queries.sampled_pieces(spark, corpus_dir))
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, sample, text or "")
        for doc_id, text in rows
        for sample in range(2 if text else 1)
    ]
    assert sorted_tuples(
        (row["doc_id"], row["sample"], library.decode(row["ids"])) for row in samples
    ) == sorted_tuples(expected)
    assert len({(row["doc_id"], *row["ids"]) for row in samples}) == len(set(expected))
    assert all(
        row["round_trip"] and row["log_probability"] <= 0 >= row["log_inclusion"]
        for row in samples
    )


def test_sampling_is_deterministic_per_row_key_and_seed(spark):
    def collect_samples(rows, seed):
        return sorted_tuples(
            sample_segmentations(make_documents_df(spark, rows), 3, seed=seed).filter(
                "doc_id = 1"
            )
        )

    row = (1, random_text(1, 80))
    assert (
        collect_samples([row], 0)
        == collect_samples([*edge_case_rows(), row], 0)
        != collect_samples([row], 1)
    )


def test_round_trip_is_false_when_normalization_changes_text(spark):
    assert (
        not sample_segmentations(make_documents_df(spark, [(1, "a▁b")]))
        .first()
        .round_trip
    )


def test_decode_inverts_library_encoding_and_returns_null_for_unknown_ids(
    spark, library
):
    rows = [
        (library.encode(text or "", add_bos=True, add_eos=True), text or "")
        for _, text in edge_case_rows(100)
    ]
    rows += [
        (None, None),
        ([300, None], None),
        ([32_000], None),
        ([-1], None),
        ([library["<0xFF>"]], "\ufffd"),
    ]
    df = create_local_dataframe(spark, rows, "ids array<int>, expected string")
    assert (
        df.filter(
            ~decode_pieces(spark, col("ids")).eqNullSafe(col("expected"))
        ).collect()
        == []
    )
