"""Test context-tree scores against the definition: the ratio of weighted probabilities with and without each bit."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playmart.llm import queries
from playmart.llm.context_tree import score_texts
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    random_text,
    read_rows,
    split,
)
from tests.support import assert_same_rows, records_by_key, collect_records


def iter_bit_contexts(text, depth):
    data = (
        b"\n" * depth
        + "".join(f"{word} " for word in split(lower(text))).encode()
        + b"\n"
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos], int(bits[bit_index]))
            for bit_index in range(8)
        )


def make_reference_scorer(train_texts, depth):
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for (prefix, context, bit), frequency in Counter(
        entry for text in train_texts for entry in iter_bit_contexts(text, depth)
    ).items():
        for start in range(depth + 1):
            counts[prefix, context[start:]][bit] += frequency
        for start in range(depth):
            children[prefix, context[start + 1 :]].add(context[start:])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (value == bit) for value, count in enumerate(counts[prefix, node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return kt_log_prob
        path_child = context and context[-len(node) - 1 :]
        siblings_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        return np.logaddexp(
            kt_log_prob,
            siblings_log_prob
            + (
                weighted_log_prob(prefix, path_child, context, bit) if path_child else 0
            ),
        ) - math.log(2)

    def score(text):
        bit_log_probs = (
            weighted_log_prob(prefix, b"", *rest) - weighted_log_prob(prefix, b"")
            for prefix, *rest in iter_bit_contexts(text, depth)
        )
        return float(sum(bit_log_probs)) / math.log(10)

    return score


def reference_word_scores(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*split(lower(text)), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split(lower(text)), ""]]
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(token_counts),
            "n_known": sum(count > 0 for count in token_counts),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((count + 0.5) / smoothed_total) for count in token_counts
            ),
        }


@pytest.mark.parametrize(("depth", "broadcast_units"), [(0, 0), (2, 40), (6, 100_000)])
def test_scores_match_reference_for_any_broadcast_limit(spark, depth, broadcast_units):
    def is_held_out(doc_id):
        return doc_id is None or doc_id % 2 == 0

    rows = edge_case_rows(3000) + [(n, random_text(n, 30, 40)) for n in range(8)]
    score = make_reference_scorer(
        [text for doc_id, text in rows if not is_held_out(doc_id)], depth
    )
    expected = [
        base | {"score": score(text)}
        for base, (_, text) in zip(reference_word_scores(rows, is_held_out), rows)
    ]
    scored_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 2 != 0, depth, broadcast_units
    )
    assert_same_rows(
        collect_records(scored_df.drop("n_bytes", "bits_per_byte")),
        expected,
        tolerance=1e-7,
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(
        make_documents_df(spark, [(1, "Ab  c")]), lit(False), depth=1
    ).first()
    assert (row.n_bytes, row.bits_per_byte, row.train_tokens) == (
        6,
        pytest.approx(8),
        0,
    )


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    # The second document is the first with its characters deliberately shuffled.
    text = random_text(99, 200)
    rows = [
        (-1, text),
        (-2, "".join(random.Random(0).sample(text, len(text)))),
        (1, random_text(1, 5000)),
    ]
    scores = records_by_key(
        score_texts(make_documents_df(spark, rows), col("doc_id") > 0, depth=2),
        "doc_id",
    )
    assert scores[-1]["bits_per_byte"] < 2 < 5 < scores[-2]["bits_per_byte"]


def test_job_scores_every_sample_document(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        reference_word_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        )
    )
    actual = collect_records(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert np.median([row["bits_per_byte"] for row in actual if row["held_out"]]) < 2.5
