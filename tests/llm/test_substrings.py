"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from playmart.definitions import load_sql_definition
from playmart.llm import queries
from playmart.llm.substrings import find_long_factors, remove_repeated_passages
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    split,
    sorted_tuples,
)
from tests.support import assert_matches_sql


def reference_substring_dedup(rows, length):
    def get_ngrams(words):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(split(text)))
    for doc_id, text in rows:
        words = split(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference(spark, rows, length, block_windows=256):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), length, block_windows
    ).collect()
    assert sorted_tuples(
        (*row[:3], split(row.text)) for row in actual
    ) == sorted_tuples(reference_substring_dedup(rows, length))


@pytest.mark.parametrize(
    ("length", "vocabulary", "block_windows"), [(1, 2000, 256), (5, 7, 3), (14, 2, 16)]
)
def test_finds_all_repeats_in_random_text_with_small_vocabulary(
    spark, length, vocabulary, block_windows
):
    assert_matches_reference(
        spark,
        [(n, random_text(n, 3 * n, vocabulary)) for n in range(50)],
        length,
        block_windows,
    )


def test_handles_shared_periodic_and_minimum_length_passages_with_edge_cases(spark):
    rng = random.Random(0)
    shared = random_text(0, 700).split()
    rows = [
        (
            n,
            " ".join(
                [
                    random_text(n, n % 9, 3),
                    *shared[rng.randrange(60) :][:50],
                    random_text(n, 9),
                ]
            ),
        )
        for n in range(200)
    ]
    rows += [
        (300, " ".join(shared)),
        (301, " ".join(shared[400:434])),
        (302, " ".join(shared[500:535])),
    ]
    rows += [
        (303, "a " * 35),
        (304, "b " * 36),
        (305, "c d e " * 30),
        (306, f"{random_text(306, 40)} or {random_text(306, 40)}"),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 35)


def test_finds_repeat_spanning_factor_boundary():
    assert find_long_factors(
        b"a b c d e f", [b"a b c d", b"x c d e y", b"e", b"f"], 3
    ) == [(0, 4), (2, 5)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Keep\tthis.\nx  y z\nAnd this.\n"), (2, "x y z"), (3, None)]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    assert sorted_tuples(result_df.select("doc_id", "spans", "text")) == [
        (1, [(2, 5)], " Keep\tthis.\nAnd this.\n"),
        (2, [(0, 3)], ""),
        (3, [], None),
    ]


def test_job_matches_sql_definition(spark, corpus_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus_dir),
        load_sql_definition("repeated_passages"),
        corpus_dir,
    )
