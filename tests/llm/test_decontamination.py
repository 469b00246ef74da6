"""Test benchmark contamination detection against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from playmart.llm import decontamination, queries
from playmart.llm.decontamination import (
    measure_contamination,
    remove_benchmark_passages,
    drop_contaminated,
)
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    random_text,
    read_rows,
    sorted_tuples,
    with_conflicting_columns,
)


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(rows, items, ngram_size=13):
    ngram_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index[item_words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_matched = len({position for span in spans for position in range(*span)})
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]] - {None}
        }
        yield doc_id, len(words), n_matched, sorted(
            item_ids
        ), n_matched > 0 and 20 * n_matched >= len(words)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


ROWS = [
    (n, random_text(n, 4 * n, 5).title().replace(" ", ", ", n)) for n in range(40)
] + edge_case_rows()
ITEMS = [(n, random_text(100 + n, 3 + n % 7, 5)) for n in range(12)]
ITEMS += [
    (3, "ÉCOLE: İstanbul"),
    (None, "one"),
    (4, None),
    (5, " ?! "),
    (6, "a b c"),
    (6, "a b c"),
]


@pytest.mark.parametrize("broadcast_hashes", [12, 1000])
def test_contamination_matches_reference_for_any_broadcast_limit(
    spark, broadcast_hashes
):
    result_df = measure_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark, ITEMS),
        5,
        broadcast_hashes=broadcast_hashes,
    )
    assert sorted_tuples(result_df.drop("spans")) == sorted_tuples(
        reference_contamination(ROWS, ITEMS, 5)
    )


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda length: get("hashes", col("start")) % 2
    )
    result_df = measure_contamination(
        make_documents_df(spark, ROWS[:40]), make_benchmark_df(spark, ITEMS), 5
    )
    assert sorted_tuples(result_df.drop("spans")) == sorted_tuples(
        reference_contamination(ROWS[:40], ITEMS, 5)
    )


def test_job_reports_every_document(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in reference_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted_tuples(
        queries.benchmark_contamination(spark, corpus_dir)
    ) == sorted_tuples(expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "quoted passage " + random_text(1, 38)),
            (2, "quoted passage " + random_text(1, 39)),
            *edge_case_rows(),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "Quoted passage.")])
    )
    assert sorted_tuples(clean_df) == [
        row for row in sorted_tuples(docs_df) if row[0] != 1
    ]
    assert sorted_tuples(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == sorted_tuples(docs_df)


def test_removes_benchmark_passages_without_dropping_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, "- So: QUOTED\npassage, and more."), (2, "Quoted."), (3, None)]
    )
    clean_df = remove_benchmark_passages(
        docs_df.withColumn("n_chars", lit(0)),
        make_benchmark_df(spark, [(1, "quoted passage")]),
    )
    assert sorted_tuples(clean_df.select("doc_id", "text", "n_chars", "spans")) == [
        (1, "- So: and more.", 15, "own"),
        (2, "Quoted.", 0, "own"),
        (3, None, 0, "own"),
    ]
