"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playmart.llm import gray_index, queries
from playmart.llm.components import find_connected_components
from playmart.llm.gray_index import find_hamming_edges
from playmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    random_text,
    read_rows,
    split,
    sorted_tuples,
)


def reference_simhash(text):
    words = split(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = group_by_hamming_distance(set(fingerprints), 4)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in groups[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            (other_id for other_id in ids if other_id is not None), default=None
        ), len(ids)


def near_duplicate_chain():
    """Yield documents that each differ from the previous by one word, so the first and last are far apart."""
    words = random_text(1, 400).split()
    for n in range(50):
        yield n, " ".join(words)
        words[7 * n] = f"new{7 * n}"


def test_grouping_is_transitive_and_handles_edge_cases(spark):
    rows = [
        *near_duplicate_chain(),
        *edge_case_rows(),
        (50, random_text(1, 400).upper().replace("É", "é").replace(" ", "\n ")),
    ]
    expected = sorted_tuples(expected_groups(rows))
    assert max(size for *_, size in expected) > 10
    assert (
        sorted_tuples(group_near_duplicates(make_documents_df(spark, rows))) == expected
    )


def test_sample_groups_match_pairwise_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert sorted_tuples(queries.simhash_groups(spark, sample_dir)) == sorted_tuples(
        expected_groups(rows)
    )


@pytest.mark.parametrize(
    ("distance", "lead_blocks", "page_size"),
    [(4, 1, 4096), (4, 1, 7), (3, 2, 2), (0, 1, 9)],
)
def test_index_preserves_connectivity_for_any_page_size(
    spark, distance, lead_blocks, page_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = (
        rng.sample(range(0, 64, rng.choice([1, 3])), rng.randrange(7))
        for _ in range(900)
    )
    fingerprints = {
        (rng.choice(centres) ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = sorted_tuples(find_hamming_edges(df, distance, lead_blocks, page_size))
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    df = spark.range(1024).toDF("fingerprint")
    assert 1023 <= find_hamming_edges(df, 4, lead_blocks=1).count() <= 5 * 1023


def test_avoids_all_pairs_comparison_within_dense_clusters(spark, monkeypatch):
    comparison_counts = []
    original_links = gray_index._links

    def record_comparisons(searches_df, max_distance):
        comparison_counts.append(
            searches_df.selectExpr(
                "zeroifnull(sum(size(members) * size(probes)))"
            ).first()[0]
        )
        return original_links(searches_df, max_distance)

    monkeypatch.setattr(gray_index, "_links", record_comparisons)
    large_cluster = range(4096)
    small_cluster = range(0b11111 << 12, (0b11111 << 12) + 512)
    outlier = 0b11111 << 17
    fingerprints = [*large_cluster, *small_cluster, outlier]
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = find_connected_components(
        find_hamming_edges(df, 4, lead_blocks=1, page_size=64)
    )
    assert sorted_tuples(components_df) == sorted_tuples(
        (node, cluster[0])
        for cluster in (large_cluster, small_cluster)
        for node in cluster[1:]
    )
    short_page_comparisons, remaining_comparisons = comparison_counts
    assert short_page_comparisons <= 5 * 32 * len(fingerprints)
    assert remaining_comparisons <= 5 * (
        len(large_cluster) * len(small_cluster) + len(fingerprints)
    )


def test_connected_components_of_long_paths_star_and_self_loop(spark):
    shuffled = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, n) for n in range(200, 230)),
        (7, 7),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert sorted_tuples(
        find_connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        )
    ) == sorted_tuples(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [*edge_case_rows(), (3, random_text(903, 50)), (3, random_text(903, 50) + " ")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = sorted_tuples(deduplicated_df)
    assert set(rows) <= set(sorted_tuples(docs_df))
    assert sorted_tuples(row[:1] for row in rows) == sorted_tuples(
        (n,) for n in (-7, None, 3, 904, 904, 905, 906, 907, 2**63 - 1)
    )
