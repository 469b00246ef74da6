"""Test quartile digests and their distances against byte-by-byte and bucket-by-bucket reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from playmart.llm.quartile_digest import (
    digest_distance,
    digest,
    fingerprint_documents,
    digest_similarity,
)
from playmart.llm.texts import mix64
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sorted_tuples,
)

PERMUTATION_TABLE = np.argsort(mix64(np.arange(1, 257, dtype=np.uint64))).tolist()


def format_digest(log_length, ratios, codes):
    return f"{log_length:02x}{ratios[0]:x}{ratios[1]:x}{int(''.join(map(str, codes)), 4):064x}"


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    for end in range(4, len(data)):
        for salt, (second, third) in enumerate(combinations(data[end - 4 : end], 2)):
            counts[
                PERMUTATION_TABLE[
                    PERMUTATION_TABLE[
                        PERMUTATION_TABLE[PERMUTATION_TABLE[salt] ^ data[end]] ^ second
                    ]
                    ^ third
                ]
            ] += 1
    quartiles = [sorted(counts[:128])[rank] for rank in (31, 63, 95)]
    ratios = [15 * quartile // max(quartiles[2], 1) for quartile in quartiles]
    codes = [sum(count > quartile for quartile in quartiles) for count in counts[:128]]
    return format_digest(int(math.log(len(data) - 3, 1.3)), ratios, codes)


def test_digests_match_reference(spark):
    rows = edge_case_rows(40_000)
    assert reference_digest(None) == "0" * 68
    expected = sorted_tuples((doc_id, reference_digest(text)) for doc_id, text in rows)
    assert (
        sorted_tuples(fingerprint_documents(make_documents_df(spark, rows))) == expected
    )


def test_distance_is_capped_sum_of_header_and_bucket_penalties(spark):
    rng = random.Random(0)
    rows = [("0" * 68, None, None), ("0" * 68, "f" * 68, 300)]
    for changes in range(128):
        header, codes = [rng.randrange(3, 13) for _ in range(3)], rng.choices(
            range(4), k=128
        )
        deltas = [rng.randint(-3, 3) * (changes > 0) for _ in header]
        new_codes = [
            rng.randrange(4) if rng.random() < changes / 128 else code for code in codes
        ]
        distance = sum((0, 1, 13, 25)[abs(delta)] for delta in deltas)
        distance += sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(codes, new_codes))
        new_header = np.add(header, deltas)
        rows.append(
            (
                format_digest(header[0], header[1:], codes),
                format_digest(new_header[0], new_header[1:], new_codes),
                min(distance, 300),
            )
        )
    df = create_local_dataframe(spark, rows, "a string, b string, expected int")
    assert (
        df.filter(
            ~digest_distance(col("a"), col("b")).eqNullSafe(col("expected"))
        ).collect()
        == []
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = random_text(1, 300)
    replacement = random_text(2, 300).upper()
    rows = [
        (prefix_len, text, text[:prefix_len] + replacement[prefix_len:])
        for prefix_len in (0, 1200, 2200)
    ] + [(9999, text, text)]
    df = create_local_dataframe(spark, rows, "kept int, a string, b string").orderBy(
        "kept"
    )
    similarities = [
        row[0]
        for row in df.select(
            digest_similarity(digest(col("a")), digest(col("b")))
        ).collect()
    ]
    assert (
        0 <= similarities[0] < similarities[1] < similarities[2] < similarities[3] == 1
    )
