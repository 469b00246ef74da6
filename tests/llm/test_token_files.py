"""Test packed token files against per-document encoding with the tokenizers library."""

import io
import shutil
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.bit_packing import PackedFile, get_bit_width, pack, write_packed
from playmart.llm.byte_pairs import TextEncoder
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.vocabularies import BYTE_PAIR_FILE, read_vocabulary
from tests import support
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_rows,
    sorted_tuples,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'",
    "'s",
    "'ll",
    "s",
    "the",
    "A",
    "7",
    "2024",
    ".",
    "!?",
    "_",
    "é",
    "«",
    "—",
    "漢",
    "😀",
    "\u0301",
    "<|endoftext|>",
    "<|",
]


@cache
def tokenizers(name=BYTE_PAIR_FILE):
    return Tokenizer.from_buffer(read_vocabulary(name)), TextEncoder(
        read_vocabulary(name)
    )


def encode_text(text, name=BYTE_PAIR_FILE):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_PAIR_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizers_library(name, texts):
    ids, offsets = tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(text, name) for text in texts
    ]


def packed_file(ids, width):
    buffer = io.BytesIO()
    write_packed(
        buffer,
        pa.array([5, None]),
        ids,
        np.array([0, 3, len(ids)]),
        width,
        block_ids=13,
    )
    return buffer.getvalue()


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_any_id_range_round_trips_at_minimum_bit_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=39), 2**width - 1
    )
    assert get_bit_width(2**width) == width == get_bit_width(2**width + 1) - 1
    assert pack(ids, width) == sum(
        int(token_id) << width * i for i, token_id in enumerate(ids)
    ).to_bytes(5 * width, "little")
    reader = PackedFile(io.BytesIO(packed_file(ids, width)))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [5, None],
        [0, 3, 40],
    )
    assert all(
        np.array_equal(reader.read(start, end), ids[start:end])
        for end in range(41)
        for start in range(end + 1)
    )


def test_rejects_corrupt_blocks_and_oversized_ids():
    # The last byte is deliberately corrupted.
    reader = PackedFile(io.BytesIO(packed_file(np.arange(40), 8)[:-1] + b"\xff"))
    assert reader.read(0, 39).tolist() == list(range(39))
    with pytest.raises(ValueError, match="block 3"):
        reader.read(39, 40)
    with pytest.raises(ValueError, match="8 bits"):
        pack(np.array([256]), 8)


def assert_in_order_without_gaps(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))


def test_files_from_multiple_tasks_form_contiguous_sequence(spark, tmp_path):
    rows = edge_case_rows() + [(n, random_text(n, n)) for n in range(60)]
    output_dir = str(tmp_path / "token files")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        files = [
            row.file
            for row in write_token_files(
                make_documents_df(spark, rows), output_dir, 70_000, file_ids=500
            ).collect()
        ]
    assert len(files) > 12
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(f"{output_dir}/{files[0]}", f"{output_dir}/ids/stray.bin")

    actual = read_token_files(spark, output_dir).collect()
    assert_in_order_without_gaps(actual)
    expected = sorted_tuples(
        (doc_id, [*encode_text(text), 70_000]) for doc_id, text in rows
    )
    assert (
        sorted_tuples(
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
        )
        == expected
    )
    in_range = [row for row in actual if row.doc_id in range(17, 904)]
    assert sorted_tuples(
        read_token_files(spark, output_dir, (17, 903))
    ) == sorted_tuples(in_range)
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_dir, 2)


def test_job_reports_token_counts_and_checksums(spark, corpus_dir):
    actual = queries.packed_tokens(spark, corpus_dir).collect()
    assert_in_order_without_gaps(actual)
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, np.array([*encode_text(text), 2], "<u4")) for doc_id, text in rows
    ]
    assert sorted_tuples(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sorted_tuples((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected)
