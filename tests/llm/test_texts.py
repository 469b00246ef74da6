"""Test word tokenization and ragged array helpers against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import ragged
from playmart.llm.texts import LOWERCASE_TABLE, TokenizedTexts
from tests.llm.corpora import lower, split

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n\x1c😀", max_size=40), min_size=2, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string())[1:], LOWERCASE_TABLE)
    assert tokenized.lists().to_pylist() == [
        [word.encode() for word in split(lower(text))] for text in texts[1:]
    ]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), LOWERCASE_TABLE)
    words = tokenized.lists().flatten().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    sizes = np.array([2, 3, 9, 0, 5, 1])
    assert list(ragged.slice_by_size(sizes, 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_lists_sum_to_zero():
    assert ragged.sum_lists(
        np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 4, 0]
