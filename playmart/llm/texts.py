"""The bytes and words of many texts at once, as NumPy arrays inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import ragged

SPACE = ord(" ")

# Byte translations that say what a word is: whatever becomes a space parts two words.
CASE_PRESERVING_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in LOWERCASE_TABLE
)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and their offsets. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between ``offsets``, as a binary Arrow column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """For every position, the eight bytes from there on as a little-endian number; zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts.

    ``data`` holds every word followed by one space. Word ``i`` starts at byte ``bounds[i]``, and text ``t``
    starts at word ``offsets[t]``.
    """

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> TokenizedTexts:
        """Split ``texts`` wherever ``translation`` gives a space. A null text has no words."""
        closed = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        raw, text_starts = to_bytes(closed)
        raw = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        in_word = raw != SPACE
        ends_word = np.roll(in_word, 1) & ~in_word
        data = raw[in_word | ends_word]
        bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data.tobytes(),
            bounds,
            np.searchsorted(np.flatnonzero(ends_word), text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def phrases(self, firsts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The words of each range, joined by spaces. No range may be empty."""
        return map(
            self.data.__getitem__,
            map(slice, self.bounds[firsts].tolist(), (self.bounds[ends] - 1).tolist()),
        )

    def lists(self) -> pa.ListArray:
        """Each text's words, as an Arrow column."""
        words = to_binary_array(
            self.data.translate(None, b" "), self.bounds - np.arange(len(self.bounds))
        )
        return ragged.to_list_array(words, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, however long."""
        lanes = (np.diff(self.bounds) + 7) // 8
        starts = np.repeat(self.bounds[:-1], lanes) + 8 * ragged.concat_ranges(0, lanes)
        left = (np.repeat(self.bounds[1:], lanes) - starts).astype(np.uint64)
        own_bytes = read_uint64_windows(self.data)[starts] << (
            64 - 8 * np.minimum(left, 8)
        )
        return ragged.sum_lists(
            mix64(mix64(own_bytes) + left), ragged.lengths_to_offsets(lanes)
        )
