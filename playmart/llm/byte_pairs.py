"""Text encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm import ragged
from playmart.llm.texts import to_binary_array, to_bytes

MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 32

_BLANK, _MAYBE_BLANK, _ALPHANUMERIC, _MARK, _NOT_ASCII = range(5)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isspace():
        return _BLANK
    if byte < 32 or byte in _UNICODE_SPACE_LEAD_BYTES:
        return _MAYBE_BLANK
    if byte > 127:
        return _NOT_ASCII
    return _ALPHANUMERIC if bytes([byte]).isalnum() else _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split into chunks at those boundaries
    and each chunk's ids are kept in a bounded cache. With any other tokenizer, or if a text contains an added
    token, the whole text is treated as one chunk.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        self._remembered: dict[bytes, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(Tokenizer.from_buffer(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. A null text has no tokens."""
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_boundary[1:-1] = _find_word_boundaries(data)
            # Don't split at a text's last byte: the lookahead byte belongs to the next text.
            is_boundary[offsets - 1] = False
            for token in self._tokenizer.get_added_tokens_decoder().values():
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token.content)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_bytes(
            self._look_up(chunks.dictionary.to_numpy(False).tolist()).take(
                chunks.indices
            )
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        return is_plain_byte_level and self._tokenizer.normalizer is None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _look_up(self, chunks: list[bytes]) -> pa.Array:
        """Return the token ids of distinct chunks, packed as four bytes per id. Cache misses are encoded."""
        cached_ids = list(map(self._remembered.get, chunks))
        encoded = self._encode_chunks(
            [chunk for chunk, ids in zip(chunks, cached_ids) if ids is None]
        )
        if len(self._remembered) > MAX_CACHED_CHUNKS:
            self._remembered.clear()
        self._remembered.update(
            entry
            for entry in encoded.items()
            if len(entry[0]) <= MAX_CACHED_CHUNK_BYTES
        )
        return pa.array(
            [
                encoded[chunk] if ids is None else ids
                for chunk, ids in zip(chunks, cached_ids)
            ],
            pa.binary(),
        )

    def _encode_chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Encode chunks, batching those that start with a space and an alphanumeric, as they never merge."""
        encoded, batchable = {}, []
        for chunk in chunks:
            if (
                self._keeps_words_apart
                and chunk[:1] == b" "
                and chunk[1:2].isalnum()
                and len(chunk) <= 64
            ):
                batchable.append(chunk)
            else:
                encoded[chunk] = self._ids(chunk).tobytes()
        for batch in batched(batchable, 512):
            ids = self._ids(b"".join(batch))
            id_offsets = np.searchsorted(
                ragged.lengths_to_offsets(self._token_bytes[ids]),
                ragged.lengths_to_offsets(list(map(len, batch))),
            )
            packed = ids.tobytes()
            encoded.update(
                zip(
                    batch,
                    (
                        packed[start:end]
                        for start, end in pairwise((4 * id_offsets).tolist())
                    ),
                )
            )
        return encoded

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            "<u4",
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return, for each byte after the first, whether a byte-level tokenizer is guaranteed to start a word there."""
    classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES) + bytes([_BLANK]), np.uint8
    )
    prev_class = classes[:-2]
    curr_class = classes[1:-1]
    next_class = classes[2:]
    is_last_whitespace = (curr_class == _BLANK) & (next_class > _MAYBE_BLANK)
    return is_last_whitespace | ((prev_class == _ALPHANUMERIC) & (curr_class == _MARK))
