"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. The file contains these sections, in order:

=================  ==========================================================================
header             ``PMT1``, bits per id (u32), ids per block (u64), documents (u64), ids (u64)
block offsets      u64: the byte offset of each block, followed by the file size
block checksums    u32: the CRC-32 of each block
document offsets   u64: the token offset of each document, followed by the total token count
document ids       i64 each, followed by a null mask of one byte per document (1 = null)
blocks             bit-packed token ids, least significant bit first; blocks are byte-aligned
=================  ==========================================================================
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from playmart.llm import ragged
from playmart.llm.texts import read_uint64_windows

BLOCK_IDS = 1 << 14

_MAGIC = b"PMT1"
_HEADER_FORMAT = "<4sIQQQ"


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(token_ids: np.ndarray, width: int) -> bytes:
    """Bit-pack token ids using ``width`` bits each, up to a maximum of 32."""
    if len(token_ids) and not 0 <= int(token_ids.min()) <= int(
        token_ids.max()
    ) < 1 << min(width, 32):
        raise ValueError(f"an id does not fit into {width} bits")
    bits = np.unpackbits(
        token_ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions ``[start, stop)``."""
    bit_offsets = np.arange(start * width, stop * width, width)
    return (
        (
            read_uint64_windows(packed)[bit_offsets >> 3]
            >> (bit_offsets & 7).view(np.uint64)
        )
        & ((1 << width) - 1)
    ).astype("<u4")


def write_packed(
    file: BinaryIO,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    width: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write documents in the packed format. ``offsets`` gives the document boundaries in ``token_ids``."""
    blocks = [
        pack(token_ids[start : start + block_ids], width)
        for start in range(0, len(token_ids), block_ids)
    ]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, width, block_ids, len(doc_ids), len(token_ids)
    )
    metadata_arrays = [
        np.array([zlib.crc32(block) for block in blocks], "<u4"),
        offsets.astype("<u8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    data_offset = (
        len(header)
        + 8 * (len(blocks) + 1)
        + sum(array.nbytes for array in metadata_arrays)
    )
    block_offsets = (
        data_offset + ragged.lengths_to_offsets(np.fromiter(map(len, blocks), np.int64))
    ).astype("<u8")
    file.writelines(
        [
            header,
            *(array.tobytes() for array in (block_offsets, *metadata_arrays)),
            *blocks,
        ]
    )


class PackedFile:
    """Random-access reader for an open packed file. Document ``d`` spans tokens ``[offsets[d], offsets[d + 1])``."""

    def __init__(self, file: BinaryIO):
        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        self._file = file
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, self.width, self._block_ids, num_documents, self.size = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a file of packed token ids")
        num_blocks = -(-self.size // self._block_ids)
        self._block_offsets = read_array("<i8", num_blocks + 1).tolist()
        self._checksums = read_array("<u4", num_blocks).tolist()
        self.offsets = read_array("<i8", num_documents + 1)
        self.doc_ids = pa.array(
            read_array("<i8", num_documents), mask=read_array("?", num_documents)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading and CRC-checking only the blocks needed."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"the file has {self.size} ids")
        chunks = [np.zeros(0, "<u4")]
        for block_index in range(start // self._block_ids, -(-stop // self._block_ids)):
            self._file.seek(self._block_offsets[block_index])
            packed = self._file.read(
                self._block_offsets[block_index + 1] - self._block_offsets[block_index]
            )
            if zlib.crc32(packed) != self._checksums[block_index]:
                raise ValueError(f"block {block_index} is damaged")
            block_start = block_index * self._block_ids
            chunks.append(
                unpack(
                    packed,
                    self.width,
                    max(start - block_start, 0),
                    min(stop - block_start, self._block_ids),
                )
            )
        return np.concatenate(chunks)
