"""Locate and read pretrained tokenizer files. The files are only needed on the driver."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Vocabularies are broadcast, so their size is capped.
MAX_BYTES = 64 << 20


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file. Relative names are resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.stat().st_size > MAX_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return path.read_bytes()
