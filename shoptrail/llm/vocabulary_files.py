"""Load the vocabulary files of public tokenizers."""

import os
from pathlib import Path

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"

# Vocabulary files are broadcast, so cap their size. The largest public ones are a few megabytes.
MAX_FILE_BYTES = 64 * 2**20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in TOKENIZER_DIR if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()
