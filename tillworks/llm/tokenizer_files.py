"""Locate and read the vocabulary files of pretrained tokenizers on the driver."""

import os
from pathlib import Path

MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: Path | str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a tokenizer: over {MAX_FILE_BYTES} bytes."
        )
    return Path(path).read_bytes()
