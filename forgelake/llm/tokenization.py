"""Tokenizers as job parameters. Each tokenizer file is read once on the driver and serialized with the tasks."""

import hashlib
import os
from pathlib import Path
from typing import NamedTuple

# Number of bytes of text that a task tokenizes at once.
BLOCK_BYTES = 2 << 20


class TokenizerFile(NamedTuple):
    """A Hugging Face `tokenizers` file. `version` combines its name with a digest of its `definition`."""

    version: str
    definition: str


def load_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> TokenizerFile:
    """Load `file_name` from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder that holds the tokenizer files, or set TOKENIZER_DIR."
        )
    path = Path(tokenizer_dir, file_name)
    content = path.read_bytes()
    return TokenizerFile(
        f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
    )
