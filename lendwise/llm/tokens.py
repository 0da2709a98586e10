"""Token ids of texts by a tokenizer file, remembered chunk by chunk."""

from __future__ import annotations

import os

import numpy as np

from lendwise.llm.text_arrays import ChunkMemory

_memories: dict[str, ChunkMemory] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_memory(path: str) -> ChunkMemory:
    """The worker's memory of token ids for one tokenizer file, without special tokens added."""
    if path not in _memories:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _memories[path] = ChunkMemory(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        )
    return _memories[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))
