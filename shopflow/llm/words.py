"""Words of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from shopflow.llm.worker_cache import worker_cache

CACHE_WORDS = 300_000


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each word between ASCII white space, with A-Z as lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(worker_cache(_Words).__getitem__, words), np.uint64, len(words))
