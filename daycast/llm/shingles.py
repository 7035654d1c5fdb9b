"""Hashes of word shingles, made in one pass over the joined words."""

from __future__ import annotations

import numpy as np
import xxhash


def lowered_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with ASCII letters lower-cased."""
    return (text or "").encode().lower().split()


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every ``size`` words in a row, joined by spaces; fewer words are one shingle."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(size, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], seed) for a, b in zip(starts, last, strict=False)], np.uint64)
