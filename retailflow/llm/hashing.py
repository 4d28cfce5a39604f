"""Word and shingle hashes of texts as numpy arrays, for operators that work inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; only ASCII white space parts words."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, in order; fewer words give one hash of them all, none give none."""
    width = max(1, min(width, len(hashes)))
    out = np.full(len(hashes) - width + 1 if len(hashes) else 0, width, dtype=np.uint64)
    for k in range(width if len(out) else 0):
        out = mix(out * ODD + hashes[k : k + len(out)])
    return out


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word runs of ``text``, A-Z lower-cased."""
    return np.unique(windows(word_hashes(as_bytes(text).lower()), width))
