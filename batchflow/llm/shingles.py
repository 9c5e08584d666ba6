"""Word shingles of texts as 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words per shingle.
WORDS = 5

_rng = np.random.default_rng(20_240_501)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64)
_PLACE = _rng.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15

#: Bytes that belong to words: ASCII letters and digits, and all of UTF-8 above.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    ones = np.ones(1, np.uint64)
    factors = (np.full(size, f, np.uint64) for f in (_BASE, pow(_BASE, -1, 2**64)))
    return tuple(np.cumprod(np.concatenate([ones, f])) for f in factors)


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes anywhere.

    A hash is a polynomial in the bytes: a difference of prefix sums, moved back
    to position 0.
    """
    powers, inverse = _powers(1 << len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers[: len(data)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the lower-cased text, in order."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    return substring_hashes(data, edges[::2], edges[1::2])


def shingle_hashes(text: str | None) -> np.ndarray:
    """One hash per run of ``WORDS`` words, repeats included.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    return mix(sum((words[k : k + count] * _PLACE[k] for k in range(width)), np.uint64(width)))
