"""Vectorised word hashing over UTF-8 bytes.

A word's hash is the sum of its bytes, each times a fixed random odd number for
its place in the word, then mixed.  It is the same in every process and needs
no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PLACES = 1 << 16
_WEIGHT = np.random.default_rng(20_011).integers(0, 1 << 63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.arange(1, 257, dtype=np.uint64)
_SLICE = 1 << 22

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Words between white space, and runs of letters (any byte beyond ASCII counts as a letter).
NOT_SPACE = ~_SPACES
LETTERS = np.array([chr(c).isalpha() if c < 128 else True for c in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def _slices(data: bytes, inside: np.ndarray) -> Iterator[bytes]:
    """Cut very long texts between words, so that memory follows the slice."""
    start = 0
    while len(data) - start > _SLICE:
        end = start + _SLICE
        while end < len(data) and inside[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes, inside: np.ndarray = NOT_SPACE, prefix: int | None = None) -> np.ndarray:
    """One 64-bit hash per word of ``data``, in text order.

    ``inside`` marks the byte values that belong to words.  With ``prefix``,
    only the first so many bytes of each word are hashed.
    """
    parts = [_hash_slice(np.frombuffer(part, np.uint8), inside, prefix) for part in _slices(data, inside)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _hash_slice(codes: np.ndarray, inside: np.ndarray, prefix: int | None) -> np.ndarray:
    flags = inside[codes]
    if not flags.any():
        return np.empty(0, np.uint64)
    # Each word is read up to the next one; what lies between them weighs nothing.
    weights = inside * _BYTES
    start = flags.argmax()
    codes, flags = codes[start:], flags[start:]
    first = np.append(0, np.flatnonzero(flags[1:] != flags[:-1])[1::2] + 1)
    lengths = np.diff(first, append=len(codes))
    place = np.arange(len(codes), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    terms = _WEIGHT.take(place, mode="wrap")
    terms *= weights[codes]
    if len(codes) > _PLACES:
        terms *= ((place >> 16) * 2 + 1).astype(np.uint64)
    if prefix:
        terms[place >= prefix] = 0
    return mix(np.add.reduceat(terms, first))


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle, the whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k:k + n] * _WEIGHT[k]
    return np.unique(mix(total))
