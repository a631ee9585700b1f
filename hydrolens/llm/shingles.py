"""Word and shingle hashes of a text, computed over whole byte arrays at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
# A word is a run of ASCII letters, digits and all non-ASCII characters.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_POWERS = np.full(4096, BASE).cumprod(dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that high and low bits depend on all."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of the lower-cased text, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    is_word = WORD_BYTE[data]
    around = np.zeros(len(data) + 2, bool)
    around[1:-1] = is_word
    edges = np.flatnonzero(around[1:] != around[:-1])
    size = edges[1::2] - edges[::2]
    if len(size) == 0:
        return np.zeros(0, np.uint64)
    first = np.cumsum(size) - size
    letters = data[is_word]
    place = np.arange(len(letters)) - np.repeat(first, size)
    weight = _POWERS[place & 4095]
    if size.max() > 4096:
        weight ^= (place >> 12).astype(np.uint64)
    return mixed(np.add.reduceat((letters + np.uint64(1)) * weight, first))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one shingle of all its words."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        total = (total ^ words[at:len(words) - width + 1 + at]) * BASE
        total ^= total >> np.uint64(31)
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted; empty for null or no words."""
    return distinct(shingle_hashes(word_hashes(text or ""), width))
