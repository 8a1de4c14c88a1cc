"""Word shingles of a text as 64-bit hashes, computed on whole byte arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  Each word is
hashed as a polynomial over its bytes, each shingle as a keyed sum over its words' hashes.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_KEYS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_WHITE = b" \t\n\r\x0b\x0c"
SEGMENT_BYTES = 1 << 20

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, as long as the longest segment seen."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 14)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _segment_words(data: np.ndarray) -> np.ndarray:
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order.  Long texts go segment by segment."""
    data = text.encode().lower()
    if len(data) <= SEGMENT_BYTES:
        return _segment_words(np.frombuffer(data, np.uint8))
    parts, start = [], 0
    while start < len(data):
        end = start + SEGMENT_BYTES
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        parts.append(_segment_words(np.frombuffer(data[start:end], np.uint8)))
        start = end
    return np.concatenate(parts)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle made of all its words; a text without words has none.
    """
    hashes = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * _WORD_KEYS[i]
    return np.unique(mix(total))
