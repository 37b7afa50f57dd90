"""Vectorised hashing of words, shingles and byte windows inside Spark tasks.

All functions take one document at a time as UTF-8 bytes and work on whole arrays, so
a task never loops over characters. Hashes are 64 bits wide and depend only on the
bytes, never on the platform, the process or the partition.
"""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Upper-case ASCII letters to lower case; every other byte stays as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value per byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

#: Which bytes separate words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < size``, kept for later documents of the task."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(1 << 16, 1 << (size - 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words (runs of bytes that are not white space)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word, in text order; equal words have equal hashes."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return span_hashes(prefix_sums(data), starts, ends)


def lowered(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of ``text`` (null: none) with A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of a text.

    A text with fewer words is one shingle as a whole; a null text or one without words
    has none.
    """
    hashes = word_hashes(lowered(text))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : len(hashes) - size + 1 + i]) * _M1 + np.uint64(i + 1)
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The hashes of the spans from ``starts`` to ``ends``; equal bytes have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size``-byte window of ``data``."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    return span_hashes(prefix_sums(data), slice(0, len(data) - size + 1), slice(size, len(data) + 1))
