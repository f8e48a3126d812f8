"""Word shingles of a text as 64-bit hashes, computed with array operations.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased. A shingle is ``size`` consecutive words; its hash depends
only on those words, not on the white space between them or on the place in
the text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WORD = 1 << 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up = self._series(_BASE, size)
            self.down = self._series(pow(_BASE, -1, _WORD), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_POWERS = _Powers()


def normal_bytes(text: str | None) -> bytes:
    """The text's words in UTF-8, A-Z lower-cased, joined by single spaces."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a ``normal_bytes`` result."""
    if not joined:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    return np.concatenate(([0], ends[:-1] + 1)), ends


def span_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``[start, end)``; equal spans hash equally."""
    up, down = _POWERS.upto(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[np.frombuffer(joined, np.uint8)] * up[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def shingles_in_order(text: str | None, size: int) -> np.ndarray:
    """Hash of the shingle that begins at each word.

    A text with fewer than ``size`` words gives one hash of all its words, a
    text without words none.
    """
    joined = normal_bytes(text)
    starts, ends = word_bounds(joined)
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = min(size, len(starts))
    return span_hashes(joined, starts[:len(starts) - size + 1], ends[size - 1:])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingles_in_order(text, size))
