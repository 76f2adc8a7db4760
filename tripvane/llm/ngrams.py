"""Words of a text as arrays of 64-bit hashes, without a Python object per word.

Words are runs of characters other than blank, tab and the line and page
breaks ``\\n \\v \\f \\r``, found in the UTF-8 bytes of the text.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[list(b" \t\n\x0b\x0c\r")] = 0
_PLACE = _RANDOM.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_BLANK = _BYTE == 0
STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash per word of ``data``, the text's bytes, in order.

    Equal words have equal hashes; the place values repeat after 65,536 bytes,
    so only longer words could share a hash by exchanging far-apart bytes.
    """
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = ~IS_BLANK[data]
    edges = np.diff(solid)
    starts = np.flatnonzero(edges == 1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = _BYTE[data[starts[0]:]] * _PLACE[place & 0xFFFF]
    return mix(np.add.reduceat(values, starts - starts[0]))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` successive words (none when there are fewer words)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + n] * _WINDOW[i]
    return mix(total)
