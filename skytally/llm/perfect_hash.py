"""A minimal perfect hash over 32-byte digests, built and read with numpy.

Every digest owns one slot of 0..n-1. Level after level, digests are thrown at
a bit array twice their number; those that land alone stay, the others go on to
the next level. A digest's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

#: Odd multipliers that derive a new hash for each level.
_MIX = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def words(digests: list[bytes] | np.ndarray) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    factor = np.uint64(((level + 1) * _MIX | 1) & 0xFFFFFFFFFFFFFFFF)
    mixed = (keys[:, level % 4] ^ (keys[:, (level + 1) % 4] * factor)) * _STEP
    return (mixed >> np.uint64(16)) % np.uint64(size)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of all levels, for distinct ``keys``."""
    levels = []
    while len(keys):
        size = 2 * len(keys) + 1
        at = _places(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 where no level holds it. A stranger may get any slot."""
    found, left, base = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _places(keys[left], level, len(bits))
        here = bits[at]
        before = np.cumsum(bits) - 1
        found[left[here]] = base + before[at[here]]
        left, base = left[~here], base + int(bits.sum())
    return found
