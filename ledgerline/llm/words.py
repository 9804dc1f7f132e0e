"""What counts as a word: a run of characters other than the six ASCII white-space characters.

Also hashes of words and of other stretches of a text, for whole texts at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words of ``text``; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


# An odd multiplier, so that powers of it can be undone modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(values: np.ndarray) -> np.ndarray:
    """A mixing of 64-bit values in which every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and their inverses, modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Hashes of all starts of ``data``, from which that of any stretch follows by :func:`stretch_hash`."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0])])


def stretch_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches between ``starts`` and ``ends``: equal bytes have equal hashes anywhere."""
    return scramble((running[ends] - running[starts]) * powers(len(running))[1][starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for every word of ``text``."""
    data = np.frombuffer(text.encode(), np.uint8)
    return stretch_hash(running_hash(data), *word_bounds(data))
