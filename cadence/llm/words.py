"""Words of a text as 64-bit hashes, computed for a whole text at once with numpy.

A word is a run of characters other than the ASCII white space `\\x20` and
`\\x09` to `\\x0D`. Hashes depend on nothing but a word's bytes, so they agree
between tasks and runs.
"""

from __future__ import annotations

import numpy as np

SPACES = b"\t\n\x0b\x0c\r "
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {BASE: np.ones(1, dtype=np.uint64), BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of `base` modulo 2^64, kept for the next call."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and where they end."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span: a polynomial taken from running sums, then mixed."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; empty for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return hashed_spans(data, *word_bounds(data))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive words, one per start position.

    Built by doubling: a run of 2n words is a pair of runs of n, and any other
    length is two overlapping runs of the largest power of two below it.
    """
    if len(words) < length:
        return words[:0]
    runs, covered = words, 1
    while covered * 2 <= length:
        runs = mixed(runs[:-covered] * MULTIPLIER + runs[covered:])
        covered *= 2
    if covered < length:
        rest = length - covered
        runs = mixed((runs[:-rest] * MULTIPLIER + runs[rest:]) ^ np.uint64(length))
    return runs
