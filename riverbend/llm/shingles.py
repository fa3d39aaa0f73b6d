"""Sets of word shingles of texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multiplier of the word hash, its inverse modulo 2^64, and a multiplier that mixes bits.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ values >> np.uint64(33)) * MIX
    return values ^ values >> np.uint64(29)


def power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2^64 for ``i`` below ``size``."""
    table = np.full(size, base, "uint64")
    table[:1] = 1
    return np.multiply.accumulate(table)


class WordHasher:
    """Hash all words of many texts at once, with prefix sums over their bytes."""

    def __init__(self):
        random = np.random.default_rng(7)
        self.bytes = random.integers(1, 2**63, 256, "uint64") | np.uint64(1)
        self.space = np.zeros(256, bool)
        self.space[[*range(0x09, 0x0E), 0x20]] = True
        self.forward = self.back = np.ones(1, "uint64")

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each maximal run of bytes other than ASCII white space; ``data`` ends with one."""
        if len(self.forward) < len(data) + 1:
            self.forward = power_table(BASE, 2 * len(data) + 1)
            self.back = power_table(BASE_INVERSE, 2 * len(data) + 1)
        space = self.space[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(self.bytes[data] * self.forward[: len(data)])
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        return starts, mix((sums[ends - 1] - before) * self.back[starts])


def shingle_sets(texts: Sequence[str | None], size: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer words is one shingle; without words it has none.
    """
    encoded = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", "uint8")
    edges = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    starts, words = hasher.words(data)
    first = np.searchsorted(starts, edges)
    for a, b in zip(first, first[1:]):
        own = words[a:b]
        width = min(size, len(own))
        if not width:
            yield own
            continue
        joined = own[: len(own) - width + 1].copy()
        for i in range(1, width):
            joined = mix(joined) + own[i : len(own) - width + 1 + i]
        yield np.unique(mix(joined + np.uint64(width)))
