"""A minimal perfect hash function over a bounded set of digests.

See Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive
key sets", SEA 2017.
"""

from typing import NamedTuple, Self

import numpy as np

from layerwise.llm.words import mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """A multi-level bitmap that assigns each key to the first level where it has no collision."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a hash that maps n distinct keys, each a row of 64-bit words, to slots 0..n-1."""
        levels = []
        while len(keys):
            size = max(_BITS_PER_KEY * len(keys), 64)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Keys outside the build set get -1 or another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_to_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = mix64(mix64(hashes) ^ word)
    return (hashes % np.uint64(size)).astype(np.intp)
