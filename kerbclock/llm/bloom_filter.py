"""The log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count is quantised to a level on a logarithmic scale, and a key of level q is stored as the q
members (key, 1) to (key, q). A lookup probes increasing levels until a member is absent. A level is
never underestimated, and the probability of overestimating it by d falls exponentially with d.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kerbclock.llm.batches import splitmix64_mix


@dataclass(frozen=True)
class BloomFilterConfig:
    """Count quantisation and filter sizing settings. The defaults give about 1% false positives."""

    base: float = 1.5
    bits_per_member: int = 10
    hashes: int = 5

    @cached_property
    def _floors(self) -> np.ndarray:
        """The minimum count of each level, from level 1 up to the range of a long."""
        powers = self.base ** np.arange(int(62 / math.log2(self.base)))
        return np.unique(np.ceil(powers)).astype(np.int64)

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors, counts, side="right")

    def count_at(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range, or 0 for level 0."""
        midpoints = (self._floors[:-1] + self._floors[1:] - 1) / 2
        return np.concatenate([[0], midpoints, self._floors[-1:]])[levels]

    def _bits_of(
        self, keys: np.ndarray, level: int, n_bits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the bit positions of each (key, level), derived from the two halves of one hash."""
        salt = level * 0x9E3779B97F4A7C15 % 2**64
        hash_value, step = (
            splitmix64_mix(keys + salt).view(np.uint32).reshape(-1, 2).T.copy()
        )
        for _ in range(self.hashes):
            yield ((hash_value * n_bits) >> 32).view(np.int64)
            hash_value += step
            step *= 0x9E3779B1

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a filter sized for the given distinct keys and their counts."""
        levels = self.level_of(counts)
        bits = np.zeros(8 * (int(levels.sum()) * self.bits_per_member // 8 + 8), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for bit in self._bits_of(keys, level, np.uint64(len(bits))):
                bits[bit] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def probe(
        self,
        filters: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in its own filter, the byte range ``filters[start:end]``."""
        levels = np.zeros(len(keys), np.uint16)
        n_bits = (8 * (ends - starts)).astype(np.uint64)
        candidates = np.flatnonzero(n_bits)
        for level in range(1, len(self._floors) + 1):
            byte_offsets = starts[candidates]
            all_set = np.ones(len(candidates), np.uint8)
            for bit in self._bits_of(keys[candidates], level, n_bits[candidates]):
                all_set &= filters.take(byte_offsets + (bit >> 3)) >> (
                    bit.astype(np.uint8) & 7
                )
            candidates = candidates.compress(all_set.view(bool))
            if not len(candidates):
                break
            levels[candidates] = level
        return levels
