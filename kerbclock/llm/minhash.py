"""MinHash sketches and exact Jaccard comparison of word shingle sets.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the
shingle size produces a single shingle containing all its words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from kerbclock.llm import batches

SKETCH_SCHEMA = (
    "struct<n_shingles long, set_id binary, signature array<short>, parity array<long>>"
)
_WORD_TRANSLATION_TABLE = batches.make_translation_table(batches.WHITE_SPACE)
_PARITY_BITS = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    def holds(self, left: bytes, right: bytes) -> bool:
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        n_shared = len(left_set & right_set)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left_set) + len(right_set) - n_shared
        )

    def may_hold(
        self, sketches: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Prefilter pairs without false negatives, using the bitmap filter (Sandes et al., 2020).

        A shared shingle flips the same parity bit in both bitmaps, so their Hamming distance is a
        lower bound on the size of the sets' symmetric difference.
        """
        sizes = sketches.field("n_shingles").to_numpy()
        parity = sketches.field("parity").flatten().to_numpy().view(np.uint64)
        parity = parity.reshape(len(sizes), -1)
        min_diff = np.bitwise_count(parity[left] ^ parity[right]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(min_diff, abs(sizes[left] - sizes[right]))
        return (100 + self.percent) * min_diff <= (100 - self.percent) * (
            sizes[left] + sizes[right]
        )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    padding = (b" " + batches.SENTINEL_WORD) * (width - 1)
    words = batches.split_words(
        [text + padding for text in batches.to_utf8_bytes(texts)],
        _WORD_TRANSLATION_TABLE,
    )
    shingles = word_hashes = batches.hash_words(words.distinct)[words.codes]
    for offset in range(1, width):
        shingles = batches.extend(shingles[:-1], word_hashes[offset:])
    sets = []
    for start, end in pairwise(batches.lengths_to_offsets(words.per_text).tolist()):
        n_words = end - start - (width - 1)
        hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _signatures(sets: list[np.ndarray], length: int, bits: int) -> np.ndarray:
    """Compute b-bit MinHash signatures using ``length`` permutations (Li and König, 2010)."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = batches.lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = np.concatenate(sets).astype(np.uint32)
    multipliers = (
        batches.splitmix64_mix(np.arange(1, length + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((length, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, multipliers):
        row[sizes > 0] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return (min_hashes.T & ((1 << bits) - 1)).astype(np.int16)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount(
        (shingles % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
    )
    return np.packbits(counts & 1 == 1).view(np.int64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sketch_texts(
    texts: pa.Array, shingle_words: int, length: int, bits: int
) -> pa.StructArray:
    """Return a ``SKETCH_SCHEMA`` struct per text. Identical shingle sets share a ``set_id``."""
    sets = _shingle_sets(texts, shingle_words)
    fields = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "set_id": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "signature": _matrix_to_list_array(_signatures(sets, length, bits)),
        "parity": _matrix_to_list_array(
            np.stack([_parity_bitmap(shingles) for shingles in sets])
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
