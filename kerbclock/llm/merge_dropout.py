"""SentencePiece BPE merging with deterministic BPE-dropout (Provilkov et al., ACL 2020).

Each word has a priority queue of adjacent symbol pairs that form a vocabulary piece. The best-ranked
pair is popped (leftmost on ties) and either merged or permanently dropped, based on a keyed hash.
The hash depends only on the seed, document, position and piece, so results are independent of
batching. Short words are vectorized as the rows of a matrix; long words are processed one at a time
with a heap.
"""

import heapq

import numpy as np
import pandas as pd

from kerbclock.llm.batches import splitmix64_mix

MERGED = -1
UNKNOWN = -2
_NO_MERGE = np.iinfo(np.int64).max
_WIDTHS = (3, 5, 7, 9, 12, 16, 24, 40, 64, 128)
_MAX_BATCH_CELLS = 1 << 18
# Queue entries are bit-packed as (rank, position, piece id), so they sort by rank, then position.
_PIECE_BITS, _PLACE_BITS = 24, 8
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_RANK_SHIFT = _PIECE_BITS + _PLACE_BITS


class MergeTable:
    """Lookup table from a symbol pair to the rank and id of its merged piece."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        self.entries = {
            (ids[piece[:split]] << 32) + ids[piece[split:]]: ranks[piece_id]
            << _RANK_SHIFT
            | piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(self.entries), dtype="int64")
        self._values = np.array([*self.entries.values(), _NO_MERGE])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._pairs.get_indexer((left << 32) + right)]


def _dropout_mask(keys: np.ndarray, pieces: np.ndarray, dropout: float) -> np.ndarray:
    return splitmix64_mix(keys + pieces.view(np.uint64)) >> 11 < int(dropout * 2**53)


def _merge_rows(
    words: np.ndarray, keys: np.ndarray, table: MergeTable, dropout: float
) -> None:
    """Apply BPE merges to all rows in place. Every row must end with ``UNKNOWN``."""
    width = words.shape[1]
    symbols = words.reshape(-1)
    keys = keys.reshape(-1)
    prev_pos = np.arange(-1, symbols.size - 1)
    next_pos = np.arange(1, symbols.size + 1)
    position_bits = np.tile(np.arange(width) << _PIECE_BITS, len(words))
    entries = (
        np.append(table.look_up(symbols[:-1], symbols[1:]), _NO_MERGE) | position_bits
    )
    queues = entries.reshape(words.shape)
    rows = np.arange(len(words))
    while len(rows):
        pos = rows * width + queues.take(rows, axis=0).argmin(axis=1)
        best = entries[pos]
        pending = np.flatnonzero(best != _NO_MERGE)
        rows = rows[pending]
        pos = pos[pending]
        pieces = best[pending] & _PIECE_MASK
        entries[pos] = _NO_MERGE
        to_merge = np.flatnonzero(~_dropout_mask(keys[pos], pieces, dropout))
        pos, pieces = pos[to_merge], pieces[to_merge]
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        symbols[pos], symbols[removed], entries[removed] = pieces, MERGED, _NO_MERGE
        next_pos[pos], prev_pos[right] = right, pos
        entries[pos] = table.look_up(pieces, symbols[right]) | position_bits[pos]
        entries[left] = table.look_up(symbols[left], pieces) | position_bits[left]


def _merge_long_word(
    word: np.ndarray, keys: np.ndarray, table: MergeTable, dropout: float
) -> None:
    symbols = [*word.tolist(), UNKNOWN]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap: list[tuple[int, ...]] = []

    def push_candidate(pos: int, right: int) -> None:
        if entry := table.entries.get((symbols[pos] << 32) + symbols[right]):
            pair = (symbols[pos], symbols[right])
            heapq.heappush(
                heap, (entry >> _RANK_SHIFT, pos, right, pair, entry & _PIECE_MASK)
            )

    for pos in range(len(word) - 1):
        push_candidate(pos, pos + 1)
    while heap:
        _, pos, right, pair, piece = heapq.heappop(heap)
        is_current = pair == (symbols[pos], symbols[right])
        if (
            is_current
            and not _dropout_mask(keys[pos : pos + 1], np.array([piece]), dropout)[0]
        ):
            symbols[pos], symbols[right] = piece, MERGED
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos], pos)
            push_candidate(pos, next_pos[pos])
    word[:] = symbols[:-1]


def merge_words(
    symbols: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    table: MergeTable,
    dropout: float,
) -> None:
    """Apply BPE merges in place to the words beginning at ``starts``, given a random key per symbol.

    Each merged piece replaces its first symbol, and its remaining symbols are set to ``MERGED``.
    """
    lengths = np.diff(starts, append=len(symbols))
    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        bucket, n_rows = (
            np.flatnonzero((lengths > prev_width) & (lengths <= width)),
            _MAX_BATCH_CELLS // width,
        )
        for batch in (
            bucket[offset : offset + n_rows] for offset in range(0, len(bucket), n_rows)
        ):
            positions = starts[batch, None] + np.arange(width + 1)
            in_word = np.arange(width + 1) < lengths[batch, None]
            words = np.where(in_word, symbols.take(positions, mode="clip"), UNKNOWN)
            _merge_rows(words, keys.take(positions, mode="clip"), table, dropout)
            symbols[positions[in_word]] = words[in_word]
    for i in np.flatnonzero(lengths > _WIDTHS[-1]):
        word_slice = slice(starts[i], starts[i] + lengths[i])
        _merge_long_word(symbols[word_slice], keys[word_slice], table, dropout)
