"""Helpers for processing Arrow batches of text on executors, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"
# This byte never occurs in valid UTF-8, so it can't collide with a real word.
SENTINEL_WORD = b"\xff"


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list column into row slices of about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of its input at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (func(values[row_slice]) for row_slice in iter_slices(values))

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, result_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_translation_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own segment, for concatenated segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of an array into one binary value."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    """Concatenate the segments produced by :func:`pack` into a flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: list[bytes]
    codes: np.ndarray  # each word's index into ``distinct``
    per_text: np.ndarray
    edges: (
        np.ndarray
    )  # each word's start and end byte offsets in the space-joined texts


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Tokenize texts on the separators of a table from :func:`make_translation_table`."""
    joined = np.frombuffer(b" ".join(texts).translate(translation_table), np.uint8)
    in_word = joined != ord(" ")
    spans = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)
    words = pack(
        joined[in_word], lengths_to_offsets(spans[:, 1] - spans[:, 0])
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    words_per_text = np.diff(np.searchsorted(spans[:, 0], text_starts))
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(vocabulary, words.indices.to_numpy(), words_per_text, spans)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return splitmix64_mix(prefix_hashes * 0x9E3779B97F4A7C15 + word_hashes)
