"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

Without dropout the ids match SentencePiece's, with one exception: SentencePiece converts a literal
U+2581, its space marker, to a space. This module encodes that character with byte fallback.
"""

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbclock.frames import evaluate_once
from kerbclock.llm import batches
from kerbclock.llm.merge_dropout import MERGED, UNKNOWN, MergeTable, merge_words
from kerbclock.shipping import ship_library

_SPACE_MARKER = "▁"
_CROSS_WORD_PATTERN = re.compile("[^ ] ")
_SAMPLE_TEXT = " Two  spaces,\ta ﬁne ligature, unbelievably long words: 1234 𓀀\n"
_ENCODING_SLICE_BYTES = 1 << 19


class PieceCodec:
    """Codec for a BPE model with byte fallback, a leading space and no other text normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=str(model_file))
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._merges = MergeTable(
            vocab, [model.get_score(piece_id) for piece_id in all_ids]
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        self._character_ids = np.full(sys.maxunicode + 1, UNKNOWN, np.int32)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([b]) for b, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in all_ids]
        )

        encoded = self.encode(
            pa.array([_SAMPLE_TEXT]), np.zeros(1, np.uint64), dropout=0.0
        )
        matches_reference = encoded.to_pylist() == [model.encode(_SAMPLE_TEXT)]
        lossless = self.decode(encoded).to_pylist() == [_SAMPLE_TEXT]
        if not (matches_reference and lossless) or any(
            map(_CROSS_WORD_PATTERN.search, vocab)
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback that doesn't normalise text"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode texts as token ids, given one random unsigned 64-bit key per text."""
        prefixed = [text and b" " + text for text in batches.to_utf8_bytes(texts)]
        joined = b"".join(prefixed)
        data = np.frombuffer(joined, np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_byte_offsets = batches.lengths_to_offsets([len(text) for text in prefixed])
        text_starts = np.searchsorted(char_offsets, text_byte_offsets)

        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        symbols = self._character_ids[code_points].astype(np.int64)
        is_space = code_points == ord(" ")
        is_word_start = (is_space & ~np.roll(is_space, 1)) | (symbols == UNKNOWN)
        is_word_start[text_starts[text_starts < len(symbols)]] = True
        lengths = np.diff(text_starts)
        positions = batches.positions_within_segments(lengths).view(np.uint64)
        symbol_keys = np.repeat(keys, lengths) + (positions << 32)
        merge_words(
            symbols, symbol_keys, np.flatnonzero(is_word_start), self._merges, dropout
        )

        ids_by_offset = np.full(len(data), MERGED, np.int32)
        ids_by_offset[char_offsets] = symbols
        needs_fallback = np.repeat(
            symbols == UNKNOWN, np.diff(char_offsets, append=len(data))
        )
        ids_by_offset[needs_fallback] = self._byte_ids[data[needs_fallback]]
        token_starts = np.flatnonzero(ids_by_offset != MERGED)
        offsets = pa.array(np.searchsorted(token_starts, text_byte_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, ids_by_offset[token_starts], mask=texts.is_null()
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        offsets = batches.lengths_to_offsets(
            encoded.value_lengths().fill_null(0).to_numpy()
        )
        piece_bytes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            self._spellings.take(valid_ids),
            mask=encoded.is_null(),
        )
        texts = [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in pc.binary_join(piece_bytes, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


class SentencePieceTokenizer:
    """Column functions for one model. The broadcast size is bounded by the vocabulary size."""

    def __init__(self, spark: SparkSession, model_file: str):
        ship_library(spark)
        self._codec = spark.sparkContext.broadcast(PieceCodec(model_file))

    def encode(
        self, text: Column, key: Column, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode the full text, skipping each candidate merge with probability ``dropout``.

        The ids are deterministic for a given text, key and seed, regardless of partitioning; change
        the seed for each epoch. Null text returns null and empty text returns an empty array. Null
        keys are allowed.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")
        codec = self._codec

        @F.arrow_udf("array<int>")
        def encode_pieces(
            batch_iter: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, keys in batch_iter:
                unsigned_keys = keys.to_numpy().view(np.uint64)
                for row_slice in batches.iter_slices(texts, _ENCODING_SLICE_BYTES):
                    yield codec.value.encode(
                        texts[row_slice], unsigned_keys[row_slice], dropout
                    )

        return encode_pieces(F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids, returning null if it is null or contains an invalid id.

        Control ids decode to an empty string, and invalid UTF-8 bytes decode to U+FFFD.
        """
        codec = self._codec

        def decode_pieces(encoded: pa.Array) -> pa.Array:
            return codec.value.decode(encoded)

        return batches.make_sliced_udf(decode_pieces, "string")(ids)


def encode_documents(
    docs: DataFrame,
    tokenizer: SentencePieceTokenizer,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add ``token_ids``, with dropout keyed by ``doc_id``, and ``n_tokens`` (0 for null text).

    Duplicate rows get the same token ids. The same text under a different ``doc_id`` gets an
    independently sampled segmentation.
    """
    ids = tokenizer.encode(F.col("text"), F.col("doc_id"), dropout, seed)
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return docs.withColumn("token_ids", evaluate_once(ids)).withColumn(
        "n_tokens", n_tokens
    )
