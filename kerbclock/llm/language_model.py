"""Text scoring with a smoothed n-gram model whose counts are stored in log-frequency Bloom filters.

Texts are tokenised on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which
also serves as the context of its first word. Tokens are identified by 63-bit fingerprints.

Each order is interpolated with the next lower order using Witten-Bell smoothing,

    P(w | h) = (c(h w) + T(h) * P(w | shorter h)) / (c(h) + T(h)),

down to add-one unigrams. Each count c is read by repeatedly probing the filter. The number T(h) of
distinct words following a context is not stored; it is estimated from c(h) using Heaps' law.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.llm import batches
from kerbclock.llm.bloom_filter import BloomFilterConfig
from kerbclock.llm.ngram_store import (
    TEXT_BYTES_PER_SHARD,
    NgramCounts,
    NgramStore,
    build_store,
    partition_by_shard,
)
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 << 20
_WORD_TRANSLATION_TABLE = batches.make_translation_table(batches.WHITE_SPACE)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each token.

    Returns the keys (one row per order), a mask of the n-grams that stay within their text, and the
    token count of each text.
    """
    terminated = [
        text + b" " + batches.SENTINEL_WORD for text in batches.to_utf8_bytes(texts)
    ]
    words = batches.split_words(terminated, _WORD_TRANSLATION_TABLE)
    keys = np.empty((order, len(words.codes)), np.uint64)
    keys[0] = (batches.hash_words(words.distinct) | 1)[words.codes]
    for row in range(1, order):
        keys[row] = batches.extend(np.roll(keys[row - 1], 1), keys[0]) >> 1 << 1
    is_valid = (
        batches.positions_within_segments(words.per_text)
        >= np.arange(-1, order - 1)[:, None]
    )
    return keys, is_valid, words.per_text


@dataclass(frozen=True)
class SmoothingConfig:
    """The n-gram order and the Heaps' law parameters: T(h) = novelty * c(h) ** novelty_growth."""

    order: int = 2
    novelty: float = 8.0
    novelty_growth: float = 0.8


@dataclass(frozen=True)
class LanguageModel:
    store: NgramStore
    smoothing: SmoothingConfig


@dataclass(frozen=True)
class _Scorer:
    smoothing: SmoothingConfig
    design: BloomFilterConfig
    add_one_total: int

    def __call__(
        self, docs: pa.RecordBatch, lookup_counts: Callable[[np.ndarray], NgramCounts]
    ) -> pa.Table:
        keys, is_valid, n_tokens = _ngram_keys(docs["text"], self.smoothing.order)
        unique_keys, inverse = np.unique(keys[is_valid], return_inverse=True)
        stored_counts = lookup_counts(unique_keys)
        counts = np.zeros(keys.shape)
        counts[is_valid] = self.design.count_at(stored_counts.levels)[inverse]
        exact_counts = stored_counts.exact[inverse[: keys.shape[1]]]

        probability = (counts[0] + 1) / self.add_one_total
        for row in range(1, self.smoothing.order):
            context_counts = np.roll(counts[row - 1], 1) * is_valid[row]
            # An n-gram can't be more frequent than its prefix or suffix; this cap removes most false positives.
            counts[row] = np.minimum(
                counts[row], np.minimum(context_counts, counts[row - 1])
            )
            n_successors = (
                self.smoothing.novelty
                * np.maximum(context_counts, 1) ** self.smoothing.novelty_growth
            )
            probability = (counts[row] + n_successors * probability) / (
                context_counts + n_successors
            )

        doc_offsets = batches.lengths_to_offsets(n_tokens)[:-1]
        token_metrics = {
            "n_known": (exact_counts > 0).astype(np.int64),
            "base_score": np.log10((exact_counts + 1) / self.add_one_total),
            "score": np.log10(probability.clip(max=1)),
        }
        doc_totals = {
            name: np.add.reduceat(values, doc_offsets)
            for name, values in token_metrics.items()
        }
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": n_tokens, **doc_totals})


def train_language_model(
    docs: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    bloom_config: BloomFilterConfig = BloomFilterConfig(),
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a model by counting every n-gram. Nothing is pruned, so the filter grows with the corpus.

    A null text is treated as empty and contributes only its end token. Duplicate rows are each
    counted. A model trained on no rows has only the unknown token, with probability 1.
    """
    ship_library(docs.sparkSession)

    def extract_keys(texts: pa.Array) -> np.ndarray:
        keys, is_valid, _ = _ngram_keys(texts, smoothing.order)
        return keys[is_valid]

    return LanguageModel(
        build_store(docs, extract_keys, bloom_config, text_bytes_per_shard), smoothing
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score every input row, regardless of its id. Other input columns are dropped.

    Returns ``doc_id``, ``n_tokens``, the model's log10 probability ``score`` of the whole text and
    its ``perplexity``. As a baseline, ``n_known`` counts the tokens seen among the
    ``train_tokens``, and ``base_score`` is the log10 probability under exact add-one unigrams.

    Models up to ``max_broadcast_bytes`` are broadcast. For larger models, the lookup keys are
    shuffled to the shards instead. Both strategies give the same results.
    """
    ship_library(docs.sparkSession)
    store = model.store
    scorer = _Scorer(model.smoothing, store.design, store.n_tokens + store.n_words + 1)
    score_fn = (
        _score_with_broadcast
        if store.n_bytes <= max_broadcast_bytes
        else _score_with_shard_lookup
    )
    scores = score_fn(docs.select(F.col("doc_id").cast("long"), "text"), store, scorer)
    return scores.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{store.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _score_with_broadcast(
    docs: DataFrame, store: NgramStore, scorer: _Scorer
) -> DataFrame:
    broadcast_shards = store.broadcast()

    def score_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for row_slice in batches.iter_slices(batch["text"]):
                yield from scorer(
                    batch[row_slice], broadcast_shards.value.look_up
                ).to_batches()

    return docs.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_with_shard_lookup(
    docs: DataFrame, store: NgramStore, scorer: _Scorer
) -> DataFrame:
    """Score documents in blocks, with one lookup of deduplicated keys per block and shard."""
    n_shards = store.n_shards
    order = scorer.smoothing.order

    def split_into_blocks(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            offsets = [
                0,
                *(row_slice.stop for row_slice in batches.iter_slices(batch["text"])),
            ]
            yield pa.record_batch(
                {"docs": pa.ListArray.from_arrays(offsets, batch.to_struct_array())}
            )

    def build_requests(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for block_id, block_docs in zip(batch["block"], batch["docs"]):
                keys, is_valid, _ = _ngram_keys(block_docs.values.field("text"), order)
                unique_keys, _ = np.unique(keys[is_valid], return_counts=True)
                shards, offsets = partition_by_shard(unique_keys, n_shards)
                columns = [
                    pa.repeat(block_id, len(shards)),
                    shards,
                    batches.pack(unique_keys, offsets),
                ]
                yield pa.record_batch(columns, ["block", "shard", "keys"])

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by("shard")
        counts = NgramCounts(
            batches.unpack(block_responses["levels"], np.uint16),
            batches.unpack(block_responses["exact"], np.int64),
        )
        return scorer(
            pa.RecordBatch.from_struct_array(block["docs"][0].values), lambda _: counts
        )

    doc_arrays = docs.mapInArrow(
        split_into_blocks, "docs array<struct<doc_id long, text string>>"
    )
    blocks = materialize(
        doc_arrays.withColumn("block", F.monotonically_increasing_id())
    )
    responses = store.answer(
        blocks.mapInArrow(build_requests, "block long, shard int, keys binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
