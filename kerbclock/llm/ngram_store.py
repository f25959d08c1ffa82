"""Corpus n-gram counts, stored as a table of log-frequency Bloom filters.

N-grams are encoded as 64-bit keys: odd for unigrams and even for higher orders. Keys are
range-partitioned into enough shards to keep each one small. Each shard stores a Bloom filter of
its keys and exact counts for its unigrams.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.llm.batches import lengths_to_offsets, pack, iter_slices, unpack
from kerbclock.llm.bloom_filter import BloomFilterConfig
from kerbclock.sources.scratch import materialize

TEXT_BYTES_PER_SHARD = 1 << 22
_COUNTING_SLICE_BYTES = 1 << 22
_SHARD_SCHEMA = (
    "shard int, filter binary, words binary, counts binary, n_words long, n_tokens long"
)


class NgramCounts(NamedTuple):
    """Lookup results for a batch of n-gram keys."""

    levels: np.ndarray  # log-frequency levels from the Bloom filter
    exact: np.ndarray  # exact unigram counts; 0 for higher-order n-grams


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (((keys >> 32) * n_shards) >> 32).astype(np.int32)


def partition_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and the offsets of the shard boundaries in ``sorted_keys``."""
    shard_ids, starts = np.unique(
        get_shard_ids(sorted_keys, n_shards), return_index=True
    )
    return shard_ids, np.append(starts, len(sorted_keys))


class LoadedShards:
    """A contiguous range of shards in memory, built from sorted rows. Empty shards have no row."""

    def __init__(
        self,
        config: BloomFilterConfig,
        n_shards: int,
        shard_ids: range,
        rows: Iterable[Mapping],
    ):
        self._design = config
        self._n_shards = n_shards
        self._first = shard_ids.start
        filters = bytearray()
        words = bytearray()
        counts = bytearray()
        sizes = {}
        for row in rows:
            filters += row["filter"]
            words += row["words"]
            counts += row["counts"]
            sizes[row["shard"]] = len(row["filter"])
        self._offsets = lengths_to_offsets(
            [sizes.get(shard_id, 0) for shard_id in shard_ids]
        )
        self._filters = np.frombuffer(filters, np.uint8)
        self._words = np.frombuffer(words, np.uint64)
        counts_int64 = np.frombuffer(counts, np.int64)
        self._counts = counts_int64.astype(
            np.min_scalar_type(counts_int64.max(initial=0))
        )

    def look_up(self, keys: np.ndarray) -> NgramCounts:
        shard_indices = get_shard_ids(keys, self._n_shards) - self._first
        starts = self._offsets[shard_indices]
        ends = self._offsets[shard_indices + 1]
        levels = self._design.probe(self._filters, starts, ends, keys)
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self._words):
            unigram_hits = np.flatnonzero((keys & 1 == 1) & (levels > 0))
            pos = np.searchsorted(self._words, keys[unigram_hits]).clip(
                max=len(self._words) - 1
            )
            exact_counts[unigram_hits] = np.where(
                self._words[pos] == keys[unigram_hits], self._counts[pos], 0
            )
        return NgramCounts(levels, exact_counts)


@dataclass(frozen=True)
class NgramStore:
    shards: DataFrame
    design: BloomFilterConfig
    n_shards: int
    n_tokens: int
    n_words: int  # vocabulary size
    n_bytes: int

    def broadcast(self) -> Broadcast:
        """Broadcast all shards as one :class:`LoadedShards`. Callers must check ``n_bytes`` first."""
        rows = self.shards.sort("shard").toLocalIterator()
        loaded = LoadedShards(self.design, self.n_shards, range(self.n_shards), rows)
        return self.shards.sparkSession.sparkContext.broadcast(loaded)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up keys by co-partitioning requests and shards, for stores too large to broadcast.

        Takes ``block``, ``shard`` and packed ``keys``; returns the first two with packed ``levels``
        and ``exact``. Each shard row sorts before its requests, so the requests can be streamed.
        """
        config, n_shards = self.design, self.n_shards

        def look_up_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_shard_id, loaded = None, None
            for batch in batches:
                shard_ids, starts = np.unique(batch["shard"], return_index=True)
                for shard_id, bounds in zip(
                    shard_ids.tolist(), pairwise([*starts, len(batch)])
                ):
                    rows = batch[slice(*bounds)]
                    n_shard_rows = rows["block"].null_count
                    if shard_id != current_shard_id:
                        current_shard_id = shard_id
                        shard_rows = rows[:n_shard_rows].to_pylist()
                        loaded = LoadedShards(
                            config, n_shards, range(shard_id, shard_id + 1), shard_rows
                        )
                    yield _look_up_batch(loaded, rows[n_shard_rows:])

        combined = self.shards.unionByName(requests, allowMissingColumns=True)
        partitioned = combined.repartition("shard").sortWithinPartitions(
            "shard", "block"
        )
        return partitioned.mapInArrow(
            look_up_partition, "block long, shard int, levels binary, exact binary"
        )


def _look_up_batch(loaded: LoadedShards, requests: pa.RecordBatch) -> pa.RecordBatch:
    offsets = lengths_to_offsets(
        [len(keys) // 8 for keys in requests["keys"].to_pylist()]
    )
    counts = loaded.look_up(unpack(requests["keys"], np.uint64))
    packed = {name: pack(values, offsets) for name, values in counts._asdict().items()}
    return pa.record_batch(
        {"block": requests["block"], "shard": requests["shard"], **packed}
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def build_store(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    config: BloomFilterConfig,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramStore:
    """Count the n-gram keys returned by ``extract_keys`` and materialize the shards as a table.

    Counts are pre-aggregated before the shuffle and merged incrementally after it, so even a hot
    key produces only one entry per text slice, and a task holds only its shard's distinct keys.
    """
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + text_bytes // text_bytes_per_shard

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _COUNTING_SLICE_BYTES):
                keys, counts = np.unique(
                    extract_keys(batch["text"][row_slice]), return_counts=True
                )
                shard_ids, offsets = partition_by_shard(keys, n_shards)
                packed = [pack(keys, offsets), pack(counts.astype(np.uint32), offsets)]
                yield pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            keys, counts = _sum_by_key(
                np.concatenate([keys, unpack(batch["keys"], np.uint64)]),
                np.concatenate([counts, unpack(batch["counts"], np.uint32)]),
            )
        is_unigram = keys & 1 == 1
        row = {
            "shard": key[0],
            "filter": config.build(keys, counts),
            "words": keys[is_unigram].tobytes(),
            "counts": counts[is_unigram].tobytes(),
            "n_words": int(is_unigram.sum()),
            "n_tokens": int(counts[is_unigram].sum()),
        }
        yield pa.RecordBatch.from_pylist([row])

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard int, keys binary, counts binary"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    totals = shards.selectExpr(
        "sum(n_tokens)",
        "sum(n_words)",
        "sum(length(filter) + length(words) + length(counts))",
    )
    return NgramStore(
        shards, config, n_shards, *(total or 0 for total in totals.first())
    )
