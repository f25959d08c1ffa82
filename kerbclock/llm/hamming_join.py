"""Hamming-distance similarity self-join using multi-index hashing (Norouzi et al., 2012).

Each signature is split into m chunks. If two signatures differ in fewer than m * (e + 1) positions,
then by the pigeonhole principle some chunk differs in at most e. Indexing each chunk once for every
choice of e masked positions therefore guarantees that every pair within that radius shares a bucket.

Buckets are split into tiles of bounded size, so even a heavily skewed bucket is spread across
tasks. Pairs that the caller has already assigned to the same family are skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join

# Takes a tile's members and the left and right indices of candidate pairs; returns which to keep.
CandidateFilter = Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]

_PATTERN_BITS = 12
_STRIP_ROWS = 32


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing over ``signature`` columns (arrays of ``length`` small integers)."""

    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    tile_side: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "A chunk must be longer than the number of errors allowed in it"
            )
        if len(self.patterns) > 1 << _PATTERN_BITS:
            raise ValueError(
                "Too many keys per signature: allow fewer errors in more chunks"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def patterns(self) -> np.ndarray:
        """The signature positions that must match, with one row per bucket key."""
        chunks = np.arange(self.length).reshape(self.chunks, -1)
        n_positions = self.chunk_length - self.chunk_errors
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(chunk, n_positions)
            ]
        )

    def shared_keys(self, signatures: DataFrame) -> DataFrame:
        """Return each colliding ``id``, its shared bucket ``keys`` and their total size, ``crowd``."""
        patterns_sql = ", ".join(
            f"array({', '.join(map(str, positions))})" for positions in self.patterns
        )
        exploded = signatures.selectExpr(
            "id", "signature", f"posexplode(array({patterns_sql})) AS (pattern, places)"
        )
        symbols_sql = ", ".join(
            f"signature[places[{i}]]" for i in range(self.patterns.shape[1])
        )
        postings = exploded.selectExpr(
            "id",
            f"shiftleft(xxhash64({symbols_sql}), {_PATTERN_BITS}) | pattern AS key",
        )
        buckets = repartition_for_skew_join(
            postings.groupBy("key").count().filter("count > 1")
        )
        return (
            postings.join(buckets, "key")
            .groupBy("id")
            .agg(F.collect_set("key").alias("keys"), F.sum("count").alias("crowd"))
        )

    def close_pairs(
        self, members: DataFrame, screen: CandidateFilter | None = None
    ) -> DataFrame:
        """Return each cross-family pair (``id``, ``other``) within the radius exactly once.

        ``members`` must have an ``id``, a ``signature``, the ``keys`` from :meth:`shared_keys` and
        an integer ``family``. Any other columns are passed through to the ``screen`` filter.
        """

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pattern_ids = batch["key"].to_numpy() & ((1 << _PATTERN_BITS) - 1)
                for pattern_id, tile in zip(pattern_ids, batch["members"]):
                    yield from self._search_tile(pattern_id, tile.values, screen)

        return self._tiles(members).mapInArrow(search_batches, "id long, other long")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each multi-family bucket into blocks, and pair the blocks into tiles.

        Members outside the bucket's largest family go to the lowest-numbered blocks, which are
        paired with every block. The largest family's blocks are never paired with each other, so
        the cost is linear in that family's size.
        """
        postings = members.withColumn("key", F.explode("keys")).drop("keys")
        family_counts = postings.groupBy("key", "family").count()
        buckets = family_counts.groupBy("key").agg(
            F.max(F.struct("count", "family"))["family"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / self.tile_side).alias("n_outer"),
            F.ceil(F.max("count") / self.tile_side).alias("n_inner"),
        )
        block = F.expr("""CASE WHEN family != largest THEN pmod(xxhash64(id), n_outer)
                    ELSE n_outer + pmod(xxhash64(id), n_inner) END""")
        max_partner_block = F.expr("n_outer - 1 + if(family != largest, n_inner, 0)")
        replicated = (
            postings.join(
                repartition_for_skew_join(buckets.filter("n_outer > 0")), "key"
            )
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner_block)))
        )
        member = F.struct("block", *postings.drop("key").columns)
        block_pair = [
            F.expr("least(block, partner) AS low"),
            F.expr("greatest(block, partner) AS high"),
        ]
        tiles = replicated.groupBy("key", *block_pair).agg(
            F.collect_list(member).alias("members")
        )
        has_both_blocks = (
            "array_min(members.block) = low AND array_max(members.block) = high"
        )
        return tiles.filter(f"size(members) > 1 AND {has_both_blocks}").select(
            "key", "members"
        )

    def _search_tile(
        self, pattern_id: int, members: pa.StructArray, screen: CandidateFilter | None
    ) -> Iterator[pa.RecordBatch]:
        ids, families, blocks = (
            members.field(name).to_numpy() for name in ("id", "family", "block")
        )
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(ids), -1)
        )
        rows, columns = (
            np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
        )
        for start in range(0, len(rows), _STRIP_ROWS):
            strip = rows[start : start + _STRIP_ROWS, None]
            mismatches = signatures[strip] != signatures[columns]
            is_candidate = (mismatches.sum(axis=2, dtype=np.uint16) <= self.radius) & (
                (families[strip] != families[columns])
                & ((blocks[strip] != blocks[columns]) | (strip < columns))
            )
            row_idx, col_idx = np.nonzero(is_candidate)
            if screen and len(row_idx):
                keep_mask = screen(members, strip[row_idx, 0], columns[col_idx])
                row_idx = row_idx[keep_mask]
                col_idx = col_idx[keep_mask]
            if len(row_idx):
                # A pair can share many buckets. Deduplicate by emitting it only for its first matching pattern.
                pattern_matches = ~mismatches[row_idx, col_idx][
                    :, self.patterns[: pattern_id + 1]
                ].any(axis=2)
                is_first_match = pattern_matches[:, -1] & ~pattern_matches[:, :-1].any(
                    axis=1
                )
                if is_first_match.any():
                    pairs = [
                        ids[strip[row_idx[is_first_match], 0]],
                        ids[columns[col_idx[is_first_match]]],
                    ]
                    yield pa.record_batch(pairs, ["id", "other"])
