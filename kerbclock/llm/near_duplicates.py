"""Group near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Use the index to find candidates: signatures that share a bucket. This rules out most documents.
3. Compare each candidate with one leader: the most central member of most of its buckets. This
   clusters even a very large group of near-duplicates with one comparison per member.
4. Join to find all remaining cross-cluster pairs within the Hamming radius.
5. Compute the connected components of the resulting edges to get the final groups.

Every edge is verified against the full shingle sets, so there are no false positives. With the
default index (radius 47, signature length 120), a pair with exactly 75% similarity is missed with
probability 0.0002, and a pair with 80% similarity with probability below one in a million.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import with_group_aggregates
from kerbclock.llm.batches import make_sliced_udf, iter_slices, to_utf8_bytes
from kerbclock.llm.columns import document_key, unique_column_name, with_struct_fields
from kerbclock.llm.hamming_join import MultiIndex
from kerbclock.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity, sketch_texts
from kerbclock.operators.components import connected_components
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize


def _find_candidates(
    docs: DataFrame, shingle_sets: DataFrame, index: MultiIndex
) -> DataFrame:
    """Return the shingle sets that share a bucket, with their shared bucket keys and a ``text``."""
    candidates = shingle_sets.join(materialize(index.shared_keys(shingle_sets)), "id")
    texts = docs.select(document_key().alias("document"), "text")
    return (
        candidates.join(texts, "document").drop("document").dropDuplicates(["set_id"])
    )


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each candidate with its most frequent bucket leader, excluding self-pairs."""
    postings = candidates.select("id", "crowd", F.explode("keys").alias("key"))
    leader = F.max(F.struct("crowd", "id"))["id"].alias("leader")
    with_leaders = with_group_aggregates(postings, "key", leader)
    pairs = with_leaders.groupBy("id").agg(
        F.mode("leader", deterministic=True).alias("other")
    )
    return pairs.filter("id != other")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["id_text"]):
                texts = (
                    to_utf8_bytes(batch[name][row_slice])
                    for name in ("id_text", "other_text")
                )
                is_similar = pa.array(map(similarity.holds, *texts), pa.bool_())
                yield batch[row_slice].select(["id", "other"]).filter(is_similar)

    for join_key in ("other", "id"):
        pairs = pairs.join(
            candidates.select("id", "text").toDF(join_key, f"{join_key}_text"), join_key
        )
    return materialize(pairs.mapInArrow(filter_similar_pairs, "id long, other long"))


def _build_edges(
    candidates: DataFrame, similarity: JaccardSimilarity, index: MultiIndex
) -> DataFrame:
    """Return a subset of the similarity graph's edges that preserves its connected components."""
    leader_edges = _verify_pairs(
        _pair_with_bucket_leaders(candidates), candidates, similarity
    )
    cluster_id = F.coalesce("other", "id").alias("family")
    members = candidates.join(leader_edges, "id", "left").select(
        "id", cluster_id, "keys", "signature", "parity", "n_shingles"
    )
    cross_cluster_pairs = index.close_pairs(members, screen=similarity.may_hold)
    return leader_edges.union(
        _verify_pairs(cross_cluster_pairs, candidates, similarity)
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    index: MultiIndex = MultiIndex(),
    bits: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``document`` per input row.

    ``component_id`` is the smallest id in the connected component and identifies the document to
    keep. ``document`` is the join key back to the input. Each signature value has ``bits`` bits
    (at most 16). A lower similarity threshold requires an index with a larger radius.

    Rows with a null text, no words or a null id have no edges and are kept. Rows with a null id
    also get a null component. Rows that share an id form a single node with the edges of all
    their texts. Texts are never truncated for comparison.
    """
    ship_library(docs.sparkSession)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, similarity.shingle_words, index.length, bits)

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("document"), F.col("text")
    )
    sketches = materialize(
        with_struct_fields(
            keyed_docs, make_sliced_udf(compute_sketches, SKETCH_SCHEMA)("text")
        ).drop("text")
    )
    shingle_sets = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id", "n_shingles", "signature", "parity")
        .agg(F.min(F.struct(F.col("doc_id").alias("id"), "document")).alias("first"))
        .select("set_id", "n_shingles", "signature", "parity", "first.*")
    )
    edges = _build_edges(
        materialize(_find_candidates(docs, shingle_sets, index)), similarity, index
    )
    components = connected_components(edges)
    groups = with_group_aggregates(
        components, "component", F.min("node").alias("smallest")
    )
    set_components = shingle_sets.join(
        groups, F.col("id") == F.col("node"), "left"
    ).select("set_id", F.coalesce("smallest", "id").alias("smallest"))
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("smallest", "doc_id"))
    return sketches.join(set_components, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "document",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates`, deduplicated by id and text."""
    join_key = unique_column_name(docs, "key")
    kept_keys = groups.filter("kept").select(F.col("document").alias(join_key))
    distinct_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_docs.join(kept_keys, join_key, "left_semi").drop(join_key)
