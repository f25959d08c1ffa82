"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node picks as its parent the lowest-hashed node among itself and its neighbours,
then merges into that parent's parent. The graph shrinks by a constant factor per pass regardless of
its diameter, so a chain of a million nodes takes about fourteen passes and the total work is a
small multiple of the first pass. High-degree nodes are reduced by partial aggregation, so their
neighbours are never paired or collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join
from kerbclock.sources.scratch import materialize, working_folder

# A high-degree node inherits its lowest neighbour's hash. Reusing the seed preserves that hash, so
# the remaining neighbours can all merge into it in one pass.
_PASSES_PER_SEED = 3


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the representative (``leader``) it merges into, at most two hops away."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("node", "neighbour")
    ]
    parents = edges.groupBy("node").agg(
        F.min(F.least(*candidates))["node"].alias("lowest")
    )
    return parents.join(
        repartition_for_skew_join(parents.toDF("lowest", "leader")), "lowest"
    ).drop("lowest")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints with their representatives and drop self-loops and duplicates."""
    for endpoint in ("node", "neighbour"):
        edges = edges.join(representatives.toDF(endpoint, "leader"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _label_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Contract until no edges remain, materializing each pass, then propagate the labels back."""
    edges = materialize(edges, scratch_dir)
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings) // _PASSES_PER_SEED),
            scratch_dir,
        )
        edges = materialize(_contract_edges(edges, representatives), scratch_dir)
        mappings.append(representatives)

    labels = edges.toDF("node", "component").limit(0)
    for representatives in reversed(mappings):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph, given as two columns of the same orderable type.

    Returns ``node`` and ``component``, which is a deterministically chosen node of the component.
    A node with no edge to another node is omitted, as it is its own component.
    """
    src_col, dst_col = edges.columns
    both_directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    ]
    non_loop_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    symmetric_edges = non_loop_edges.select(
        F.inline(F.array(*both_directions))
    ).distinct()
    with working_folder(edges.sparkSession) as scratch_dir:
        return materialize(_label_components(symmetric_edges, scratch_dir))


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the connected component of each row's ``node_col``."""
    labels = connected_components(edges).toDF(node_col, "component")
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
