"""Cluster service days with k-means.

Centroids are initialised from the best single-feature quantile split. Lloyd's algorithm never
increases the sum of squared distances, so the result is at least as good as any such split and
needs no random seed. (MLlib's k-means does not accept initial centroids.) Each iteration is one
aggregation that returns a row per cluster.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once
from kerbclock.schemas import SERIES_KEY
from kerbclock.sources.scratch import materialize

FEATURES = (
    "avg_bus1_eta_minutes",
    "avg_delay_minutes",
    "pct_on_time",
    "pct_heavy_load",
    "pct_medium_load",
)

_CONVERGENCE_THRESHOLD = 0.02

Centroids = list[list[float]]


def _centroids_column(centroids: Centroids) -> Column:
    """Wrap centroids in a column that isn't constant-folded, so iterations reuse generated code."""
    return evaluate_once(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    )


def _squared_distance_sql(centroid_sql: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid_sql}[{i}], 2)" for i, name in enumerate(FEATURES)
    )


def _nearest_centroid(centroids_col: str, n_clusters: int) -> Column:
    """Return a struct of the ``squared`` distance and ``cluster`` index of the nearest centroid."""
    candidates = []
    for k in range(n_clusters):
        squared = _squared_distance_sql(f"get({centroids_col}, {k})")
        candidates.append(
            f"if({k} < size({centroids_col}), struct({squared} squared, {k} cluster), NULL)"
        )
    return F.expr(f"least({', '.join(candidates)})")


def _cluster_aggregates() -> list[Column]:
    """Return aggregates for a cluster's centroid (``mean``) and sum of squares (``scatter``)."""
    return [
        F.array(*map(F.avg, FEATURES)).alias("mean"),
        (F.count("*") * sum(map(F.var_pop, FEATURES))).alias("scatter"),
    ]


def _standardise(service_days: DataFrame) -> DataFrame:
    feature_stats = service_days.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in FEATURES)
    ).first()
    return service_days.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        }
    )


def _init_centroids_by_quantiles(points: DataFrame, n_clusters: int) -> Centroids:
    """Return the bucket means of the single-feature quantile split with the lowest total scatter."""
    probabilities = [k / n_clusters for k in range(1, n_clusters)]
    buckets = [
        F.expr(
            " + ".join(
                ["0", *(f"int({name} > {quantile!r}D)" for quantile in quantiles)]
            )
        )
        for name, quantiles in zip(
            FEATURES, points.approxQuantile(list(FEATURES), probabilities, 1e-4)
        )
    ]
    bucketed = points.select(
        "*", F.posexplode(F.array(*buckets)).alias("feature", "band")
    )
    groups_by_feature = defaultdict(list)
    for group in sorted(
        bucketed.groupBy("feature", "band").agg(*_cluster_aggregates()).collect()
    ):
        groups_by_feature[group.feature].append(group)
    best_split = min(
        groups_by_feature.values(),
        key=lambda groups: sum(g.scatter for g in groups),
        default=[],
    )
    return [group.mean for group in best_split]


def _reseed_empty_clusters(clusters: list[Row], n_clusters: int) -> Centroids:
    """Reseed empty clusters with the farthest points of the clusters with most nonzero scatter."""
    splittable = sorted(
        (c for c in clusters if c.scatter > 0), key=lambda c: -c.scatter
    )
    return [cluster.remotest for cluster in splittable[: n_clusters - len(clusters)]]


def _run_kmeans(
    points: DataFrame, means: Centroids, n_clusters: int
) -> tuple[Centroids, Centroids]:
    """Run k-means and return the centroids used for assignment and the resulting cluster means.

    Iteration stops once at most ``_CONVERGENCE_THRESHOLD`` of the rows change cluster. Every
    reassignment lowers the within-cluster sum of squares, so the loop terminates.
    """
    assignments = {
        "now": _nearest_centroid("means", n_clusters),
        "before": _nearest_centroid("centres", n_clusters),
    }
    aggregates = (
        *_cluster_aggregates(),
        F.count("*").alias("size"),
        F.expr("count_if(now.cluster != before.cluster)").alias("moved"),
        F.array(*(F.max_by(name, "now.squared") for name in FEATURES)).alias(
            "remotest"
        ),
    )
    centroids, means_match_centroids = [], False
    while True:
        clusters = sorted(
            points.withColumns(
                {
                    "means": _centroids_column(means),
                    "centres": _centroids_column(centroids),
                }
            )
            .withColumns(assignments)
            .groupBy("now.cluster")
            .agg(*aggregates)
            .collect()
        )
        n_reassigned = sum(c.moved for c in clusters)
        n_points = sum(c.size for c in clusters)
        if means_match_centroids and n_reassigned <= n_points * _CONVERGENCE_THRESHOLD:
            return centroids, means
        seeds = _reseed_empty_clusters(clusters, n_clusters)
        means_match_centroids = not seeds and len(clusters) == len(means)
        centroids = means
        means = [cluster.mean for cluster in clusters] + seeds


def cluster_service_days(daily_kpis: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Assign each daily KPI row a ``cluster_id`` and its ``distance`` from that cluster's mean.

    Features are standardised first. Rows with a null feature, such as the mean wait, are dropped.
    """
    if n_clusters < 2:
        raise ValueError("There must be at least two clusters")
    service_days = materialize(
        daily_kpis.select(*SERIES_KEY, *FEATURES).dropna(subset=list(FEATURES))
    )
    points = _standardise(service_days)
    centroids, means = _run_kmeans(
        points, _init_centroids_by_quantiles(points, n_clusters), n_clusters
    )
    distance = F.sqrt(F.expr(_squared_distance_sql("get(means, cluster_id)")))
    return (
        points.withColumns(
            {"centres": _centroids_column(centroids), "means": _centroids_column(means)}
        )
        .withColumn("cluster_id", _nearest_centroid("centres", n_clusters)["cluster"])
        .select(*SERIES_KEY, "cluster_id", distance.alias("distance"))
    )
