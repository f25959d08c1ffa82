"""Incremental KPI state: one row per series, from which its KPIs can be computed and updated.

The row holds the partial aggregates, the last snapshot (to match the next one against) and the
distinct file count. File names normally increase with time, so files up to the last poll's expected
name are only counted, as *closed*. The few beyond it stay *open*: listed by name for deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import join_null_safe
from kerbclock.functions.clock import poll_file_name
from kerbclock.operators.kpis import (
    PARTIAL_AGGREGATE_NAMES,
    measures,
    merge_partial_aggregates,
    partial_aggregates,
)
from kerbclock.operators.rollover import score_snapshots
from kerbclock.schemas import RANKS, SERIES_KEY

LAST_SNAPSHOT = ("fetch_second", *(f"eta{k}" for k in RANKS))


def find_out_of_order_series(progress: DataFrame, records: DataFrame) -> DataFrame:
    """Return the keys of series with valid records at or before the last poll, by time or file name."""
    earliest = records.groupBy(*SERIES_KEY).agg(
        F.min("fetch_second").alias("first_second"),
        F.min("source_file").alias("first_file"),
    )
    is_out_of_order = (F.col("first_second") <= F.col("fetch_second")) | (
        F.col("first_file") <= poll_file_name("fetch_second")
    )
    return (
        join_null_safe(progress, earliest, SERIES_KEY)
        .filter(is_out_of_order)
        .select(*SERIES_KEY)
    )


def update_progress(progress: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into the state of all series.

    The snapshots must not be out of order; see :func:`find_out_of_order_series`.
    """
    prev_snapshots = progress.select(*SERIES_KEY, *LAST_SNAPSHOT)
    scored = score_snapshots(
        snapshots.unionByName(prev_snapshots, allowMissingColumns=True)
    )
    latest = F.max(F.struct("fetch_second", "source_file", *LAST_SNAPSHOT[1:])).alias(
        "last"
    )
    increments = (
        scored.filter("source_file IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            *partial_aggregates(),
            latest,
            F.collect_set("source_file").alias("open_files"),
        )
        .select(
            *SERIES_KEY,
            *PARTIAL_AGGREGATE_NAMES,
            "last.*",
            "open_files",
            F.lit(0).alias("closed_files"),
        )
    )
    merged = (
        progress.unionByName(increments.drop("source_file"))
        .groupBy(*SERIES_KEY)
        .agg(
            *merge_partial_aggregates(),
            F.max(F.struct(*LAST_SNAPSHOT)).alias("last"),
            F.sum("closed_files").alias("closed_before"),
            F.array_distinct(F.flatten(F.collect_list("open_files"))).alias("files"),
        )
        .withColumn("usual_name", poll_file_name("last.fetch_second"))
    )
    return merged.withColumn(
        "open_files", F.expr("filter(files, f -> f > usual_name)")
    ).selectExpr(
        *SERIES_KEY,
        *PARTIAL_AGGREGATE_NAMES,
        "last.*",
        "closed_before + size(files) - size(open_files) AS closed_files",
        "open_files",
    )


def kpis_from_progress(progress: DataFrame) -> DataFrame:
    with_counts = progress.withColumn(
        "num_snapshots", F.expr("closed_files + size(open_files)")
    )
    return with_counts.select(*SERIES_KEY, *measures())
