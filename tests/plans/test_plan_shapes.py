"""Tests for the physical plan properties that keep core queries fast on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.operators.kpis import daily_kpis
from kerbclock.operators.quality import duplicate_conflicts
from kerbclock.operators.service_hours import in_service_kpis
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.plans.catalog import QUERIES
from kerbclock.session import session_settings
from kerbclock.sources.scratch import materialize
from tests.support.builders import record, make_route_row
from tests.support.comparison import Result, get_executed_plan

NUM_TASKS = 4

EXPECTED_SHUFFLE_COUNTS = {
    "dedup_arrivals": 1,
    "snapshot_pivot": 1,
    "service_windows": 1,
    "daily_kpis": 2,
    "running_day_kpis": 2,
    "bus_tracks": 2,
    "transfer_waits": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_stages_reuse_partitioning(spark, odd_data, name):
    assert (
        get_executed_plan(QUERIES[name](spark, odd_data)).count("Exchange ")
        == EXPECTED_SHUFFLE_COUNTS[name]
    )


def test_daily_kpis_scan_once_with_filter_pushdown_and_column_pruning(spark, odd_data):
    (scan,) = re.findall(
        r"FileScan parquet .*",
        get_executed_plan(QUERIES["daily_kpis"](spark, odd_data)),
    )
    assert "PushedFilters: [In(bus_rank" in scan
    assert not re.search("latitude|longitude|monitored|landed_at", scan)


@pytest.mark.parametrize(
    "name", ["in_service_kpis", "missing_services", "delay_along_route"]
)
def test_routes_table_above_threshold_is_not_broadcast(spark, odd_data, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_executed_plan(QUERIES[name](spark, odd_data))


def test_route_calls_are_not_broadcast_regardless_of_file_size(spark, odd_data):
    assert "Broadcast" not in get_executed_plan(
        QUERIES["delay_along_route"](spark, odd_data)
    )


def _count_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _replicate_row(
    spark: SparkSession, num_rows: int, row: dict, **column_exprs: str
) -> DataFrame:
    """Replicate a row, overriding some columns with SQL expressions over a sequential ``id``.

    The result is materialized because the optimizer would fold constant columns out of join keys.
    """
    columns = {name: F.lit(value) for name, value in row.items()}
    columns |= {name: F.expr(sql).cast("string") for name, sql in column_exprs.items()}
    return materialize(
        spark.range(num_rows, numPartitions=NUM_TASKS).withColumns(columns).drop("id")
    )


def test_records_are_deduplicated_before_shuffle(spark):
    duplicates_df = _replicate_row(
        spark, 100_000, record(), source_file="id || '.json'"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert 0 < _count_shuffled_rows(daily_kpis(duplicates_df)) <= NUM_TASKS + 1


def _splits_skewed_partition(spark: SparkSession, df: DataFrame) -> bool:
    """Return whether AQE splits a skewed partition with low thresholds and auto-broadcast off."""
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        return "skew=true" in Result.of(df).plan


def test_service_hours_join_splits_skewed_stop_partition(spark):
    skewed_stop_expr = "if(id % 3 = 0, 0, id % 500)"
    arrivals_df = _replicate_row(
        spark, 6000, record(), bus_stop_code=skewed_stop_expr, service_no="id"
    )
    routes_df = _replicate_row(spark, 500, make_route_row(), bus_stop_code="id")
    assert _splits_skewed_partition(
        spark, in_service_kpis(build_snapshots(arrivals_df), routes_df)
    )


def test_duplicate_audit_splits_skewed_partition(spark):
    column_exprs = {
        "service_no": "if(id % 3 = 0, 0, id)",
        "source_file": "md5(string(id))",
    }
    assert _splits_skewed_partition(
        spark,
        duplicate_conflicts(_replicate_row(spark, 6000, record(), **column_exprs)),
    )


def test_unique_records_are_shuffled_only_as_hashes(spark):
    num_rows = 20_000
    arrivals_df = _replicate_row(
        spark, num_rows, record(), service_no="if(id < 100, id div 2, id)"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        conflicts_df = duplicate_conflicts(arrivals_df)
        assert 0 < _count_shuffled_rows(conflicts_df) < 1.05 * num_rows
        assert [row.copies for row in conflicts_df.collect()] == [2] * 50
