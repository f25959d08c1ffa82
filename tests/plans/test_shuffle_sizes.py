"""Tests that the shuffle partition count scales with input size, even if the session's is low."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.operators import crowding, records, rollover, tracks
from kerbclock.plans import inputs
from kerbclock.plans.catalog import QUERIES
from kerbclock.session import session_settings
from tests.support.comparison import collect_sorted_column, get_executed_plan

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# AQE would otherwise coalesce all the small test partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
REQUIRED_PARTITIONS = 16

# The last step in which each query sorts all its polls.
SORTING_STEPS = {
    "arrival_parse_modes": (records, "surviving_buses"),
    "bus_departures": (tracks, "with_previous"),
    "bus_tracks": (tracks, "with_previous"),
    "crowding_episodes": (crowding, "with_previous"),
    "crowding_profile": (records, "surviving_buses"),
    "daily_kpis": (rollover, "with_previous"),
    "delay_along_route": (rollover, "with_previous"),
    "eta_drift_scores": (rollover, "with_previous"),
    "hourly_kpis": (rollover, "with_previous"),
    "in_service_kpis": (rollover, "with_previous"),
    "kpi_anomalies": (rollover, "with_previous"),
    "kpi_csv_export": (rollover, "with_previous"),
    "kpi_preview": (rollover, "with_previous"),
    "kpi_restatement_merge": (rollover, "with_previous"),
}


def scale_down_size_limits(monkeypatch: pytest.MonkeyPatch, df: DataFrame) -> None:
    """Lower the size limits so that ``df`` needs ``REQUIRED_PARTITIONS`` partitions."""
    records_per_partition = df.count() // REQUIRED_PARTITIONS + 1
    monkeypatch.setattr("kerbclock.sources.tables.MAX_SPLIT_BYTES", 1)
    monkeypatch.setattr(
        "kerbclock.sources.tables.RECORDS_PER_PARTITION", records_per_partition
    )


@pytest.mark.parametrize("name", SORTING_STEPS)
def test_sort_is_distributed_across_partitions_without_changing_results(
    spark, odd_data, monkeypatch, name
):
    expected = sorted(map(repr, QUERIES[name](spark, odd_data).collect()))
    original_step = getattr(*SORTING_STEPS[name])
    outputs = []

    def step_spy(*args, **kwargs) -> DataFrame:
        outputs.append(original_step(*args, **kwargs))
        return outputs[-1]

    monkeypatch.setattr(*SORTING_STEPS[name], step_spy)
    scale_down_size_limits(monkeypatch, inputs.load_arrivals(spark, odd_data))
    with session_settings(spark, {**NO_COALESCE_CONF, SHUFFLE_PARTITIONS_KEY: "1"}):
        assert sorted(map(repr, QUERIES[name](spark, odd_data).collect())) == expected
        # Hash every column so that the optimizer can't prune the step.
        by_partition = outputs[0].groupBy(F.spark_partition_id())
        partition_sizes = [
            row[1]
            for row in by_partition.agg(F.count("*"), F.max(F.hash("*"))).collect()
        ]
    assert (
        len(partition_sizes) == REQUIRED_PARTITIONS
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("setting", [SHUFFLE_PARTITIONS_KEY, INITIAL_PARTITIONS_KEY])
@pytest.mark.parametrize("given", [2, 3 * REQUIRED_PARTITIONS])
def test_partition_count_only_increases_and_caller_session_is_unchanged(
    spark, odd_data, monkeypatch, setting, given
):
    scale_down_size_limits(monkeypatch, inputs.load_arrivals(spark, odd_data))
    caller_conf = {
        SHUFFLE_PARTITIONS_KEY: str(REQUIRED_PARTITIONS),
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with session_settings(spark, {**caller_conf, setting: str(given)}):
        conf_before = spark.conf.getAll
        snapshots_df = inputs.load_snapshots(spark, odd_data)
        assert (
            f", {max(given, REQUIRED_PARTITIONS)}), ENSURE_REQUIREMENTS"
            in get_executed_plan(snapshots_df)
        )
        assert (snapshots_df.sparkSession is spark) == (given >= REQUIRED_PARTITIONS)
        assert collect_sorted_column(snapshots_df.limit(1), "current_timezone()") == [
            "Asia/Tokyo"
        ]
        assert spark.conf.getAll == conf_before
