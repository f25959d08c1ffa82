"""Tests that repartitioning arrival records into smaller tasks does not change query results."""

import pytest
from pyspark.sql import functions as F

from kerbclock.plans import inputs
from kerbclock.plans.catalog import QUERIES
from tests.support.comparison import collect_sorted_column

SORTING_QUERIES = [
    "arrival_minutes",
    "arrival_parse_modes",
    "bus_departures",
    "crowding_episodes",
    "crowding_profile",
    "daily_kpis",
    "delay_along_route",
    "eta_drift_scores",
    "hourly_kpis",
    "in_service_kpis",
    "kpi_anomalies",
    "kpi_csv_export",
    "kpi_preview",
    "kpi_restatement_merge",
    "bus_tracks",
]


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_smaller_partitions_do_not_change_results(spark, odd_data, monkeypatch, name):
    expected = sorted(map(repr, QUERIES[name](spark, odd_data).collect()))
    max_task_rows = inputs.load_arrivals(spark, odd_data).count() // 4
    monkeypatch.setattr("kerbclock.sources.tables.MAX_SPLIT_BYTES", 1)
    monkeypatch.setattr("kerbclock.frames.MAX_TASK_ROWS", max_task_rows)

    partition_sizes_df = (
        inputs.load_arrivals(spark, odd_data).groupBy(F.spark_partition_id()).count()
    )
    assert max(collect_sorted_column(partition_sizes_df, "count")) <= max_task_rows
    assert sorted(map(repr, QUERIES[name](spark, odd_data).collect())) == expected
