"""Tests that the broadcast route data does not grow with the number of unpolled stops."""

import pytest
from pyspark.sql import DataFrame

from kerbclock.plans.catalog import QUERIES
from kerbclock.schemas import INPUT_TABLES
from kerbclock.session import session_settings
from tests.support.builders import record, make_route_row, write_parquet


def count_broadcast_rows(executed_df: DataFrame) -> int:
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "BroadcastExchange":
            total += node.metrics().apply("numOutputRows").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize("name", ["in_service_kpis", "in_service_snapshots"])
def test_service_hours_of_unpolled_stops_are_not_broadcast(
    spark, tmp_path_factory, name
):
    def run_query(num_unpolled: int) -> tuple[list, int]:
        data_dir = tmp_path_factory.mktemp("network")
        unpolled_rows = [
            {**make_route_row(), "bus_stop_code": f"other{i}"}
            for i in range(num_unpolled)
        ]
        for table, rows in {
            "arrivals": [record()],
            "bus_routes": [make_route_row(), *unpolled_rows],
        }.items():
            write_parquet(data_dir / f"{table}.parquet", rows, INPUT_TABLES[table])
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            result_df = QUERIES[name](spark, str(data_dir))
            return result_df.collect(), count_broadcast_rows(result_df)

    rows, broadcast_row_count = run_query(num_unpolled=0)
    assert len(rows) == 1 and broadcast_row_count > 0
    assert run_query(num_unpolled=500) == (rows, broadcast_row_count)
