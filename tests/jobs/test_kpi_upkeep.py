"""Test that incremental KPI updates scale with new rows only and match a full recompute."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest

from kerbclock.jobs.kpi_upkeep import update_daily_kpis
from kerbclock.operators.kpis import daily_kpis
from kerbclock.schemas import KPI_INPUTS
from kerbclock.sources.stored_table import StoredTable
from kerbclock.sources.warehouse import Warehouse
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    make_arrivals_df,
    parse_time,
    make_df,
    make_poll_records,
    record,
)
from tests.support.comparison import assert_dataframes_equal, get_data_file_mtimes
from tests.support.failures import stopped_after_writing
from tests.support.timetabled import simulate_stop_polls, add_dirty_records


def ingest_records(spark, output, records):
    dated_records = [{**row, "date": row["fetch_timestamp"][:10]} for row in records]
    update_daily_kpis(
        Warehouse(spark, output), make_df(spark, dated_records, KPI_INPUTS)
    )


def assert_stored_kpis_match(spark, output, records):
    stored_kpis = Warehouse(spark, output).daily_kpis.read()
    assert_dataframes_equal(stored_kpis, daily_kpis(make_arrivals_df(spark, records)))


def test_in_order_batches_read_constant_number_of_rows(spark, output):
    original_read = StoredTable.read
    rows_read = []
    ingested = []

    def counting_read(table, partitions=None):
        df = original_read(table, partitions)
        rows_read[-1] += df.count()
        return df

    for i in range(20):
        overrides = {"source_file": "latest.json"} if i % 7 == 3 else {}
        batch = make_poll_records(
            parse_time("10:00") + timedelta(minutes=2 * i),
            i % 5,
            9 + i % 3,
            20,
            **overrides,
        )
        ingested += batch
        rows_read.append(0)
        with patch.object(StoredTable, "read", counting_read):
            ingest_records(spark, output, batch)
    assert set(rows_read[1:]) == {2}

    next_day_batch = make_poll_records(f"{NEXT_DAY} 06:00", 5)
    ingest_records(spark, output, next_day_batch)
    assert len(get_data_file_mtimes(f"{output}/kpi_inputs/date={DAY}")) == 1
    assert_stored_kpis_match(spark, output, ingested + next_day_batch)


def test_late_split_and_replayed_batches_match_full_recompute(spark, output):
    late = add_dirty_records(
        simulate_stop_polls("23:30", 60, lambda now: range(3, 99, 7))
    )
    on_time = simulate_stop_polls(
        "23:30", 60, lambda now: range(5, 99, 11), service_no="1"
    )
    random.Random(3).shuffle(late)
    for i in (0, 1, 1, 2):
        ingest_records(spark, output, late[i::3] + on_time[i * 31 : (i + 1) * 31])
    assert_stored_kpis_match(spark, output, late + on_time)


def test_current_batch_is_not_reread_from_log(spark, output):
    original_read = StoredTable.read
    logged_rows_read = []

    def counting_read(table, partitions=None):
        df = original_read(table, partitions)
        if table.path.endswith("/kpi_inputs"):
            logged_rows_read[-1] += df.count()
        return df

    first_batch = make_poll_records("10:00", 9, 15) + make_poll_records("10:04", 5, 11)
    late_batch = make_poll_records("10:02", 13, 14, 20)
    for batch in (first_batch, late_batch):
        logged_rows_read.append(0)
        with patch.object(StoredTable, "read", counting_read):
            ingest_records(spark, output, batch)
    assert logged_rows_read == [0, len(first_batch)]
    assert_stored_kpis_match(spark, output, first_batch + late_batch)


@pytest.mark.parametrize("stop_after", ["kpi_progress", "kpi_inputs"])
def test_retry_after_partial_write_counts_dirty_records_once(spark, output, stop_after):
    def make_dirty_records(time, eta):
        key_overrides = (
            {},
            {"service_no": None},
            {"operator": None},
            {"bus_stop_code": None},
        )
        # The unknown rank and the invalid timestamp are synthetic.
        invalid = [
            record(time, bus_rank=4),
            record(time, fetch_timestamp=f"{DAY} 25:00:00"),
        ]
        return (
            2 * [record(time, eta, load=None, **override) for override in key_overrides]
            + invalid
        )

    first_batch = make_dirty_records("10:00", 9)
    failed_batch = (
        make_dirty_records("10:04", 8)
        + make_dirty_records(f"{NEXT_DAY} 06:00", 5)
        + make_poll_records("09:58", 12)
    )
    late_batch = make_dirty_records("10:02", 13)
    ingest_records(spark, output, first_batch)
    with stopped_after_writing(stop_after):
        ingest_records(spark, output, failed_batch)
    for batch in (failed_batch, [], late_batch):
        ingest_records(spark, output, batch)
    assert_stored_kpis_match(spark, output, first_batch + failed_batch + late_batch)
