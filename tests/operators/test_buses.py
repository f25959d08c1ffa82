"""Tests for per-bus operators: tracks, headways, transfers, speeds and trips."""

import random
from datetime import timedelta

import pytest

from kerbclock.operators import positions, tracks, trips
from kerbclock.operators.records import typed_records
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.operators.transfers import transfer_waits
from tests.support.builders import (
    make_arrivals_df,
    parse_time,
    make_service_route_rows,
    make_poll_records,
    record,
    routes,
)
from tests.support.comparison import assert_rows_equal, collect_sorted_rows
from tests.support.timetabled import simulate_stop_polls, add_dirty_records


def build_marked_snapshots(spark, *record_groups):
    return tracks.mark_departures(
        build_snapshots(make_arrivals_df(spark, *record_groups))
    )


def test_bus_number_is_stable_across_rank_changes_and_resets_after_gap(spark):
    polls = [
        make_poll_records("10:00", 2, 6),
        make_poll_records("10:02", 1, 5),
        make_poll_records("10:04", 4, 9),
        make_poll_records("10:30", 1),
    ]
    tracks_df = tracks.summarise_tracks(
        tracks.sightings(build_marked_snapshots(spark, *polls))
    )
    columns = ("stretch_no", "bus_no", "sightings", "slip_seconds", "arrived")
    assert collect_sorted_rows(tracks.format_tracks(tracks_df), *columns) == [
        (1, 1, 2, 60, True),
        (1, 2, 3, 120, False),
        (1, 3, 1, 0, False),
        (2, 1, 1, 0, True),
    ]


def test_uneven_headways_increase_expected_wait(spark):
    polls = simulate_stop_polls("10:00", 30, lambda now: [3, 7, 23, 60])
    regularity_df = tracks.headway_regularity(
        build_marked_snapshots(spark, polls), bunched_seconds=240
    )
    assert collect_sorted_rows(regularity_df, *regularity_df.columns[4:]) == [
        (2, 600, 960, 1, 408)
    ]


def test_transfer_waits_match_brute_force_search(spark):
    random_choice = random.Random(3).choice
    buses = [
        (
            f"10:{minute:02}",
            service,
            operator,
            rank,
            random_choice([-1, 0, 1, 1, 2, 3, 11, 12, 13, 50]),
        )
        for minute in range(40)
        for service in ["7", "70", "8", None][: 1 + minute % 4]
        for operator in ("NORTH", None)
        for rank in (1, 2)
    ]
    expected = []
    for time, service, operator, rank, eta in buses:
        if rank == 1 and service is not None and 0 <= eta <= 2:
            candidates = [
                (e, s)
                for t, s, _, _, e in buses
                if t == time and s not in (service, None)
            ]
            waits = sorted(((e - eta) * 60, s) for e, s in candidates if e >= eta)
            wait, connection = waits[0] if waits else (None, None)
            short_wait_count = sum(seconds <= 600 for seconds, _ in waits)
            expected.append(
                (
                    str(parse_time(time)),
                    service,
                    operator,
                    connection,
                    wait,
                    short_wait_count,
                )
            )

    rows = [
        record(t, e, service_no=s, operator=o, bus_rank=r) for t, s, o, r, e in buses
    ]
    actual_df = transfer_waits(typed_records(make_arrivals_df(spark, rows))).drop(
        "bus_stop_code"
    )
    assert_rows_equal(actual_df.collect(), expected)


def test_speed_uses_previous_position_of_same_bus(spark):
    previous_poll = [
        record("10:00", 1, latitude="5"),
        record("10:00", 8, bus_rank=2, latitude="1.30"),
    ]
    arrivals_df = make_arrivals_df(
        spark, previous_poll, [record("10:02", 6, latitude="1.31")]
    )
    speeds_df = positions.measure_speeds(
        build_snapshots(arrivals_df, with_position=True)
    )
    assert collect_sorted_rows(speeds_df, "speed_kmh", "plausible") == [
        (pytest.approx(33.358, abs=1e-3), True)
    ]


def test_reconstructs_trips_across_unobserved_stop(spark):
    rng = random.Random(5)
    stops = ["A", "B", "C", "D"]
    vehicle_arrivals = [
        [
            start + 5 * stop_index + rng.choice([-0.5, 0, 0.5, 1.5])
            for stop_index in range(len(stops))
        ]
        for start in range(5, 60, 12)
    ]
    polled_minutes = {"A": 90, "B": 90, "C": 32, "D": 90}
    records = []
    for stop, calls in zip(stops, zip(*vehicle_arrivals)):
        records += simulate_stop_polls(
            "10:00", polled_minutes[stop], lambda now: calls, bus_stop_code=stop
        )

    tracks_df = tracks.summarise_tracks(
        tracks.sightings(build_marked_snapshots(spark, add_dirty_records(records)))
    )
    calls = trips.reconstruct_trips(
        tracks_df, routes(spark, *make_service_route_rows("99", stops))
    )
    calls_by_trip = {}
    for trip_id, _, stop, time in collect_sorted_rows(
        calls, "trip_id", "call_no", "bus_stop_code", "arrived_at"
    ):
        calls_by_trip.setdefault(trip_id, []).append(
            (stop, (time - parse_time("10:00")) / timedelta(minutes=1))
        )
    assert sorted(calls_by_trip.values()) == [
        [
            (stop, minute)
            for stop, minute in zip(stops, arrival_minutes)
            if minute < polled_minutes[stop]
        ]
        for arrival_minutes in vehicle_arrivals
    ]
    legs_df = trips.running_times(calls)
    assert collect_sorted_rows(
        legs_df, "from_stop_code || to_stop_code", "trips", "scheduled_seconds"
    ) == [
        ("AB", 5, 300),
        ("BC", 2, 300),
        ("BD", 3, 600),
        ("CD", 2, 300),
    ]
