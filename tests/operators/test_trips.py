"""Tests that compare reconstructed trips with ground-truth stop calls."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from kerbclock.operators import tracks, trips
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.operators.trip_linking import StopCall, number_trips
from tests.support.builders import (
    make_arrivals_df,
    parse_time,
    make_service_route_rows,
    routes,
)
from tests.support.timetabled import simulate_stop_polls

START_TIME = "23:00"
# Service -> (stops in each direction, departure times in minutes after START_TIME).
SERVICES = {
    "loop": (["ABCDA"], range(5, 50, 13)),
    "there and back": (["ABCD", "DEFG"], range(5, 25, 9)),
    "midnight": (["ABCDE"], range(36, 70, 7)),
    "missed stops": (["ABCDEF"], range(5, 35, 9)),
    "bunched": (["ABCD"], [5, 8, 11, 30, 33]),
}
POLLED_MINUTES = {("missed stops", stop): 22 for stop in "CD"}


def ground_truth_calls(service):
    """Return each vehicle's (stop, minute) calls, assuming no layover at a terminus."""
    (outbound, *return_legs), departures = SERVICES[service]
    stops = outbound + "".join(leg[1:] for leg in return_legs)
    rng = random.Random(service)
    return [
        [
            (stop, start + 5 * i + rng.choice([0.25, 0.5, 1]))
            for i, stop in enumerate(stops)
        ]
        for start in departures
    ]


def was_polled(service, stop, minute):
    return minute - 3 <= POLLED_MINUTES.get((service, stop), 120)


@pytest.fixture(scope="module")
def reconstructed(spark):
    records, route_rows = [], []
    for service, (directions, _) in SERVICES.items():
        for direction, stops in enumerate(directions, 1):
            route_rows += make_service_route_rows(service, stops, direction=direction)
        for stop in set("".join(directions)):
            arrival_minutes = [
                time
                for calls in ground_truth_calls(service)
                for call_stop, time in calls
                if call_stop == stop
            ]
            keys = {"bus_stop_code": stop, "service_no": service}
            duration_minutes = POLLED_MINUTES.get((service, stop), 120)
            records += simulate_stop_polls(
                START_TIME, duration_minutes, lambda now: arrival_minutes, **keys
            )
    marked_df = tracks.mark_departures(
        build_snapshots(make_arrivals_df(spark, records))
    )
    tracks_df = tracks.summarise_tracks(tracks.sightings(marked_df))
    return trips.reconstruct_trips(tracks_df, routes(spark, *route_rows)).collect()


@pytest.mark.parametrize("service", SERVICES)
def test_reconstructed_links_match_ground_truth(reconstructed, service):
    observed_calls = [
        [c for c in calls if was_polled(service, *c)]
        for calls in ground_truth_calls(service)
    ]
    rows = [row for row in reconstructed if row.service_no == service]
    links = set()
    for row in rows:
        minute = (row.arrived_at - parse_time(START_TIME)) / timedelta(minutes=1)
        if row.prev_stop_code:
            origin = (row.prev_stop_code, minute - row.running_seconds / 60)
            links.add((origin, (row.bus_stop_code, minute)))
    assert links == {link for calls in observed_calls for link in pairwise(calls)}
    assert len({row.trip_id for row in rows}) == len(observed_calls) * len(
        SERVICES[service][0]
    )


def assert_trips_match_global_linking(spark, calls):
    """Assert that linking a route's calls in blocks gives the same trips as linking all at once."""
    rows = [
        ("1", None, 1, str(i), "day", "stop", (c.km,), *c)
        for i, c in enumerate(sorted(calls))
    ]
    schema = (
        "service_no string, operator string, direction int, track_id string, date string, "
        "bus_stop_code string, place struct<distance_km double>, "
        "place_no int, arrival bigint, scheduled double, km double"
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in trips._assign_trips(spark.createDataFrame(rows, schema)).collect():
        actual[row.spell, row.block, row.trip].append(int(row.track_id))
    for i, trip in enumerate(number_trips(sorted(calls))):
        expected[trip].append(i)
    assert sorted(map(sorted, actual.values())) == sorted(expected.values())


def test_continuous_route_is_fully_linked_with_bounded_group_size(spark, monkeypatch):
    def number_trips_with_span_check(calls):
        times = [call.arrival for call in calls]
        if max(times) - min(times) > 2 * 86_400:
            raise ValueError("more than two days of calls in one group")
        return number_trips(calls)

    monkeypatch.setattr(trips, "number_trips", number_trips_with_span_check)
    rng = random.Random(0)
    calls = [
        StopCall(i + 1, start + 300 * i + rng.randint(0, 200), 300.0 * i, 2.0 * i)
        for start in range(0, 10 * 86_400, 420)
        for i in range(6)
        if rng.random() < 0.9
    ]
    assert_trips_match_global_linking(spark, calls)


def test_relinks_conflicting_blocks(spark):
    # Each bus matches two calls almost equally well, so a block's links depend on its boundaries.
    first_stop_calls = [
        StopCall(1, seconds, 0.0, 0.0) for seconds in range(0, 4 * 86_400, 410)
    ]
    second_stop_calls = [
        StopCall(2, call.arrival + 505, 300.001, 2.0) for call in first_stop_calls
    ]
    assert_trips_match_global_linking(spark, first_stop_calls + second_stop_calls)


def test_rejects_link_with_implausible_speed():
    assert number_trips([StopCall(1, 0, 0, 0.0), StopCall(2, 108, 120, 3.0)]) == [0, 0]
    assert number_trips([StopCall(1, 0, 0, 0.0), StopCall(2, 107, 120, 3.0)]) == [0, 1]
    assert number_trips(
        [StopCall(1, 0, 0, 0.0), StopCall(2, 107, 120, float("nan"))]
    ) == [0, 0]


def test_preserves_order_when_all_buses_are_late():
    first_stop_calls = [StopCall(1, seconds, 0, 0.0) for seconds in (0, 150, 300)]
    second_stop_calls = [
        StopCall(2, call.arrival + 390, 300, 2.0) for call in first_stop_calls
    ]
    assert number_trips(first_stop_calls + second_stop_calls) == [0, 1, 2, 0, 1, 2]
