"""Link the stop calls of one route into trips, matching one stop at a time in route order."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# Travel time may deviate from the schedule by two minutes plus half the scheduled travel time.
SLACK_SECONDS = 120
SLACK_FRACTION = 0.5
MAX_SPEED_KMH = 100
# A stop is assumed to have been polled continuously between two calls at most this far apart.
_OBSERVATION_WINDOW_SECONDS = 1800


class StopCall(NamedTuple):
    place_no: int
    arrival: int  # arrival time in seconds
    scheduled: float  # scheduled seconds from the route's first polled stop to this one
    km: float  # distance from the start of the route; NaN if unknown


class _Trip(NamedTuple):
    number: int
    end: StopCall
    credit: int  # number of calls, minus misses at stops with polling coverage


class _Matching(NamedTuple):
    """Linked list of call-trip matches: ``before`` is the previous node, ``fit`` the total score."""

    call: int
    trip: int
    fit: float
    before: "_Matching | None"


def _score_candidate_calls(
    last_call: StopCall, calls: Sequence[StopCall]
) -> Iterator[tuple[int, float]]:
    """Yield the index and likelihood of each call at one stop that could follow ``last_call``."""
    scheduled_seconds = calls[0].scheduled - last_call.scheduled
    slack = SLACK_SECONDS + SLACK_FRACTION * scheduled_seconds
    expected = last_call.arrival + scheduled_seconds
    start_idx = bisect_left(calls, expected - slack, key=attrgetter("arrival"))
    for i in range(
        start_idx, bisect_right(calls, expected + slack, key=attrgetter("arrival"))
    ):
        actual_seconds = calls[i].arrival - last_call.arrival
        if (
            actual_seconds > 0
            and not (calls[i].km - last_call.km) * 3600 > MAX_SPEED_KMH * actual_seconds
        ):
            yield i, math.exp(
                -2 * ((actual_seconds - scheduled_seconds) / slack) ** 2
            ) / slack


def _match_calls_to_trips(
    last_calls: Sequence[StopCall], calls: Sequence[StopCall]
) -> dict[int, int]:
    """Map call indices to trip indices using the highest-scoring order-preserving matching.

    This is a maximum-weight increasing subsequence problem. ``frontier`` holds the non-dominated
    matchings, in increasing order of both last call index and total score.
    """
    frontier = [_Matching(-1, -1, 0.0, None)]
    by_call = attrgetter("call")
    for trip_idx in sorted(
        range(len(last_calls)),
        key=lambda i: last_calls[i].arrival - last_calls[i].scheduled,
    ):
        for call_idx, score in reversed(
            list(_score_candidate_calls(last_calls[trip_idx], calls))
        ):
            pos = bisect_left(frontier, call_idx, key=by_call)
            extended = _Matching(
                call_idx, trip_idx, frontier[pos - 1].fit + score, frontier[pos - 1]
            )
            if (
                extended.fit
                > frontier[bisect_right(frontier, call_idx, key=by_call) - 1].fit
            ):
                frontier[
                    pos : bisect_right(frontier, extended.fit, key=attrgetter("fit"))
                ] = [extended]
    call_to_trip, node = {}, frontier[-1]
    while node.before:
        call_to_trip[node.call], node = node.trip, node.before
    return call_to_trip


def _has_observation_coverage(last_call: StopCall, calls: Sequence[StopCall]) -> bool:
    """Check whether a stop has calls shortly before and after a trip's expected arrival."""
    expected = last_call.arrival + calls[0].scheduled - last_call.scheduled
    i = bisect_left(calls, expected, key=attrgetter("arrival"))
    return (
        0 < i < len(calls)
        and calls[i].arrival - calls[i - 1].arrival <= _OBSERVATION_WINDOW_SECONDS
    )


def number_trips(calls: Sequence[StopCall]) -> list[int]:
    """Return the trip number of each call. Calls must be sorted by ``place_no``, then ``arrival``.

    A trip's number is the index of its first call. A trip is no longer matched once its misses at
    stops with polling coverage outnumber its calls.
    """
    active_trips: list[_Trip] = []
    trip_numbers = []
    for _, group in groupby(calls, attrgetter("place_no")):
        stop_calls = list(group)
        call_to_trip = _match_calls_to_trips(
            [trip.end for trip in active_trips], stop_calls
        )
        observed_trips = [
            (
                active_trips[call_to_trip[i]]
                if i in call_to_trip
                else _Trip(len(trip_numbers) + i, call, credit=0)
            )
            for i, call in enumerate(stop_calls)
        ]
        trip_numbers += [trip.number for trip in observed_trips]
        active_trips = [
            *(
                _Trip(trip.number, call, trip.credit + 1)
                for trip, call in zip(observed_trips, stop_calls)
            ),
            *(
                trip._replace(credit=credit)
                for trip in sorted(set(active_trips) - set(observed_trips))
                if (
                    credit := trip.credit
                    - _has_observation_coverage(trip.end, stop_calls)
                )
                >= 0
            ),
        ]
    return trip_numbers
