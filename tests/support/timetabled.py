"""Simulated polls with ground-truth arrival times, for testing results inferred from polls."""

from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import cycle

from tests.support.builders import parse_time, make_poll_records


def simulate_stop_polls(
    start: str,
    minutes: int,
    get_estimates: Callable[[int], Iterable[float]],
    **keys: object
) -> list[dict]:
    """Simulate polling a stop every two minutes.

    ``get_estimates(elapsed)`` returns the estimated arrival times, in minutes after ``start``.
    """
    records = []
    for elapsed in range(0, minutes, 2):
        etas = sorted(
            arrival - elapsed for arrival in get_estimates(elapsed) if arrival > elapsed
        )
        records += make_poll_records(
            parse_time(start) + timedelta(minutes=elapsed), *etas[:3], **keys
        )
    return records


def add_dirty_records(records: list[dict]) -> list[dict]:
    """Add exact duplicates, lower-priority duplicates, invalid records and null service numbers."""
    variants = [
        {},
        {"source_file": "copy.json", "estimated_arrival_str": "junk", "load": None},
        {"fetch_timestamp": "never"},
        {"bus_rank": 7},
        {"service_no": None, "operator": None},
    ]
    return records + [
        {**row, **overrides} for row, overrides in zip(records[::7], cycle(variants))
    ]
