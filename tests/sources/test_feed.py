"""Tests for feed requests. Transports are stubbed, so no network access is needed."""

import json
import time
from urllib.parse import parse_qs, urlsplit

from kerbclock.operators.route_pulls import audit_pulls
from kerbclock.schemas import POLL_RUNS
from kerbclock.sources.feed import Feed, fetch_arrivals, pull_route_pages
from tests.support.builders import make_df, run
from tests.support.comparison import collect_sorted_rows

# Dummy API key for testing.
HEADERS = {"X-Key": "not-a-real-key"}


def test_fetch_retries_until_valid_response_up_to_three_attempts(spark):
    responses = {
        "sound": [(200, "{}")],
        "shaky": [(None, None), (200, "<html>"), (200, "{}")],
        "down": [(503, "{}")] * 9,
    }

    def transport(url, headers, timeout):
        (stop,) = parse_qs(urlsplit(url).query)["BusStopCode"]
        return (
            responses[stop].pop(0)
            if HEADERS.items() <= headers.items()
            else (401, None)
        )

    runs_df = make_df(
        spark, [run(n, "10:00", stop) for n, stop in enumerate(responses)], POLL_RUNS
    )
    attempts_df = fetch_arrivals(
        runs_df, "https://feed.invalid/arrivals", Feed(HEADERS, transport)
    )
    assert collect_sorted_rows(attempts_df, "run_id", "attempt_no", "http_status") == [
        (0, 1, 200),
        *[(1, 1, None), (1, 2, 200), (1, 3, 200)],
        *[(2, 1, 503), (2, 2, 503), (2, 3, 503)],
    ]


def test_slow_stops_are_fetched_concurrently(spark):
    def transport(url, headers, timeout):
        time.sleep(1)
        return 200, "{}"

    cores = spark.sparkContext.defaultParallelism
    runs_df = make_df(
        spark, [run(n, "10:00", str(n)) for n in range(4 * cores)], POLL_RUNS
    )
    attempts = fetch_arrivals(
        runs_df, "https://feed.invalid", Feed({}, transport)
    ).collect()
    start_times = [attempt.requested_at for attempt in attempts]
    in_flight_counts = [
        sum(a.requested_at <= start < a.finished_at for a in attempts)
        for start in start_times
    ]
    assert max(in_flight_counts) > cores


def test_route_pull_paginates_until_first_partial_page(spark):
    def transport(url, headers, timeout):
        query = {
            name: int(value) for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        if query["$skip"] == query.get("failing_at"):
            return 500, None
        return 200, json.dumps(
            {"value": [{}] * min(500, query["rows"] - query["$skip"])}
        )

    query_by_district = {
        "broken": "rows=1200&failing_at=500",
        "even": "rows=1000",
        "odd": "rows=501",
    }
    urls = [
        (name, f"https://feed.invalid/routes?{query}")
        for name, query in query_by_district.items()
    ]
    pages_df = pull_route_pages(
        make_df(spark, urls, "district string, url string"), Feed({}, transport)
    )
    assert collect_sorted_rows(
        audit_pulls(pages_df), "district", "route_rows", "first_lacking_offset"
    ) == [
        ("broken", None, 500),
        ("even", 1000, None),
        ("odd", 501, None),
    ]


def test_feed_repr_hides_api_key():
    assert HEADERS["X-Key"] not in repr(Feed(HEADERS))
