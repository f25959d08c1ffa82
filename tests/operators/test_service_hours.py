"""Tests for service windows and the checks that compare polls against them."""

import pytest

from kerbclock.operators import coverage, service_hours
from kerbclock.operators.fetches import audit_gate
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.schemas import FETCH_ATTEMPTS, POLL_RUNS
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    make_arrivals_df,
    parse_time,
    make_attempt_row,
    make_df,
    record,
    make_route_row,
    routes,
    run,
)
from tests.support.comparison import collect_sorted_rows


def test_gate_includes_buffered_window_boundaries(spark):
    routes_df = routes(
        spark,
        make_route_row(last="-"),
        make_route_row(first="2400"),
        make_route_row("shut", first="-"),
    )
    start_times = ["05:54:59.999999", "05:55", "23:20", "23:20:00.000001"]
    runs = [
        *map(run, range(4), start_times),
        run(4, "12:00", "shut"),
        run(5, "12:00", "unlisted"),
    ]
    decisions_df = service_hours.gate_runs(make_df(spark, runs, POLL_RUNS), routes_df)
    assert collect_sorted_rows(decisions_df, "run_id", "decision", "route_rows") == [
        (0, "outside", 2),
        (1, "run", 2),
        (2, "run", 2),
        (3, "outside", 2),
        (4, "no_window", 1),
        (5, "no_window", 0),
    ]


def test_gate_audit_counts_skipped_runs_with_buses_and_allowed_runs_without(spark):
    non_empty_body = '{"Services": [{}]}'
    empty_body = '{"Services": []}'
    malformed_body = '{"Services": 1}'
    responses = {
        "00:10": non_empty_body,
        "03:00": empty_body,
        "06:00": empty_body,
        "12:00": non_empty_body,
        "13:00": malformed_body,
    }
    runs_df = make_df(
        spark, [run(run_id, time) for run_id, time in enumerate(responses)], POLL_RUNS
    )
    attempts = [
        make_attempt_row(run_id, 1, time, body=responses[time])
        for run_id, time in enumerate(responses)
    ]
    decisions_df = service_hours.gate_runs(runs_df, routes(spark, make_route_row()))
    audit_df = audit_gate(decisions_df, make_df(spark, attempts * 2, FETCH_ATTEMPTS))
    assert collect_sorted_rows(audit_df, *audit_df.columns[2:]) == [
        (3, 1, 2, 1, parse_time("00:10"))
    ]


def test_only_overnight_window_covers_last_bus_after_midnight(spark):
    routes_df = routes(
        spark, make_route_row(first="0002", last="2330"), make_route_row(last="0015")
    )
    window_start = parse_time("2026-03-28 23:57")
    windows_df = service_hours.service_windows(routes_df, DAY, DAY)
    assert collect_sorted_rows(windows_df, "window_start", "window_end") == [
        (window_start, parse_time("23:50"))
    ]
    overnight_df = service_hours.overnight_windows(routes_df, DAY, DAY)
    assert collect_sorted_rows(overnight_df, *overnight_df.columns[2:]) == [
        (window_start, parse_time(f"{NEXT_DAY} 00:35"), 45)
    ]


def test_service_windows_reject_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="cannot end"):
        service_hours.service_windows(routes(spark), NEXT_DAY, DAY)


def test_polls_outside_window_are_filtered_before_matching(spark):
    snapshots_df = build_snapshots(
        make_arrivals_df(spark, [record("05:54", 5), record("05:56", 30)])
    )
    kpis_df = service_hours.in_service_kpis(
        snapshots_df, routes(spark, make_route_row(), make_route_row())
    )
    assert collect_sorted_rows(
        kpis_df, "num_snapshots", "snapshots_excluded", "avg_delay_minutes"
    ) == [(1, 1, 0)]


def test_day_without_polls_has_zero_coverage(spark):
    polls = [record(time) for time in ("05:54", "06:00:01", "06:01:59", "06:30")]
    arrivals_df = make_arrivals_df(
        spark, polls, [record(f"{NEXT_DAY} 10:00", bus_stop_code="unlisted")]
    )
    coverage_df = coverage.poll_coverage(
        arrivals_df, routes(spark, make_route_row(last="0614"))
    )
    assert collect_sorted_rows(coverage_df) == [
        ("01012", DAY, 20, 2, 1, 10.0),
        ("01012", NEXT_DAY, 20, 0, 0, 0.0),
        ("unlisted", DAY, 0, 0, 0, None),
        ("unlisted", NEXT_DAY, 0, 0, 1, None),
    ]


def test_service_counts_as_missing_only_during_its_operating_hours(spark):
    polls = [record(time) for time in ("09:58", "10:00", "10:02", "10:04:59", "10:06")]
    arrivals_df = make_arrivals_df(
        spark, polls, [record(t, service_no="peak") for t in ("09:58", "10:00")]
    )
    route_rows = [
        make_route_row(first="1000", last="1004", service_no=service)
        for service in ("peak", "never")
    ]
    missing_df = coverage.missing_services(
        arrivals_df, routes(spark, make_route_row(), *route_rows)
    )
    assert collect_sorted_rows(
        missing_df, "service_no", "due_polls", "missing_polls", "first_missing"
    ) == [
        ("99", 5, 0, None),
        ("never", 3, 3, f"{DAY} 10:00:00"),
        ("peak", 3, 2, f"{DAY} 10:02:00"),
    ]


def test_first_bus_punctuality_uses_earliest_parseable_poll_before_scheduled_time(
    spark,
):
    unparseable_record = record("05:55", estimated_arrival_str="")
    polls = [
        record("05:54:59", 1),
        unparseable_record,
        record("05:57", 4),
        record("05:59", 9),
    ]
    first_bus_df = coverage.first_bus_punctuality(
        make_arrivals_df(spark, polls), routes(spark, make_route_row())
    )
    assert collect_sorted_rows(
        first_bus_df, "fetch_timestamp", "deviation_seconds"
    ) == [(f"{DAY} 05:57:00", 60)]
