"""Query tests with hand-computed results, covering ties, inclusive thresholds and null keys."""

import json
from datetime import timedelta

import pytest

from kerbclock.plans.catalog import QUERIES
from kerbclock.schemas import INPUT_TABLES
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    STOP,
    parse_time,
    make_attempt_row,
    make_service_route_rows,
    make_poll_records,
    record,
    make_route_row,
    run,
    write_parquet,
)
from tests.support.comparison import collect_sorted_rows

# The first bus is delayed by 3 minutes across the hour boundary, then by 1 more.
# The second bus is on time and heavily loaded.
DELAYED_BUS_POLLS = [
    *make_poll_records("10:58", 10, 20, loads=["SEA", "LSD"]),
    *make_poll_records("11:00", 11, 18, loads=["SDA", "LSD"]),
    *make_poll_records("11:02", 10, 16, loads=["SEA", "LSD"]),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query over the given tables and return the selected columns as sorted tuples."""

    def run_query(query_name, columns, **tables):
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", rows, INPUT_TABLES[name])
        return collect_sorted_rows(
            QUERIES[query_name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


def timestamp_after_minutes(minutes):
    return parse_time("10:00") + timedelta(minutes=minutes)


def test_hourly_kpis_compare_first_poll_with_previous_hour(answer):
    columns = (
        "hour_of_day num_snapshots avg_bus1_delay_minutes pct_on_time pct_medium_load"
    )
    assert answer("hourly_kpis", columns, arrivals=DELAYED_BUS_POLLS) == [
        (10, 1, 0.0, 100.0, 0.0),
        (11, 2, 2.0, 75.0, 16.67),
    ]


def test_network_kpis_weight_by_snapshot_and_count_shared_file_names_per_stop(answer):
    extra_records = [record("10:58", 2, bus_stop_code="other"), record(operator=None)]
    columns = "operator num_stops num_snapshots avg_bus1_eta_minutes avg_delay_minutes pct_on_time"
    assert answer(
        "network_service_kpis", columns, arrivals=DELAYED_BUS_POLLS + extra_records
    ) == [
        (None, 1, 1, 5.0, 0.0, 100.0),
        ("NORTH", 2, 4, 8.25, 0.5, 87.5),
    ]


def test_rollup_distinguishes_null_operator_from_subtotal(answer):
    records = [*DELAYED_BUS_POLLS, record(f"{NEXT_DAY} 09:00", operator=None)]
    columns = "grain operator date snapshot_rows avg_delay_minutes pct_heavy_load"
    assert answer("operator_kpi_rollup", columns, arrivals=records) == [
        ("date", None, DAY, 3, 0.67, 33.33),
        ("date", None, NEXT_DAY, 1, 0.0, 0.0),
        ("operator", None, None, 1, 0.0, 0.0),
        ("operator", "NORTH", None, 3, 0.67, 33.33),
        ("operator_date", None, NEXT_DAY, 1, 0.0, 0.0),
        ("operator_date", "NORTH", DAY, 3, 0.67, 33.33),
        ("operator_service", None, None, 1, 0.0, 0.0),
        ("operator_service", "NORTH", None, 3, 0.67, 33.33),
        ("total", None, None, 4, 0.5, 25.0),
    ]


def test_worst_services_require_ten_files_and_break_ties_lexicographically(answer):
    def make_poll_series(num_polls, drift=0, **overrides):
        return [
            record(timestamp_after_minutes(2 * n), 40 - (2 - drift) * n, **overrides)
            for n in range(num_polls)
        ]

    records = [
        *make_poll_series(10, drift=1, service_no="late"),
        *make_poll_series(9, drift=5, service_no="rare"),
        *make_poll_series(10, drift=5, service_no=None),
        *make_poll_series(10, service_no="10", operator=None),
        *(
            row
            for number in range(2, 12)
            for row in make_poll_series(10, service_no=str(number))
        ),
    ]
    ranked = answer(
        "worst_services", "delay_rank service_no operator", arrivals=records
    )
    assert [service for _, service, _ in ranked] == "late 10 10 11 2 3 4 5 6 7".split()
    assert ranked[1:3] == [(2, "10", "NORTH"), (3, "10", None)]


def test_two_minute_on_time_threshold_is_inclusive(answer):
    etas = [(30, 40), (30, 36), (30 + 1 / 60, 32 - 1 / 60), (28 + 1 / 60,)]
    records = [
        row
        for n, poll_etas in enumerate(etas)
        for row in make_poll_records(timestamp_after_minutes(2 * n), *poll_etas)
    ]
    columns = "unmatched_cases vanished_cases early_cases on_time_cases late_cases"
    columns += " pct_on_time pct_on_time_measured"
    cases = answer("measured_punctuality", columns, arrivals=records)
    assert cases == [(2, 1, 1, 3, 1, 62.5, 60.0)]


def test_punctuality_by_tracking_only_compares_polls_within_five_minutes(answer):
    polls = [(0, 30, 1), (5, 24, 1), (7, 25, 0), (9, 23, None), (15, 40, 1)]
    records = [
        record(timestamp_after_minutes(minute), eta, monitored=flag)
        for minute, eta, flag in polls
    ]
    columns = (
        "tracking compared_buses pct_on_time avg_delay_minutes avg_abs_drift_minutes"
    )
    assert answer("punctuality_by_tracking", columns, arrivals=records) == [
        ("tracked", 1, 100.0, 0.0, 1.0),
        ("unknown", 1, 100.0, 0.0, 0.0),
        ("untracked", 1, 0.0, 3.0, 3.0),
    ]


def test_each_rollover_threshold_is_inclusive(answer):
    records = make_poll_records("10:00", 1.5, 8) + make_poll_records("10:01", 7)
    columns = "threshold_rule rollovers avg_delay_minutes pct_on_time"
    assert answer("rollover_threshold_sweep", columns, arrivals=records) == [
        ("1.0", 0, 1.63, 50.0),
        *((rule, 1, 0.0, 100.0) for rule in ("1.5", "2.0", "3.0")),
        ("elapsed", 0, 1.63, 50.0),
    ]


def test_fetch_reliability_deduplicates_attempts_and_ignores_orphans(answer):
    timed_out = {
        **make_attempt_row(2, 1, "10:02:30", None, None),
        "requested_at": parse_time("10:02:00.0005"),
    }
    attempts = [
        make_attempt_row(1, 1, "10:00"),
        timed_out,
        timed_out,
        make_attempt_row(2, 2, "10:03"),
        make_attempt_row(9, 1, "10:00"),
    ]
    attempts.append(make_attempt_row(3, 1, "10:04", body=json.dumps([])))
    runs = [*(run(n, "10:00") for n in (1, 2, 3)), run(4, f"{NEXT_DAY} 00:00")]
    columns = "runs silent_runs first_call_runs recovered_runs failed_runs"
    columns += " attempts timeouts p95_millis"
    assert answer(
        "fetch_reliability", columns, poll_runs=runs, fetch_attempts=attempts
    ) == [
        (1, 1, 0, 0, 0, 0, 0, None),
        (3, 0, 1, 1, 1, 4, 1, 29_999),
    ]


def test_crowding_peak_breaks_ties_by_earliest_hour(answer):
    loads = {"07:00": [None], "08:00": ["LSD", "SEA", "?"], "09:00": ["SDA", "LSD"]}
    records = [
        row
        for time, codes in loads.items()
        for row in make_poll_records(time, 1, 2, 3, loads=codes)
    ]
    columns = "day_type hour_of_day unknown_buses pct_heavy is_peak"
    assert answer("crowding_profile", columns, arrivals=records) == [
        ("SUN", 7, 1, None, False),
        ("SUN", 8, 1, 50.0, True),
        ("SUN", 9, 0, 50.0, False),
    ]


def test_crowding_episode_splits_only_on_gaps_over_five_minutes(answer):
    second_bus_loads = {0: "SEA", 5: "LSD", 7: "SDA", 12.1: "SEA", 14: "SEA"}
    polls = (
        make_poll_records(timestamp_after_minutes(m), 5, 9, loads=["LSD", code])
        for m, code in second_bus_loads.items()
    )
    records = [row for rows in polls for row in rows]
    columns = "episode_no last_fetch snapshot_rows relief_snapshots"
    assert answer("crowding_episodes", columns, arrivals=records) == [
        (1, str(parse_time("10:07")), 3, 2)
    ]


def test_crowding_leaders_count_deduplicated_records_and_break_ties_by_name(answer):
    heavy_records = [record(service_no=name, load="LSD") for name in ("9", "10", None)]
    records = [
        *DELAYED_BUS_POLLS,
        *heavy_records,
        *heavy_records,
        record(service_no="8", load="lsd"),
    ]
    columns = "leader_rank service_no approx_reports"
    leaders = answer("approx_crowding_leaders", columns, arrivals=records)
    assert leaders == [(1, "99", 3), (2, "10", 1), (3, "9", 1)]


def test_service_hours_require_both_times_and_report_invalid_times(answer):
    route_rows = [
        make_route_row(first="\t0600 ", last="0015"),
        *[make_route_row(first="0500", last="2400")] * 2,
    ]
    route_rows.append(make_route_row(first="-", last="", operator=None))
    columns = "operator first_minute last_minute bad_times"
    hours = answer("route_service_hours", columns, bus_routes=route_rows)
    assert hours == [(None, None, None, 0)] * 3 + [("NORTH", 360, 1455, 2)] * 3
    assert answer("unreadable_route_times", "time_column time_text route_rows") == [
        (f"{day_type}_last_bus", "2400", 2) for day_type in ("sat", "sun", "wd")
    ]


def test_service_window_bounds_are_inclusive(answer):
    records = [record(time) for time in ("05:54:59", "05:55", "23:20", "23:20:01")]
    tables = {
        "arrivals": [*records, record(bus_stop_code="unlisted")],
        "bus_routes": [make_route_row()] * 2,
    }
    in_service_rows = answer("in_service_snapshots", "fetch_timestamp", **tables)
    assert in_service_rows == [(str(parse_time("05:55")),), (str(parse_time("23:20")),)]


def test_reconciliation_matches_null_keys_and_does_not_trim_whitespace(answer):
    records = [*DELAYED_BUS_POLLS, record(service_no=None)]
    route_rows = [
        make_route_row(service_no="99 "),
        *[make_route_row(service_no=None)] * 2,
        make_route_row("never polled"),
    ]
    columns = "service_no status polls route_rows last_seen"
    assert answer(
        "route_feed_reconciliation", columns, arrivals=records, bus_routes=route_rows
    ) == [
        (None, "both", 1, 2, str(parse_time("10:00"))),
        ("99", "feed_only", 3, 0, str(parse_time("11:02"))),
        ("99 ", "routes_only", 0, 1, None),
    ]


def test_delay_along_loop_route_skips_unpolled_and_revisited_stops(answer):
    records = [*DELAYED_BUS_POLLS, record(bus_stop_code="A")]
    loop_route = make_service_route_rows("99", ["A", "B", STOP, "A"])
    columns = "stop_sequence avg_delay_minutes prev_stop_code delay_change"
    assert answer(
        "delay_along_route", columns, arrivals=records, bus_routes=loop_route
    ) == [
        (1, 0.0, None, None),
        (3, 0.67, "A", 0.67),
    ]


def test_departure_is_inferred_from_eta_jump_except_across_polling_gaps(answer):
    eta_by_minute = {0: 2, 1: 1, 6: 2, 11.1: 9}
    records = [
        record(timestamp_after_minutes(minute), eta)
        for minute, eta in eta_by_minute.items()
    ]
    columns = "fetch_timestamp stretch_no departed_at"
    departures = answer("bus_departures", columns, arrivals=records)
    assert departures == [(str(parse_time("10:06")), 1, parse_time("10:02"))]


def test_eta_errors_are_grouped_into_five_minute_horizon_buckets(answer):
    eta_by_minute = {0: 5, 2: 5, 4: 4.5, 8: 1, 10: 20}
    records = [
        record(timestamp_after_minutes(minute), eta)
        for minute, eta in eta_by_minute.items()
    ]
    columns = "horizon_minutes sightings mean_error_seconds pct_within_2_minutes"
    assert answer("eta_accuracy_by_horizon", columns, arrivals=records) == [
        (0, 1, 30.0, 100.0),
        (5, 2, 180.0, 50.0),
    ]


def test_heatmap_cells_are_exact_and_floored_in_both_hemispheres(answer):
    coordinates = [
        ("-0.0001", "0.002"),
        ("1.006", "180"),
        ("0.0", "0"),
        ("90.1", "1"),
        ("1e0", "1"),
    ]
    records = [
        record(service_no=lat, latitude=lat, longitude=lon) for lat, lon in coordinates
    ]
    records.append(
        record(service_no=None, latitude="1.0079", longitude="180", load="LSD")
    )
    columns = "cell_y cell_x reports heavy_reports services"
    assert answer("position_heatmap", columns, arrivals=records) == [
        (-1, 1, 1, 0, 1),
        (503, 90_000, 2, 1, 1),
    ]


def test_congestion_zones_connect_diagonally_adjacent_cells(answer):
    def make_stationary_records(cell_y, cell_x, num_readings):
        lat, lon = (f"{(2 * cell + 1) / 1000}" for cell in (cell_y, cell_x))
        overrides = {"service_no": lat + lon, "latitude": lat, "longitude": lon}
        return [
            record(timestamp_after_minutes(2 * n), 9, **overrides)
            for n in range(num_readings + 1)
        ]

    records = (
        make_stationary_records(1, 5, 3)
        + make_stationary_records(2, 4, 3)
        + make_stationary_records(3, 4, 2)
        + make_stationary_records(4, 4, 3)
    )
    assert answer(
        "congestion_zones", "cell_y zone_y zone_x zone_cells", arrivals=records
    ) == [
        (1, 1, 5, 2),
        (2, 1, 5, 2),
        (4, 4, 4, 1),
    ]


def test_legacy_parse_mode_requires_three_fractional_digits_and_no_timezone(answer):
    estimates = [
        f"{DAY}T10:01:00.000",
        f"{DAY}T02:05:00.000Z",
        f"{DAY}T10:06:00",
        "soon",
    ]
    records = [
        record(service_no=text, estimated_arrival_str=text) for text in estimates
    ]
    columns = "records iso_parsed compat_parsed iso_avg_minutes compat_avg_minutes"
    assert answer("arrival_parse_modes", columns, arrivals=records) == [
        (4, 3, 1, 4.0, 1.0)
    ]


def test_duplicates_are_classified_as_repeated_copied_or_conflict(answer):
    overrides_by_service = {
        None: {},
        "copy": {"source_file": "0.json"},
        "clash": {"load": None},
    }
    records = [record(), *(record(service_no=name) for name in overrides_by_service)]
    records += [
        record(service_no=name, **overrides)
        for name, overrides in overrides_by_service.items()
    ]
    columns = "service_no copies files variants kind"
    assert answer("duplicate_conflicts", columns, arrivals=records) == [
        (None, 2, 1, 1, "repeated"),
        ("clash", 2, 1, 2, "conflict"),
        ("copy", 2, 2, 1, "copied"),
    ]


def test_stale_estimate_is_overdue_only_after_estimated_arrival(answer):
    poll_minutes = {"due": (0, 5, 10), "overdue": (2, 6, 11), "broken": (0, 5.1, 10)}
    records = [
        record(timestamp_after_minutes(m), 10 - m, service_no=s)
        for s in poll_minutes
        for m in poll_minutes[s]
    ]
    assert answer("frozen_estimates", "service_no polls overdue", arrivals=records) == [
        ("due", 3, False),
        ("overdue", 3, True),
    ]


def test_landing_lag_uses_earliest_row_per_file_and_is_late_after_120_seconds(answer):
    lags = [-0.5] * 17 + [120.9, 121, 86_400]
    records = [
        record(
            timestamp_after_minutes(n),
            landed_at=timestamp_after_minutes(n) + timedelta(seconds=lag + extra_lag),
        )
        for n, lag in enumerate(lags)
        for extra_lag in (0, 500)
    ]
    columns = "files late_files next_day_files p95_lag_seconds max_lag_seconds"
    assert answer("landing_lag_report", columns, arrivals=records) == [
        (20, 2, 1, 121, 86_400)
    ]


def test_wait_timeline_forward_fills_five_minutes_then_reports_gap(answer):
    records = (
        make_poll_records("10:00", 30)
        + make_poll_records("10:01", 9, 1, loads=["LSD", "SEA"])
        + make_poll_records("10:11", -2)
    )
    columns = "slot_start slot_state wait_seconds load_category"
    assert answer("wait_timeline", columns, arrivals=records) == [
        (parse_time("10:00"), "observed", 120, "light"),
        (parse_time("10:02"), "filled", 0, "light"),
        (parse_time("10:04"), "filled", 360, "heavy"),
        (parse_time("10:06"), "filled", 240, "heavy"),
        (parse_time("10:08"), "gap", None, None),
        (parse_time("10:10"), "observed", None, None),
    ]


def test_rate_and_mix_effects_sum_to_network_change(answer):
    next_day_records = [record(f"{NEXT_DAY} 10:0{n}", 9 + 9 * n) for n in (0, 1)]
    records = [
        record(),
        record(service_no=None),
        *next_day_records,
        record("2026-04-02 10:00"),
    ]
    columns = "date service_no snapshot_share pct_on_time rate_effect mix_effect"
    assert answer("punctuality_change_drivers", columns, arrivals=records) == [
        (NEXT_DAY, None, 0.0, None, 0.0, -6.25),
        (NEXT_DAY, "99", 1.0, 75.0, -18.75, 0.0),
    ]


def test_route_integrity_counts_each_violation_and_ignores_exact_duplicates(answer):
    route_stops = [
        (1, 5.0),
        *[(2, float("nan"))] * 2,
        (4, 6.0),
        (4, 4.0),
        (0, 0.0),
        (None, 0.0),
    ]
    invalid_route = [
        make_route_row(service_no="bad", stop_sequence=sequence, distance_km=km)
        for sequence, km in route_stops
    ]
    route_rows = [*invalid_route, *make_service_route_rows("loop", "ABA") * 2]
    route_rows += [
        make_route_row(service_no=None),
        make_route_row(None, service_no="void"),
    ]
    columns = "service_no calls unplaced_rows missing_calls conflicting_calls backward_calls sound"
    assert answer("route_list_integrity", columns, bus_routes=route_rows) == [
        (None, 1, 0, 0, 0, 0, False),
        ("bad", 3, 2, 1, 1, 1, False),
        ("loop", 3, 0, 0, 0, 0, True),
        ("void", 0, 1, 0, 0, 0, False),
    ]
