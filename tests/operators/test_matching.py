"""Tests for the pipeline from arrival records to KPIs, using hand-calculated expected values."""

import pytest

from kerbclock.functions.time_parsing import parse_legacy_estimate
from kerbclock.operators import kpis, records, rollover, smoothing
from kerbclock.operators.kpi_history import preview
from kerbclock.operators.snapshots import build_snapshots, format_snapshots
from tests.support.builders import NEXT_DAY, make_arrivals_df, make_poll_records, record
from tests.support.comparison import collect_sorted_rows

MORNING_POLLS = [
    *make_poll_records("10:00", 5, 12, 20, loads=["SEA", "SDA", "LSD"]),
    *make_poll_records("10:02", 1.5, 13, 18, loads=["SEA", "SDA", "SDA"]),
    *make_poll_records("10:04", 23.5, loads=[None]),
    *make_poll_records("10:06", 5, 9, loads=["SEA", "SDA"]),
    *make_poll_records("10:00", 4.25, loads=[None], service_no="185", operator="SOUTH"),
    *make_poll_records("10:02", 7, 7, loads=["SDA", "SEA"], service_no="30e"),
    *make_poll_records("10:04", 5, 9.5, loads=["SDA", "SEA"], service_no="30e"),
]
FETCH_MINUTE_EXPR = "substr(fetch_timestamp, 12, 5)"


def build_scored_snapshots(spark, *record_groups):
    return rollover.score_snapshots(
        build_snapshots(make_arrivals_df(spark, *record_groups))
    )


def test_matching_shifts_by_one_rank_after_departure(spark):
    matches_df = rollover.format_matches(
        build_scored_snapshots(spark, MORNING_POLLS)
    ).filter("service_no = '99'")
    columns = ["elapsed_minutes_since_prev", "rollover_shift_1"]
    assert collect_sorted_rows(
        matches_df,
        FETCH_MINUTE_EXPR,
        *columns,
        "expected_bus1_eta",
        "expected_bus2_eta",
    ) == [
        ("10:00", None, 0, None, None),
        ("10:02", 2.0, 0, 3.0, 10.0),
        ("10:04", 2.0, 1, 11.0, 16.0),
        ("10:06", 2.0, 0, 21.5, None),
    ]


def test_drift_is_capped_and_missing_bus_is_not_on_time(spark):
    scores_df = rollover.publish_scores(
        build_scored_snapshots(spark, MORNING_POLLS)
    ).filter("service_no = '99'")
    assert collect_sorted_rows(
        scores_df, FETCH_MINUTE_EXPR, *scores_df.columns[6:]
    ) == [
        ("10:00", None, None, None, None, 0, 0, 1, 1),
        ("10:02", -1.5, 3.0, -1.5, 3.0, 0, 3.0, 1, 0),
        ("10:04", 12.5, None, 10.0, None, 10.0, 0, 0, 0),
        ("10:06", -16.5, None, -10.0, None, 0, 0, 0, 1),
    ]


def test_daily_kpi_preview_ignores_duplicates_and_input_order(spark):
    daily_df = kpis.daily_kpis(
        make_arrivals_df(spark, reversed(MORNING_POLLS), MORNING_POLLS)
    )
    assert collect_sorted_rows(
        preview(daily_df), "row_no", "service_no", *kpis.MEASURES
    ) == [
        (1, "185", 1, 4.25, None, 0, 0, 0, 100, None, None, 0, 0, "low"),
        (2, "30e", 2, 6, 8.25, 0, 2.25, 1.13, 75, 0, 4.5, 0, 33.33, "medium"),
        (3, "99", 4, 8.75, 11.33, 2.5, 0.75, 1.63, 50, -0.5, 3, 8.33, 33.33, "high"),
    ]


def test_rollover_threshold_is_inclusive_and_applies_across_gaps_but_not_midnight(
    spark,
):
    polls_by_service = {
        "at the limit": [("10:00", 2), ("10:02", 9)],
        "just above": [("10:00", 2.02), ("10:02", 9)],
        "overdue": [("10:00", -3), ("15:00", 9)],
        "over midnight": [("23:59", 1), (f"{NEXT_DAY} 00:01", 9)],
    }
    rows = [
        record(*poll, service_no=service)
        for service, polls in polls_by_service.items()
        for poll in polls
    ]
    rolled_over_df = build_scored_snapshots(spark, rows).filter("rolled_over")
    assert collect_sorted_rows(
        rolled_over_df, "service_no", "expected1", "on_time1"
    ) == [
        ("at the limit", None, True),
        ("overdue", None, True),
    ]


def test_deduplicate_keeps_one_whole_row_and_orders_nulls_last(spark):
    rows = [
        record(source_file="b.json", eta=1),
        record(source_file="a.json", load=None, latitude="1"),
        record(source_file="a.json", load="SEA", monitored=None, latitude="2"),
        record(source_file="a.json", load="SEA", monitored=1, latitude="3"),
        record(bus_rank=4),
        record(fetch_timestamp="2026-02-30 10:00:00"),
    ]
    deduplicated_df = records.deduplicate(make_arrivals_df(spark, rows))
    columns = ("source_file", "load", "monitored", "latitude")
    assert collect_sorted_rows(deduplicated_df, *columns) == [("a.json", "SEA", 1, "3")]


def test_deduplicated_ranks_from_different_files_form_separate_snapshots(spark):
    file_a_rows = make_poll_records(
        "10:00", None, 9, source_file="a.json", estimated_arrival_str="junk"
    )
    file_b_rows = make_poll_records("10:00", 3, 8, 15, source_file="b.json")
    snapshots_df = format_snapshots(
        build_snapshots(make_arrivals_df(spark, file_a_rows, file_b_rows))
    )
    assert collect_sorted_rows(
        snapshots_df, "source_file", *snapshots_df.columns[6:]
    ) == [
        ("a.json", None, None, None, None, "light", None),
        ("b.json", 3, None, 15, "light", None, "light"),
    ]


def test_reused_file_name_counts_as_one_snapshot(spark):
    file_by_time = {"10:00": "a.json", "10:02": "b.json", "10:04": "a.json"}
    rows = [
        record(time, source_file=file_name) for time, file_name in file_by_time.items()
    ]
    running_df = kpis.running_kpis(build_scored_snapshots(spark, rows))
    assert collect_sorted_rows(running_df, FETCH_MINUTE_EXPR, "num_snapshots") == [
        ("10:00", 1),
        ("10:02", 2),
        ("10:04", 2),
    ]


def test_legacy_parsing_nulls_estimates_with_utc_offset_and_reports_full_punctuality(
    spark,
):
    rows_with_offset = [
        record("10:00", estimated_arrival_str="2026-03-29T10:05:00+08:00"),
        record("10:02", estimated_arrival_str="2026-03-29T10:15:00+08:00"),
    ]
    daily_df = kpis.daily_kpis(
        make_arrivals_df(spark, rows_with_offset), parse_legacy_estimate
    )
    assert collect_sorted_rows(daily_df, "avg_bus1_eta_minutes", "pct_on_time") == [
        (None, 100)
    ]


def test_exponential_smoothing_matches_recurrence_over_full_day(spark):
    times = [f"{minute // 60:02}:{minute % 60:02}" for minute in range(0, 1440, 3)]
    rows = [record(time, 5 + 7 * (i % 3)) for i, time in enumerate(times)]
    smoothed_df = smoothing.smooth_delay(
        build_scored_snapshots(spark, rows), half_life_minutes=2
    )
    expected, decay = 0.0, 0.5 ** (3 / 2)
    for _, delay, actual in collect_sorted_rows(
        smoothed_df, FETCH_MINUTE_EXPR, "bus1_delay_minutes", "smoothed_delay"
    ):
        expected = decay * expected + (1 - decay) * delay
        assert actual == pytest.approx(expected)
