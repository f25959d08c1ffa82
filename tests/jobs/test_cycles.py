"""Test live and replayed collection cycles, and point-in-time gating by route pulls."""

import json
import random
import re
from datetime import timedelta

import pytest

from kerbclock.jobs import collection, route_list
from kerbclock.operators.cycles import summarise_cycles
from kerbclock.operators.known_hours import gate_by_pulls
from kerbclock.operators.route_pulls import audit_pulls, parse_pull_routes
from kerbclock.plans.polling import pull_and_gate_job
from kerbclock.plans.statements import load_sql
from kerbclock.schemas import FETCH_ATTEMPTS, POLL_RUNS, ROUTE_PAGES
from kerbclock.sources.warehouse import Warehouse
from tests.support.builders import (
    DAY,
    parse_time,
    make_attempt_row,
    make_df,
    make_route_page_row,
    payload,
    run,
    write_parquet,
)
from tests.support.comparison import (
    Result,
    assert_matches_sql,
    get_data_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
)


def make_route_entry(stop, first_bus="0600", last_bus="2200"):
    return {"BusStopCode": stop, "SUN_FirstBus": first_bus, "SUN_LastBus": last_bus}


@pytest.fixture
def cycle(spark, tmp_path, output):
    """Return a function that runs a cycle for stops A and B, given the try on which each succeeds."""
    pages = make_df(
        spark,
        [
            make_route_page_row(
                1, "04:00", 0, [make_route_entry("A"), make_route_entry("B")]
            )
        ],
        ROUTE_PAGES,
    )
    route_list.update_routes(pages, output)

    def run_cycle_at(hour, **successful_try_by_stop):
        time, requests = f"{hour:02}:00", []

        def fetch(due_runs, task_try):
            attempts = []
            for run_id, stop in collect_sorted_rows(
                due_runs, "run_id", "bus_stop_code"
            ):
                requests.append((stop, task_try))
                status = 200 if successful_try_by_stop.get(stop) == task_try else 401
                attempt = make_attempt_row(
                    run_id, task_try, time, status, json.dumps(payload(time, 5))
                )
                attempts.append({**attempt, "task_try": task_try})
            return make_df(spark, attempts, FETCH_ATTEMPTS)

        runs = make_df(
            spark, [run(2 * hour, time, "A"), run(2 * hour + 1, time, "B")], POLL_RUNS
        )
        return (
            collection.run_cycle(runs, fetch, str(tmp_path / "raw"), output, 0),
            requests,
        )

    return run_cycle_at


def test_cycle_retries_once_raises_on_failure_and_preserves_existing_files(
    spark, tmp_path, output, cycle
):
    assert cycle(3) == ([], [])
    assert cycle(10, A=1, B=1) == ([DAY], [("A", 1), ("B", 1)])
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert cycle(11, A=1, B=2) == ([DAY], [("A", 1), ("B", 1), ("B", 2)])
    with pytest.raises(
        collection.PollingCycleError, match="None of 2 due runs was answered: HTTP 401"
    ):
        cycle(12)

    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(
        Warehouse(spark, output).run_outcomes.read(), "run_id", "outcome"
    ) == [
        *[(20, "first_call"), (21, "first_call"), (22, "first_call")],
        *[(23, "recovered"), (24, "failed"), (25, "failed")],
    ]


def test_cycle_fails_without_fetching_after_incomplete_pull(
    spark, tmp_path, output, cycle
):
    route_list.update_routes(
        make_df(spark, [make_route_page_row(2, "05:00", 0, "cut off")], ROUTE_PAGES),
        output,
    )
    with pytest.raises(
        collection.PollingCycleError, match="district east is incomplete"
    ):
        cycle(10, A=1, B=1)
    assert not (tmp_path / "raw").exists()


def test_groups_cycles_by_scheduled_time_and_keeps_manual_runs_separate(spark):
    schedule = {1: "10:00", 2: "10:00", 3: "10:00", 4: "10:02", 5: None, 6: None}
    runs = [
        (n, time and parse_time(time), "run" if n % 3 else "outside")
        for n, time in schedule.items()
    ]
    attempts = [
        make_attempt_row(1, 1, "10:00"),
        make_attempt_row(3, 1, "10:00"),
        make_attempt_row(4, 1, "10:02", body="[]"),
    ]
    attempts += [{**make_attempt_row(5, 1, "11:00"), "task_try": 2}]
    cycles = summarise_cycles(
        make_df(
            spark, runs, "run_id bigint, scheduled_at timestamp_ntz, decision string"
        ),
        make_df(spark, attempts * 2, FETCH_ATTEMPTS),
    )
    assert collect_sorted_rows(cycles.drop("scheduled_at")) == [
        (1, 3, 2, 1, 1, "partial"),
        (4, 1, 1, 0, 1, "failed"),
        (5, 1, 1, 1, 1, "ok"),
        (6, 1, 0, 0, 0, "skipped"),
    ]


def test_gating_uses_pulls_as_of_run_start(spark, output):
    pages = [
        make_route_page_row(1, "08:00", 0, [make_route_entry("A", "0900", "1000")]),
        make_route_page_row(
            2, "11:00", 0, [make_route_entry("A", "1200", "2000")], district="west"
        ),
        make_route_page_row(3, "12:00", 0, "cut off", district="west"),
        make_route_page_row(4, "13:00", 0, "cut off"),
        make_route_page_row(5, "14:00", 0, [make_route_entry("B")]),
        make_route_page_row(6, "15:00", 0, [], district="west"),
    ]
    start_times = [
        "07:59",
        "08:00",
        "10:20",
        "11:00",
        "12:00",
        "13:00",
        "14:00",
        "15:00",
    ]
    runs = make_df(
        spark, [run(n, time, "A") for n, time in enumerate(start_times)], POLL_RUNS
    )
    decisions = route_list.check_service_hours_from_pulls(
        runs, make_df(spark, pages, ROUTE_PAGES), output
    )
    assert collect_sorted_rows(
        decisions, "run_id", "decision", "window_end", "failed_district"
    ) == [
        (0, "no_window", None, None),
        (1, "outside", parse_time("10:20"), None),
        (2, "run", parse_time("10:20"), None),
        (3, "run", parse_time("20:20"), None),
        (4, "pull_failed", None, "west"),
        (5, "pull_failed", None, "east"),
        (6, "pull_failed", None, "west"),
        (7, "no_window", None, None),
    ]


def test_gating_of_multi_district_stop_matches_reference_sql(spark, tmp_path):
    rng, pages = random.Random(4), []
    for page_id, minute in enumerate(rng.sample(range(1440), 90)):
        hours = (
            f"{rng.randrange(*hour_range):02}00" for hour_range in ((0, 12), (12, 24))
        )
        body = rng.choices(
            [[make_route_entry("A", *hours)], [], "cut off"], [16, 4, 1]
        )[0]
        time = parse_time("00:00") + timedelta(minutes=minute)
        pages.append(
            make_route_page_row(page_id, time, 0, body, district=rng.choice("klmnopq"))
        )
    runs = [
        run(n, parse_time("00:00") + timedelta(minutes=n), "A")
        for n in range(0, 1440, 3)
    ]
    write_parquet(tmp_path / "route_pages.parquet", pages, ROUTE_PAGES)
    write_parquet(tmp_path / "poll_runs.parquet", runs, POLL_RUNS)
    decisions = Result.of(pull_and_gate_job(spark, str(tmp_path)))
    assert_matches_sql(decisions, load_sql("decisions_by_known_pulls"), str(tmp_path))


def test_route_versions_are_not_broadcast_even_for_small_inputs(spark):
    pages = make_df(
        spark,
        [
            make_route_page_row(
                1, "08:00", 0, [make_route_entry("A"), make_route_entry("B")]
            )
        ],
        ROUTE_PAGES,
    )
    runs = make_df(spark, [run(1, "09:00", "A")], POLL_RUNS)
    pulls = audit_pulls(pages)
    decisions = gate_by_pulls(runs, pulls, parse_pull_routes(pages, pulls))
    version_join_pattern = r"(\w+Join) \[bus_stop_code#\d+, (?:since|until|level)#"
    assert (
        re.findall(version_join_pattern, get_executed_plan(decisions))
        == ["SortMergeJoin"] * 3
    )
    assert collect_sorted_rows(decisions, "run_id", "decision") == [(1, "run")]
