"""Tests that compare sketch estimates with exact values."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from kerbclock.operators import sketches
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    make_arrivals_df,
    parse_time,
    make_df,
    record,
)
from tests.support.comparison import collect_sorted_rows


def test_quantile_rank_error_is_within_half_a_percent(spark):
    sample_lognormal = random.Random(1).lognormvariate
    etas_by_service = {
        service: sorted(int(sample_lognormal(6, 1)) for _ in range(8000))
        for service in ("7", None)
    }
    rows = [
        ("NORTH", service, eta)
        for service, etas in etas_by_service.items()
        for eta in etas
    ]
    etas_by_group = {
        ("service", service): etas for service, etas in etas_by_service.items()
    }
    etas_by_group["operator", None] = sorted(
        etas_by_service["7"] + etas_by_service[None]
    )

    first_buses_df = make_df(
        spark, rows, "operator string, service_no string, eta bigint"
    )
    estimates = sketches.wait_quantiles(first_buses_df).collect()
    assert len(estimates) == len(etas_by_group)
    for row in estimates:
        etas = etas_by_group[row.grain, row.service_no]
        assert row.observations == len(etas)
        for quantile, minutes in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            eta = round(minutes * 100)
            lower_rank = bisect_left(etas, eta)
            upper_rank = bisect_right(etas, eta)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(etas) - 0.005
                <= quantile
                <= upper_rank / len(etas) + 0.005
            )


def test_daily_sketches_merge_without_double_counting_stops(spark):
    polls = [
        record(
            parse_time(f"{day} 06:00") + timedelta(minutes=2 * i),
            bus_stop_code=str(stop),
        )
        for day in (DAY, NEXT_DAY)
        for stop in range(100)
        for i in range(40)
    ]
    estimates_df = sketches.estimate_polls(
        sketches.sketch_polls(make_arrivals_df(spark, polls, polls))
    )
    assert collect_sorted_rows(
        estimates_df, "date", "records", "approx_polls", "approx_stops"
    ) == [
        (date, 2 * count, pytest.approx(count, rel=0.05), pytest.approx(100, rel=0.05))
        for date, count in ((None, 8000), (DAY, 4000), (NEXT_DAY, 4000))
    ]
