"""Tests for the models on holdout dates, compared with simple baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kerbclock.models.crowding_forecast import forecast_crowding
from kerbclock.models.eta_correction import correct_estimates
from kerbclock.models.holdout import on_latest_dates
from kerbclock.models.off_time_risk import predict_off_time
from kerbclock.operators import tracks
from kerbclock.operators.records import typed_records
from kerbclock.operators.rollover import score_snapshots
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.plans import inputs
from tests.support.builders import NEXT_DAY, make_arrivals_df, make_poll_records
from tests.support.comparison import collect_sorted_rows
from tests.support.timetabled import simulate_stop_polls, add_dirty_records

HOLDOUT_START_DATE = "2026-04-03"


@pytest.fixture
def recorded(data_root) -> str:
    return str(data_root / "sf0.01")


def clipped_mean_absolute_error(waits_pdf: pd.DataFrame, column: str) -> float:
    return (
        (waits_pdf[column] - waits_pdf.actual_minutes)
        .abs()
        .clip(upper=10)
        .mean(skipna=False)
    )


def test_corrects_optimistic_feed_bias_at_unseen_stop(spark):
    def optimistic_estimates(now: int) -> list[float]:
        return [now + 0.75 * (arrival - now) for arrival in range(9, 400, 10)]

    train_rows = simulate_stop_polls("06:00", 300, optimistic_estimates)
    holdout_rows = simulate_stop_polls(
        f"{NEXT_DAY} 18:00",
        60,
        optimistic_estimates,
        bus_stop_code="new",
        service_no=None,
    )
    arrivals_df = make_arrivals_df(spark, add_dirty_records(train_rows), holdout_rows)
    sightings_df = tracks.sightings(
        tracks.mark_departures(build_snapshots(arrivals_df))
    )
    verified_df = tracks.verified_sightings(sightings_df)
    waits_pdf = correct_estimates(
        verified_df, on_latest_dates(arrivals_df, days=1)
    ).toPandas()

    assert set(waits_pdf.bus_stop_code) == {"new"}
    assert clipped_mean_absolute_error(
        waits_pdf, "predicted_minutes"
    ) < 0.6 * clipped_mean_absolute_error(waits_pdf, "feed_minutes")


def test_crowding_forecast_does_not_leak_holdout_labels(spark):
    def make_day_records(start: str, **load_by_service: str) -> list[dict]:
        return [
            row
            for service, load in load_by_service.items()
            for row in simulate_stop_polls(
                start, 60, lambda now: [99], service_no=service, loads=[load]
            )
        ]

    train_rows = make_day_records("08:00", full="LSD", empty="SEA")
    holdout_rows = make_day_records(
        f"{NEXT_DAY} 08:00", full="SEA", empty="LSD", new="SDA", unlabelled="?"
    )
    arrivals_df = make_arrivals_df(spark, add_dirty_records(train_rows + holdout_rows))
    forecast_df = forecast_crowding(
        typed_records(arrivals_df, [1]), on_latest_dates(arrivals_df, days=1)
    )

    forecast_by_service = {row.service_no: row for row in forecast_df.collect()}
    assert set(forecast_by_service) == {"full", "empty", "new", None}
    assert (
        forecast_by_service["full"].p_heavy > 0.9
        and forecast_by_service["empty"].p_light > 0.9
    )
    assert np.allclose(
        [
            row.p_light + row.p_medium + row.p_heavy
            for row in forecast_by_service.values()
        ],
        1,
    )


def test_off_time_risk_does_not_leak_current_or_future_polls(spark, data_root):
    paired_polls = [
        make_poll_records(f"2026-05-01 10:0{2 * i}", *etas, bus_stop_code=stop)
        for stop, later_etas in (
            ("steady", [(8, 18), (6, 16)]),
            ("slipping", [(30,), (50, 55)]),
        )
        for i, etas in enumerate([(10, 20), *later_etas])
    ]
    history_df = inputs.load_arrivals(spark, str(data_root / "sf0.001"))
    scored_df = score_snapshots(
        build_snapshots(history_df.union(make_arrivals_df(spark, *paired_polls)))
    )
    risks_df = predict_off_time(scored_df, F.col("date") == "2026-05-01")
    steady_row, slipping_row = collect_sorted_rows(
        risks_df.where("fetch_timestamp LIKE '%10:02:00'"), "off_time", "risk"
    )
    assert (steady_row[0], slipping_row[0]) == (0, 1)
    assert steady_row[1] == slipping_row[1]


def test_falls_back_to_feed_eta_and_uniform_load_probabilities_without_training_data(
    spark,
):
    arrivals_df = make_arrivals_df(
        spark, make_poll_records("10:00", 3), make_poll_records("10:02", 2)
    )
    is_holdout = F.lit(True)
    sightings_df = tracks.sightings(
        tracks.mark_departures(build_snapshots(arrivals_df))
    )
    waits_df = correct_estimates(tracks.verified_sightings(sightings_df), is_holdout)
    assert collect_sorted_rows(
        waits_df, "feed_minutes", "actual_minutes", "predicted_minutes"
    ) == [(3, 4, 3)]
    forecast_df = forecast_crowding(typed_records(arrivals_df, ranks=[1]), is_holdout)
    assert (
        collect_sorted_rows(forecast_df, "p_light", "p_medium", "p_heavy")
        == [(1 / 3,) * 3] * 2
    )
