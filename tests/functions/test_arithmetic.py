"""Test rounding, clamping, date and grid functions against Python's exact arithmetic."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbclock.functions import clock, exact, geo
from kerbclock.functions.expressions import parse_integer
from kerbclock.functions.loads import load_category
from tests.support.builders import parse_time, evaluate_expression


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 1000)), min_size=30
    )
)
@example([(450, 4), (-450, 4), (201, 2), (1, 3), (-1, 3)])
def test_mean_rounds_half_away_from_zero(spark, cases):
    def reference_mean(total: int, count: int) -> float:
        return float((Decimal(total) / count).quantize(1, ROUND_HALF_UP) / 100)

    actual = evaluate_expression(
        spark, exact.rounded_mean("total", "n"), cases, "total bigint, n bigint"
    )
    assert actual == {case: reference_mean(*case) for case in cases}


def test_percentage_is_null_for_zero_denominator(spark):
    expected = {(1, 3): 33.33, (1, 32): 3.13, (0, 0): None}
    percentage = exact.rounded_percentage("part", "whole")
    assert (
        evaluate_expression(spark, percentage, expected, "part bigint, whole bigint")
        == expected
    )


def test_converts_seconds_to_minute_hundredths(spark):
    expected = {
        seconds: round(Fraction(seconds * 100, 60)) for seconds in range(-130, 130)
    }
    assert (
        evaluate_expression(
            spark, exact.seconds_to_minute_hundredths("x"), expected, "x bigint"
        )
        == expected
    )


def test_clamp_preserves_null(spark):
    expected = {-11: -10, -10: -10, 3: 3, 11: 10, None: None}
    assert (
        evaluate_expression(spark, exact.clamp("x", -10, 10), expected, "x bigint")
        == expected
    )


def test_poll_file_name_preserves_time_in_dst_gap(spark):
    expected = {parse_time("01:30:05.999999"): "2026-03-29_01-30-05.json"}
    file_name = clock.poll_file_name(clock.to_epoch_seconds("x"))
    assert (
        evaluate_expression(spark, file_name, expected, "x timestamp_ntz") == expected
    )


def test_day_type_distinguishes_weekday_saturday_and_sunday(spark):
    expected = {
        "2026-03-27": "WD",
        "2026-03-28": "SAT",
        "2026-03-29": "SUN",
        "2026-03-30": "WD",
    }
    assert evaluate_expression(spark, clock.day_type("x"), expected) == expected


def test_load_category_requires_exact_code(spark):
    known = {"SEA": "light", "SDA": "medium", "LSD": "heavy"}
    expected = known | dict.fromkeys(["sea", "LSD ", "", None], "unknown")
    assert evaluate_expression(spark, load_category("x"), expected) == expected


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    expected = {
        "1": 1,
        "-07": -7,
        "1.0": None,
        " 1": None,
        "true": None,
        "2147483648": None,
    }
    assert evaluate_expression(spark, parse_integer("x"), expected) == expected


def test_valid_positions_are_plain_decimals_within_range(spark):
    valid = [("1.3", "103.8"), ("-90", "180.000"), ("0", "0.0001"), ("001", "-1")]
    invalid = [
        ("0.0", "-0"),
        ("90." + "0" * 40 + "1", "1"),
        ("1e1", "1"),
        (".5", "1"),
        ("1", None),
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    is_valid = geo.is_valid_position("lat", "lon")
    assert (
        evaluate_expression(spark, is_valid, expected, "lat string, lon string")
        == expected
    )


def test_grid_cell_is_exact_at_boundaries(spark):
    coordinates = [
        "-0.0001",
        "0.002",
        "1.294",
        "-1.294",
        "180",
        "0.001" + "9" * 50,
        f"-0.002{'0' * 50}1",
    ]
    expected = {text: math.floor(Fraction(text) * 500) for text in coordinates}
    assert evaluate_expression(spark, geo.grid_cell("x"), coordinates) == expected


def test_great_circle_distances(spark):
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    expected = {
        (1.3, 103.8, 1.3, 103.8): 0,
        (0.0, 179.5, 0.0, -179.5): half_circumference / 180,
        (90.0, 0.0, -90.0, 0.0): half_circumference,
    }
    schema = "a double, b double, c double, d double"
    distances = evaluate_expression(
        spark, geo.great_circle_km(*"abcd"), expected, schema
    )
    assert distances == pytest.approx(expected)
