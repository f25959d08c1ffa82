"""Geospatial expressions for bus positions, which the feed reports as strings in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbclock.functions.expressions import full_match_sql

EARTH_RADIUS_KM = 6371
CELLS_PER_DEGREE = 500

_LATITUDE_PATTERN = r"-?0*(?:[1-8]?\d(?:\.\d+)?|90(?:\.0+)?)"
_LONGITUDE_PATTERN = r"-?0*(?:(?:1[0-7]\d|[1-9]?\d)(?:\.\d+)?|180(?:\.0+)?)"
_NOT_ALL_ZEROS = r"(?=[^1-9]*+[1-9])"


def is_valid_position(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are plain decimals in range, and not an untracked bus's (0, 0).

    The range is checked on the string, so precision loss cannot affect it. Never returns null.
    """
    coordinates = f"concat({latitude}, ' ', {longitude})"
    is_valid = full_match_sql(
        coordinates, f"{_NOT_ALL_ZEROS}{_LATITUDE_PATTERN} {_LONGITUDE_PATTERN}"
    )
    return F.expr(f"coalesce({is_valid}, false)")


def grid_cell(degrees: str) -> Column:
    """Return the exact grid index of a valid coordinate.

    Cell boundaries are multiples of 0.001 degrees. Past the third decimal place it only matters
    whether any digit is non-zero, so strings too long for a decimal keep just the first such digit.
    """
    truncated = rf"regexp_replace({degrees}, r'(\.\d\d\d)0*([1-9]?)\d*', '$1$2')"
    as_decimal = f"try_cast(if(length({degrees}) <= 12, {degrees}, {truncated}) AS decimal(13, 10))"
    return F.expr(f"int(floor({as_decimal} * {CELLS_PER_DEGREE}))")


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the haversine distance between numeric positions; exactly 0 if they are equal."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")
