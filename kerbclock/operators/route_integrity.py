"""Validate that each route in the route list is a contiguous sequence of stops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.schemas import ROUTE_KEY, TIMETABLE_COLUMNS

_FAULT_COLUMNS = (
    "unplaced_rows",
    "missing_calls",
    "conflicting_calls",
    "backward_calls",
)


def check_routes(routes: DataFrame) -> DataFrame:
    """Return each route's stop count (``calls``), fault counts and validity flag (``sound``).

    A row is *unplaced* if it lacks a stop code or a ``stop_sequence`` of at least 1. Other rows are
    grouped into one call per sequence number. A call is *conflicting* if its rows differ in stop,
    distance or times, and *backward* if its minimum finite distance is below that of the nearest
    earlier call that has one. A route with a null key is invalid.
    """
    valid_sequence = F.expr(
        "if(bus_stop_code IS NOT NULL AND stop_sequence >= 1, stop_sequence, NULL)"
    )
    values = F.struct("bus_stop_code", "distance_km", *TIMETABLE_COLUMNS)
    finite_km = F.expr("if(abs(distance_km) < double('inf'), distance_km, NULL)")
    has_valid_sequence = valid_sequence.isNotNull()
    calls = routes.groupBy(*ROUTE_KEY, valid_sequence.alias("place")).agg(
        F.count_if(~has_valid_sequence).alias("unplaced"),
        (F.min(values) != F.max(values)).alias("differs"),
        F.min(F.when(has_valid_sequence, finite_km)).alias("km"),
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("place")
    preceding_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    validity_conditions = [f"{name} = 0" for name in _FAULT_COLUMNS] + [
        f"{key} IS NOT NULL" for key in ROUTE_KEY
    ]
    return (
        calls.withColumn(
            "km_before", F.last("km", ignorenulls=True).over(preceding_window)
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.expr("count(place) AS calls"),
            F.expr("sum(unplaced) AS unplaced_rows"),
            F.expr("coalesce(max(place), 0) - count(place) AS missing_calls"),
            F.expr("count_if(differs AND place IS NOT NULL) AS conflicting_calls"),
            F.expr("count_if(km < km_before) AS backward_calls"),
        )
        .withColumn("sound", F.expr(" AND ".join(validity_conditions)))
    )
