"""Derive service hours from the first and last bus times in the route list.

A stop's *polling window* opens shortly before its earliest first bus and closes a fixed buffer
after its latest last bus. Collectors only poll inside this window.

The route list grows with the network, so no join here forces a broadcast. Spark broadcasts the
hours while they are under its size threshold; above it, both sides are shuffled and adaptive
query execution splits the skewed partitions of busy stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join, unbounded_window
from kerbclock.functions import clock
from kerbclock.functions.time_parsing import is_no_service_marker, parse_hhmm
from kerbclock.operators.kpis import measures, aggregate_series
from kerbclock.operators.rollover import score_snapshots, series_window
from kerbclock.schemas import SERIES_KEY, STOP_SERVICE_KEY, TIMETABLE_COLUMNS

# Polling starts 5 minutes before the first bus and ends 20 minutes after the last.
OPENING_BUFFER_MINUTES = 5
CLOSING_BUFFER_MINUTES = 20


def _is_unparseable(column: str) -> Column:
    return parse_hhmm(column).isNull() & ~is_no_service_marker(column)


def unreadable_times(routes: DataFrame) -> DataFrame:
    """Return timetable entries that are neither ``HHMM`` nor blank, with their row counts."""
    return (
        routes.unpivot(
            list(STOP_SERVICE_KEY), list(TIMETABLE_COLUMNS), "time_column", "time_text"
        )
        .filter(_is_unparseable("time_text"))
        .groupBy(*STOP_SERVICE_KEY, "time_column", "time_text")
        .agg(F.count("*").alias("route_rows"))
    )


def _unpivot_timetables(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot route rows by day type, with ``first_bus`` and ``last_bus`` in minutes.

    ``last_overnight`` is ``last_bus``, shifted to the next day if it precedes ``first_bus``.
    """
    unpivot_sql = """stack(3,
        'WD', wd_first_bus, wd_last_bus,
        'SAT', sat_first_bus, sat_last_bus,
        'SUN', sun_first_bus, sun_last_bus
    ) AS (day_type, first_text, last_text)"""
    overnight_sql = f"last_bus + if(last_bus < first_bus, {clock.MINUTES_PER_DAY}, 0)"
    return (
        routes.selectExpr(*STOP_SERVICE_KEY, *extra_columns, unpivot_sql)
        .withColumns(
            {"first_bus": parse_hhmm("first_text"), "last_bus": parse_hhmm("last_text")}
        )
        .withColumn("last_overnight", F.expr(overnight_sql))
    )


def service_hours(routes: DataFrame) -> DataFrame:
    """Return each service's first and last operating minute per stop and day type.

    ``last_minute`` can exceed 1440 for services that run past midnight.
    """
    is_valid = F.expr("first_bus IS NOT NULL AND last_bus IS NOT NULL")
    bad_times = F.count_if(_is_unparseable("first_text")) + F.count_if(
        _is_unparseable("last_text")
    )
    return (
        _unpivot_timetables(routes)
        .groupBy(*STOP_SERVICE_KEY, "day_type")
        .agg(
            F.min(F.when(is_valid, F.col("first_bus"))).alias("first_minute"),
            F.max(F.when(is_valid, F.col("last_overnight"))).alias("last_minute"),
            bad_times.alias("bad_times"),
        )
    )


def stop_time_aggregates() -> list[Column]:
    """Return aggregate expressions that merge :func:`stop_times` rows, keeping the column names."""
    return [
        F.sum("route_rows").alias("route_rows"),
        F.min("first_bus").alias("first_bus"),
        *(F.max(name).alias(name) for name in ("last_bus", "last_overnight")),
    ]


def stop_times(routes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the earliest first bus and latest last bus per stop, day type and ``extra_keys``."""
    timetables = _unpivot_timetables(
        routes.filter("bus_stop_code IS NOT NULL"), *extra_keys
    )
    counted = timetables.withColumn("route_rows", F.lit(1))
    return counted.groupBy("bus_stop_code", "day_type", *extra_keys).agg(
        *stop_time_aggregates()
    )


def to_stop_hours(times: DataFrame) -> DataFrame:
    """Convert :func:`stop_times` to buffered polling windows, in seconds after midnight.

    ``closes`` applies no overnight adjustment, so a last bus at 0015 falls early on the same day;
    ``closes_overnight`` shifts it to the next day. All bounds are null if either the first or the
    last bus is missing.
    """
    has_window = F.expr("first_bus IS NOT NULL AND last_bus IS NOT NULL")
    bounds = {
        "opens": F.col("first_bus") - OPENING_BUFFER_MINUTES,
        "closes": F.col("last_bus") + CLOSING_BUFFER_MINUTES,
        "closes_overnight": F.col("last_overnight") + CLOSING_BUFFER_MINUTES,
    }
    bounds_seconds = {
        name: F.when(has_window, minute * 60) for name, minute in bounds.items()
    }
    return times.withColumns(bounds_seconds).drop(
        "first_bus", "last_bus", "last_overnight"
    )


def stop_hours(routes: DataFrame) -> DataFrame:
    """Return each stop's polling window per day type; see :func:`to_stop_hours`."""
    return to_stop_hours(stop_times(routes))


def filter_to_polled_stops(routes: DataFrame, records: DataFrame) -> DataFrame:
    """Filter routes to the stops in ``records``, leaving their :func:`stop_hours` unchanged.

    Spark decides whether to broadcast the hours from the route list's on-disk size, which is far
    smaller than their in-memory size in each task. Only stop codes are read from ``records``.
    """
    return routes.join(
        records.select("bus_stop_code").distinct(), "bus_stop_code", "left_semi"
    )


def with_stop_hours(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add :func:`stop_hours` for each row's stop and ``date``; null for stops not in ``routes``."""
    with_day_type = df.withColumn("day_type", clock.day_type("date"))
    return with_day_type.join(
        repartition_for_skew_join(stop_hours(routes)),
        ["bus_stop_code", "day_type"],
        "left",
    )


def _timestamp_on_date(seconds_after_midnight: str) -> Column:
    return clock.from_epoch_seconds(
        clock.start_of_day_seconds("date") + F.col(seconds_after_midnight)
    )


def _stop_hours_by_date(
    routes: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    if last_date < first_date:
        raise ValueError(f"The calendar cannot end on {last_date}, before {first_date}")
    dates = F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    return (
        stop_hours(routes)
        .withColumn("date", F.explode(dates.cast("array<string>")))
        .filter(clock.day_type("date") == F.col("day_type"))
    )


def service_windows(routes: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Return each stop's polling window for every date in an inclusive range."""
    return _stop_hours_by_date(routes, first_date, last_date).select(
        "bus_stop_code",
        "date",
        "route_rows",
        _timestamp_on_date("opens").alias("window_start"),
        _timestamp_on_date("closes").alias("window_end"),
    )


def overnight_windows(routes: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Return polling windows extended for last buses after midnight, with the minutes added."""
    return _stop_hours_by_date(routes, first_date, last_date).select(
        "bus_stop_code",
        "date",
        _timestamp_on_date("opens").alias("window_start"),
        _timestamp_on_date("closes_overnight").alias("window_end"),
        F.expr("int((closes_overnight - closes) div 60)").alias("minutes_gained"),
    )


def gate_by_hours(runs: DataFrame, hours: DataFrame, *extra_keys: str) -> DataFrame:
    """Classify each polling run as ``run``, ``outside`` or ``no_window`` using its stop's hours.

    ``hours`` is the output of :func:`stop_hours` plus a ``failed_district`` column. Where that is
    set, the hours are ignored as unreliable and the decision is ``pull_failed``.
    """
    decision_sql = """CASE
        WHEN failed_district IS NOT NULL THEN 'pull_failed'
        WHEN window_start IS NULL THEN 'no_window'
        WHEN started_at BETWEEN window_start AND window_end THEN 'run'
        ELSE 'outside' END"""
    is_trusted = F.isnull("failed_district")
    bounds = {
        "window_start": _timestamp_on_date("opens"),
        "window_end": _timestamp_on_date("closes"),
    }
    return (
        runs.withColumn("date", clock.format_date("started_at"))
        .withColumn("day_type", clock.day_type("date"))
        .join(hours, ["bus_stop_code", "day_type", *extra_keys], "left")
        .withColumns(
            {name: F.when(is_trusted, bound) for name, bound in bounds.items()}
        )
        .selectExpr(
            "run_id",
            "bus_stop_code",
            "started_at",
            "coalesce(route_rows, 0) AS route_rows",
            "window_start",
            "window_end",
            f"{decision_sql} AS decision",
            "failed_district",
        )
    )


def gate_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Apply :func:`gate_by_hours`, assuming the route list is complete."""
    hours = stop_hours(routes).withColumn("failed_district", F.lit(None).cast("string"))
    return gate_by_hours(runs, repartition_for_skew_join(hours)).drop("failed_district")


def _flag_in_service(snapshots: DataFrame, routes: DataFrame) -> DataFrame:
    in_window = clock.second_of_day("fetch_second").between(
        F.col("opens"), F.col("closes")
    )
    return with_stop_hours(snapshots, routes).withColumn(
        "in_service", in_window.eqNullSafe(True)
    )


def in_service_snapshots(snapshots: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the snapshots fetched within their stop's polling window for the same date."""
    return (
        _flag_in_service(snapshots, routes)
        .filter("in_service")
        .select(*snapshots.columns)
    )


def in_service_kpis(snapshots: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute daily KPIs using only snapshots in the polling window, and count those excluded."""
    excluded_count = F.count_if(~F.col("in_service")).over(
        unbounded_window(series_window())
    )
    in_service = (
        _flag_in_service(snapshots, routes)
        .withColumn("excluded", excluded_count)
        .filter("in_service")
    )
    aggregated = aggregate_series(
        score_snapshots(in_service), F.max("excluded").alias("snapshots_excluded")
    )
    return aggregated.select(*SERIES_KEY, *measures(), "snapshots_excluded")
