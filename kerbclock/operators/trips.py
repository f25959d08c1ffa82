"""Reconstruct vehicle trips by linking bus arrivals observed at different stops.

A *stop call* is a tracked bus arriving at a stop. The feed has no vehicle id, so a route's polled
stops are processed in sequence, matching each stop's calls to the open trips by how well they fit
the scheduled running time, with no overtaking allowed. An unmatched trip stays open, so it can
span any number of missed stops and cross midnight.

Matching at each stop depends on the previous stop's result, which built-in functions can't express.
It runs in a Python UDF per *block*: about one day of a session (the ``spell`` column), which is a
route's calls between two service gaps. Blocks overlap so that no trip is split. Unless every call
is assigned to exactly one trip, the session is retried with the block length and overlap doubled.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import (
    evaluate_once,
    join_null_safe,
    cumulative_window,
    unbounded_window,
)
from kerbclock.functions.clock import (
    MINUTES_PER_DAY,
    POLL_INTERVAL_SECONDS,
    from_epoch_seconds,
)
from kerbclock.functions.time_parsing import parse_hhmm
from kerbclock.operators.tracks import TRACK_KEY
from kerbclock.operators.trip_linking import (
    SLACK_SECONDS,
    SLACK_FRACTION,
    StopCall,
    number_trips,
)
from kerbclock.schemas import ROUTE_KEY, STOP_SERVICE_KEY, TIMETABLE_COLUMNS
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize

# An estimate within this many seconds of its fetch time is accurate enough to use as the arrival.
_NEAR_SECONDS = 300
# Session gap: a route's session ends after this long with no arrival at any polled stop.
_BREAK_SECONDS = 3 * 3600
_BLOCK_SECONDS = 24 * 3600

# Fallback running times: per km if the timetable is unparseable, per stop if distance is missing too.
_FALLBACK_SECONDS_PER_KM = 180
_FALLBACK_SECONDS_PER_STOP = 90

_ROUTE_DAY_KEY = ("date", *ROUTE_KEY)
_SPELL_KEY = (*ROUTE_KEY, "spell")


def _extract_arrivals(tracks: DataFrame) -> DataFrame:
    """Return tracks that reached their stop, keeping the later of two duplicates across midnight."""
    stop_window = Window.partitionBy(*STOP_SERVICE_KEY).orderBy("last_due")
    dedup_window = stop_window.rangeBetween(
        -POLL_INTERVAL_SECONDS // 2, POLL_INTERVAL_SECONDS // 2
    )
    return (
        tracks.filter(f"abs(last_due - last_fetch) <= {_NEAR_SECONDS}")
        .withColumn("last_date", F.max("date").over(dedup_window))
        .filter("date = last_date")
        .select(
            "date",
            *STOP_SERVICE_KEY,
            F.col("last_due").alias("arrival"),
            F.md5(F.to_json(F.struct(*TRACK_KEY))).alias("track_id"),
        )
    )


def _scheduled_seconds(origin: str, destination: str) -> Column:
    """Estimate the scheduled running time between two route positions.

    Uses the median difference of their first and last bus times, else distance, else stop count.
    """
    time_diffs = F.zip_with(
        f"{origin}.times",
        f"{destination}.times",
        lambda a, b: F.pmod(b - a, MINUTES_PER_DAY),
    )
    forward_diffs = F.sort_array(
        F.filter(time_diffs, lambda minutes: minutes < MINUTES_PER_DAY / 2)
    )
    distance_km = F.expr(f"{destination}.distance_km - {origin}.distance_km")
    num_stops = F.expr(f"bigint({destination}.stop_sequence) - {origin}.stop_sequence")
    return F.coalesce(
        F.get(forward_diffs, (F.size(forward_diffs) / 2).cast("int")) * 60,
        F.when(distance_km > 0, distance_km * _FALLBACK_SECONDS_PER_KM).try_cast(
            "bigint"
        ),
        num_stops * _FALLBACK_SECONDS_PER_STOP,
    )


def _polled_route_stops(routes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Number each route's polled positions (``place``) and add the cumulative ``scheduled`` time.

    A stop has multiple positions if it is a terminus of two directions or a loop visits it twice.
    """
    times = F.array(*map(parse_hhmm, TIMETABLE_COLUMNS)).alias("times")
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        "stop_sequence", "bus_stop_code"
    )
    leg_seconds = F.coalesce(_scheduled_seconds("before", "place"), F.lit(0))
    return (
        routes.dropna(subset=["direction", "stop_sequence"])
        .join(arrivals.select(*STOP_SERVICE_KEY).distinct(), list(STOP_SERVICE_KEY))
        .groupBy(*ROUTE_KEY, "stop_sequence", "bus_stop_code")
        .agg(F.max(F.struct("stop_sequence", "distance_km", times)).alias("place"))
        .withColumns(
            {
                "place_no": F.row_number().over(route_window),
                "before": F.lag("place").over(route_window),
            }
        )
        .withColumn(
            "scheduled",
            F.sum(leg_seconds.cast("double")).over(cumulative_window(route_window)),
        )
        .drop("stop_sequence", "before")
    )


def _sessionize_calls(calls: DataFrame) -> DataFrame:
    """Add each call's session start (``spell``), ``spell_end`` and ``longest_trip`` upper bound.

    Calls are bucketed into periods as long as the session gap. No gap can fall within one period,
    so only each period's first and last arrival need to be sorted.
    """
    keys = [*ROUTE_KEY, "period"]
    calls = calls.withColumn("period", F.floor(F.col("arrival") / _BREAK_SECONDS))
    max_duration = (1 + SLACK_FRACTION) * F.col("scheduled") + SLACK_SECONDS * F.col(
        "place_no"
    )
    periods = calls.groupBy(*keys).agg(
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
        F.max(F.ceil(max_duration)).alias("slowest"),
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("period")
    session_window = Window.partitionBy(*_SPELL_KEY)
    is_same_session = (
        F.col("first") - F.lag("last").over(route_window) <= _BREAK_SECONDS
    )
    sessions = (
        periods.withColumn(
            "begins", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("spell", F.max("begins").over(route_window))
        .withColumn("spell_end", F.max("last").over(session_window))
        .withColumn("longest_trip", F.max("slowest").over(session_window))
    )
    return join_null_safe(
        calls, sessions.select(*keys, "spell", "spell_end", "longest_trip"), keys
    )


def _link_blocks(calls: DataFrame, scale: int) -> DataFrame:
    """Assign each call a ``trip`` in every ``block`` that includes it.

    A block owns the trips that start in it, flagged by ``claims``. Its overlap covers those trips
    in full, plus hours of neighbouring trips. ``scale`` multiplies both block length and overlap.
    """

    @F.arrow_udf("array<bigint>")
    def number_trips_udf(blocks: pa.Array) -> pa.Array:
        trip_numbers = (
            number_trips([StopCall(**call) for call in block.as_py()])
            for block in blocks
        )
        return pa.array(trip_numbers, pa.list_(pa.int64()))

    overlap = scale * (F.col("longest_trip") + _BREAK_SECONDS)
    block_length = F.greatest(F.lit(scale * _BLOCK_SECONDS), 2 * overlap)

    def get_block_id(time: Column) -> Column:
        clamped_time = F.least(F.greatest(time, "spell"), "spell_end")
        return F.floor((clamped_time - F.col("spell")) / block_length)

    block_ids = F.sequence(
        get_block_id(F.col("arrival") - overlap),
        get_block_id(F.col("arrival") + overlap),
    )
    km = F.coalesce("place.distance_km", F.lit(float("nan")))
    timing = F.struct(*StopCall._fields).alias("timing")
    call_struct = F.struct(timing, "track_id", "date", "bus_stop_code", "place")
    trip_starts = F.transform(
        "trip", lambda first_idx: F.col("call")[first_idx]["timing"]["arrival"]
    )
    owns_trip = (get_block_id(F.col("began")) == F.col("block")).alias("claims")
    block_key = [*_SPELL_KEY, "spell_end", "longest_trip", "block"]
    return (
        calls.withColumns({"km": km, "block": F.explode(block_ids)})
        .groupBy(*block_key)
        .agg(F.sort_array(F.collect_list(call_struct)).alias("call"))
        .withColumn(
            "trip", evaluate_once(number_trips_udf("call.timing").cast("array<int>"))
        )
        .withColumn("began", trip_starts)
        .select(*block_key, F.inline(F.arrays_zip("call", "trip", "began")))
        .select(
            *_SPELL_KEY, "block", "trip", owns_trip, "call.*", "call.timing.arrival"
        )
    )


def _assign_trips(calls: DataFrame) -> DataFrame:
    """Add each call's ``trip`` number and the ``spell`` and ``block`` in which that trip starts."""
    ship_library(calls.sparkSession)
    pending = materialize(_sessionize_calls(calls))
    resolved = []
    while True:
        linked = materialize(_link_blocks(pending, scale=2 ** len(resolved)))
        owner_counts = linked.groupBy(*_SPELL_KEY, "track_id", "timing.place_no").agg(
            F.count_if("claims").alias("n_claims")
        )
        retry_sessions = materialize(
            owner_counts.filter("n_claims != 1").select(*_SPELL_KEY).distinct()
        )
        resolved.append(
            join_null_safe(
                linked.filter("claims"), retry_sessions, _SPELL_KEY, "left_anti"
            )
        )
        if retry_sessions.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        pending = join_null_safe(pending, retry_sessions, _SPELL_KEY, "left_semi")


def _resolve_route_positions(calls: DataFrame) -> DataFrame:
    """Keep each arrival's linked route positions, or its earliest position if none was linked."""
    priority_window = Window.partitionBy("track_id").orderBy(
        F.desc("is_linked"), "place.stop_sequence", "direction"
    )
    ranked = calls.withColumn("choice", F.row_number().over(priority_window))
    return ranked.filter("is_linked OR choice = 1")


def reconstruct_trips(tracks: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per stop call, with its trip and the running time from the previous call.

    An arrival at a terminus can end one trip and start the next. An unmatched call becomes a
    single-call trip. A trip's ``trip_id`` and ``date`` depend only on its first call.
    """
    arrivals = materialize(_extract_arrivals(tracks))
    calls = arrivals.join(_polled_route_stops(routes, arrivals), list(STOP_SERVICE_KEY))
    trip_window = Window.partitionBy(*_SPELL_KEY, "block", "trip").orderBy("arrival")
    call_id = F.concat_ws("-", "track_id", "direction", "place.stop_sequence")
    trip_columns = {
        "trip_id": F.first(call_id).over(cumulative_window(trip_window)),
        "date": F.first("date").over(cumulative_window(trip_window)),
        "call_no": F.row_number().over(trip_window),
        "previous": F.lag(F.struct("bus_stop_code", "arrival", "place")).over(
            trip_window
        ),
        "is_linked": F.count("*").over(unbounded_window(trip_window)) > 1,
    }
    return (
        _resolve_route_positions(_assign_trips(calls).withColumns(trip_columns))
        .withColumn("arrived_at", from_epoch_seconds("arrival"))
        .withColumn("scheduled_seconds", _scheduled_seconds("previous.place", "place"))
        .selectExpr(
            *_ROUTE_DAY_KEY,
            "trip_id",
            "call_no",
            "bus_stop_code",
            "place.stop_sequence",
            "arrived_at",
            "previous.bus_stop_code AS prev_stop_code",
            "arrival - previous.arrival AS running_seconds",
            "scheduled_seconds",
            "round(place.distance_km - previous.place.distance_km, 3) AS distance_km",
        )
    )


def running_times(trips: DataFrame) -> DataFrame:
    """Aggregate median, p90 and scheduled running times and mean speed per route leg."""
    quantiles = F.percentile_approx("running_seconds", [0.5, 0.9])
    return (
        trips.filter("running_seconds IS NOT NULL")
        .groupBy(
            *ROUTE_KEY,
            F.col("prev_stop_code").alias("from_stop_code"),
            F.col("bus_stop_code").alias("to_stop_code"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.max("scheduled_seconds").alias("scheduled_seconds"),
            quantiles[0].alias("median_running_seconds"),
            quantiles[1].alias("p90_running_seconds"),
            (F.max("distance_km") * 3600 / F.avg("running_seconds")).alias(
                "mean_speed_kmh"
            ),
        )
    )
