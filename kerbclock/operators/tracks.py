"""Track individual buses across the polls of one stop to derive departures, tracks and headways.

The window and grouping keys here extend the series key, so they reuse the partitioning from bus
matching without another shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import cumulative_window, unbounded_window
from kerbclock.functions.clock import format_timestamp, from_epoch_seconds
from kerbclock.functions.exact import percentage
from kerbclock.operators.rollover import (
    MAX_GAP_MINUTES,
    ROLLOVER_THRESHOLD,
    has_previous_within_gap,
    match_buses,
    series_window,
    with_previous,
)
from kerbclock.schemas import RANKS, SERIES_KEY, SNAPSHOT_KEY

STRETCH_KEY = (*SERIES_KEY, "stretch_no")
TRACK_KEY = (*STRETCH_KEY, "bus_no")

_HORIZON_STEP_MINUTES = 5
_LONGEST_HORIZON_MINUTES = 30
_ACCURATE_WITHIN_SECONDS = 120


def mark_departures(
    snapshots: DataFrame, max_gap_minutes: float = MAX_GAP_MINUTES
) -> DataFrame:
    """Split snapshots into sessions (``stretch_no``) at polling gaps and flag departures.

    ``departed`` is true if a bus was about to arrive in the previous snapshot and the first bus now
    has a larger ETA or is missing. Departures are never inferred across a gap. ``buses_gone`` is
    the running count of departures within the session.
    """
    window = series_window()
    flagged = (
        match_buses(with_previous(snapshots, "due1", "load1"))
        .withColumn("after_gap", ~has_previous_within_gap(max_gap_minutes))
        .withColumn("replaced", F.expr("coalesce(eta1 > prev_eta1, true)"))
        .withColumn("departed", F.expr("rolled_over AND replaced AND NOT after_gap"))
    )
    counters = {
        "poll_no": F.row_number().over(window),
        "stretch_no": F.count_if("after_gap")
        .over(cumulative_window(window))
        .cast("int"),
        "gone_today": F.count_if("departed").over(cumulative_window(window)),
    }
    # Subtract the count at the start of the session to avoid another sort by session.
    prior_departures = F.expr("max(if(after_gap, gone_today, NULL))").over(
        cumulative_window(window)
    )
    counted = flagged.withColumns(counters)
    return counted.withColumn(
        "buses_gone", F.col("gone_today") - prior_departures
    ).drop("after_gap", "replaced", "gone_today")


def departures(flagged: DataFrame) -> DataFrame:
    """Return one row per departure, with the bus's last reported arrival estimate and load."""
    return flagged.filter("departed").select(
        *SNAPSHOT_KEY,
        "stretch_no",
        from_epoch_seconds("prev_due1").alias("departed_at"),
        F.col("prev_load1").alias("load_category"),
    )


def sightings(flagged: DataFrame) -> DataFrame:
    """Unpivot to one row per valid estimate. ``bus_no`` is stable as a bus changes rank."""
    stack_args = ", ".join(f"{k}, int(buses_gone + {k}), due{k}, eta{k}" for k in RANKS)
    return (
        flagged.selectExpr(
            *STRETCH_KEY,
            "poll_no",
            "fetch_second",
            f"stack({len(RANKS)}, {stack_args}) AS (bus_rank, bus_no, due_second, eta)",
        )
        .filter("due_second IS NOT NULL")
        .withColumn("arriving", F.expr(f"bus_rank = 1 AND eta <= {ROLLOVER_THRESHOLD}"))
    )


def summarise_tracks(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per bus with its first and last observation. Times are in seconds."""
    return observations.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("sightings"),
        F.min("fetch_second").alias("first_fetch"),
        F.max("fetch_second").alias("last_fetch"),
        F.min_by("due_second", "poll_no").alias("first_due"),
        F.max_by("due_second", "poll_no").alias("last_due"),
        F.max_by("arriving", "poll_no").alias("arrived"),
    )


def format_tracks(tracks: DataFrame) -> DataFrame:
    """Format track times for output and add the change between the first and last estimate."""
    return tracks.select(
        *TRACK_KEY,
        "sightings",
        format_timestamp("first_fetch").alias("first_seen"),
        format_timestamp("last_fetch").alias("last_seen"),
        from_epoch_seconds("first_due").alias("first_estimate"),
        from_epoch_seconds("last_due").alias("last_estimate"),
        F.expr("last_due - first_due").alias("slip_seconds"),
        "arrived",
    )


def verified_sightings(observations: DataFrame) -> DataFrame:
    """Return the observations that precede a bus's observed arrival, with ``arrival_second``."""
    track_window = unbounded_window(Window.partitionBy(*TRACK_KEY).orderBy("poll_no"))
    last_observation = {
        "arrival_second": F.last("due_second").over(track_window),
        "arrived": F.last("arriving").over(track_window),
        "last_poll_no": F.last("poll_no").over(track_window),
    }
    return (
        observations.withColumns(last_observation)
        .filter("arrived AND poll_no < last_poll_no AND eta >= 0")
        .drop("arrived", "last_poll_no")
    )


def accuracy_by_horizon(verified: DataFrame) -> DataFrame:
    """Compute error metrics for arrival estimates per operator and forecast horizon."""
    bucket_sql = f"eta div {_HORIZON_STEP_MINUTES * 100} * {_HORIZON_STEP_MINUTES}"
    horizon = F.expr(f"int(least({bucket_sql}, {_LONGEST_HORIZON_MINUTES}))")
    accurate_count_sql = f"count_if(abs(error) <= {_ACCURATE_WITHIN_SECONDS})"
    return (
        verified.withColumn("error", F.expr("arrival_second - due_second"))
        .groupBy("operator", horizon.alias("horizon_minutes"))
        .agg(
            F.count("*").alias("sightings"),
            F.avg("error").alias("mean_error_seconds"),
            F.avg(F.abs("error")).alias("mean_abs_error_seconds"),
            percentage(accurate_count_sql, "count(*)").alias("pct_within_2_minutes"),
        )
    )


def headway_regularity(flagged: DataFrame, bunched_seconds: int = 120) -> DataFrame:
    """Compute headway statistics and the expected wait of a passenger arriving at a random time."""
    departure_window = Window.partitionBy(*STRETCH_KEY).orderBy("prev_due1")
    headway = F.col("headway")
    expected_wait = F.try_divide(F.sum(F.pow(headway, 2)), 2 * F.sum(headway))
    return (
        flagged.filter("departed")
        .withColumn(
            "headway", F.col("prev_due1") - F.lag("prev_due1").over(departure_window)
        )
        .filter(headway.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("headways"),
            F.avg(headway).alias("mean_headway_seconds"),
            F.max(headway).alias("max_headway_seconds"),
            F.count_if(headway <= bunched_seconds).alias("bunched_headways"),
            expected_wait.alias("expected_wait_seconds"),
        )
    )
