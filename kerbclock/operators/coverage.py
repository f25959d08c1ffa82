"""Measure the feed's coverage against the route list.

Aggregates that are used more than once are materialized to avoid rescanning the records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import join_null_safe, repartition_for_skew_join
from kerbclock.functions import clock
from kerbclock.functions.exact import clamp, percentage
from kerbclock.functions.time_parsing import parse_estimate
from kerbclock.operators.records import distinct_polls, filter_by_rank, surviving_buses
from kerbclock.operators.service_hours import (
    OPENING_BUFFER_MINUTES,
    service_hours,
    with_stop_hours,
)
from kerbclock.schemas import SERIES_KEY, STOP_SERVICE_KEY
from kerbclock.sources.scratch import materialize

_STOP_DAY_KEY = ("bus_stop_code", "date")
_SLOT_SECONDS = clock.POLL_INTERVAL_SECONDS
_SLOTS_PER_DAY = clock.SECONDS_PER_DAY // _SLOT_SECONDS


def poll_coverage(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the two-minute slots in each stop's polling window that have data, per date.

    Every polled stop gets a row for every date with data, so a day-long outage shows up as 0%.
    The collected arrays are bounded by the number of dates and by the 720 slots in a day.
    """
    polls = distinct_polls(filter_by_rank(records))
    slot = F.floor(clock.second_of_day("fetch_second") / _SLOT_SECONDS)
    polled_slots = materialize(
        polls.groupBy(*_STOP_DAY_KEY).agg(F.collect_set(slot).alias("slots"))
    )
    date_spine = (
        polled_slots.select("bus_stop_code")
        .distinct()
        .withColumn("dates", polled_slots.agg(F.collect_set("date")).scalar())
        .select("bus_stop_code", F.explode("dates").alias("date"))
    )
    slot_columns = {
        "slots": F.expr("coalesce(slots, array())"),
        "first_slot": clamp(f"ceil(opens / {_SLOT_SECONDS})", 0, _SLOTS_PER_DAY),
        "last_slot": clamp(f"floor(closes / {_SLOT_SECONDS})", 0, _SLOTS_PER_DAY - 1),
    }
    covered_sql = "filter(slots, slot -> slot >= first_slot AND slot <= last_slot)"
    counts = {
        "due_slots": F.expr("greatest(last_slot - first_slot + 1, 0)"),
        "covered_slots": F.expr(f"bigint(size({covered_sql}))"),
    }
    return (
        with_stop_hours(date_spine, routes)
        .join(polled_slots, list(_STOP_DAY_KEY), "left")
        .withColumns(slot_columns)
        .withColumns(counts)
        .select(
            "bus_stop_code",
            "date",
            *counts,
            F.expr("size(slots) - covered_slots").alias("extra_slots"),
            percentage("covered_slots", "due_slots").alias("pct_covered"),
        )
    )


def _count_expected_polls(polls: DataFrame, routes: DataFrame) -> DataFrame:
    """Count polls within operating hours and find the first, per listed service and polled date.

    Each service's opening and closing times are unioned with its stop's polls, and a window counts
    the polls from each boundary onwards. The cost per stop is O(services + polls) rows rather than
    O(services * polls), which matters at interchanges.
    """
    hours = service_hours(routes).filter(
        "service_no IS NOT NULL AND first_minute IS NOT NULL"
    )
    midnight = clock.start_of_day_seconds("date")
    bounds = {
        "opens": midnight + F.col("first_minute") * 60,
        "closes": midnight + (F.col("last_minute") + 1) * 60,
    }
    boundary_events = (
        polls.select(*_STOP_DAY_KEY, clock.day_type("date").alias("day_type"))
        .distinct()
        .join(hours, ["bus_stop_code", "day_type"])
        .withColumns(bounds)
        .select(*SERIES_KEY, *bounds, F.explode(F.array(*bounds)).alias("moment"))
    )
    latest_first = Window.partitionBy(*_STOP_DAY_KEY).orderBy(F.desc("moment"))
    lookahead_columns = {
        "polls_left": F.count("fetch_second").over(latest_first),
        "next_poll": F.min("fetch_second").over(latest_first),
    }
    return (
        polls.withColumn("moment", F.col("fetch_second"))
        .unionByName(boundary_events, allowMissingColumns=True)
        .withColumns(lookahead_columns)
        .filter("fetch_second IS NULL")
        .groupBy(*SERIES_KEY, *bounds)
        .agg(
            F.expr("max(polls_left) - min(polls_left)").alias("due_polls"),
            F.min("next_poll").alias("first_due"),
        )
        .filter("due_polls > 0")
    )


def missing_services(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Count how often each service was missing from its stop's polls during its operating hours.

    Missing polls are never enumerated. Their count is the expected polls minus the observed ones,
    and the earliest is either the first expected poll or directly follows an observed one.
    The collected arrays hold the polls of one series, at most 86,400 (one per second of the day).
    """
    polls = materialize(
        distinct_polls(filter_by_rank(records)).select(*_STOP_DAY_KEY, "fetch_second")
    )
    poll_window = Window.partitionBy(*_STOP_DAY_KEY).orderBy("fetch_second")
    observations = (
        distinct_polls(filter_by_rank(records), STOP_SERVICE_KEY)
        .join(
            polls.withColumn("next_poll", F.lead("fetch_second").over(poll_window)),
            polls.columns,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list("fetch_second").alias("seen"),
            F.collect_list("next_poll").alias("after_seen"),
        )
    )

    def filter_to_hours(times_col: str) -> Column:
        return F.expr(
            f"filter(coalesce({times_col}, array()), t -> opens <= t AND t < closes)"
        )

    candidates = F.array_append(filter_to_hours("after_seen"), F.col("first_due"))
    first_missing = F.array_min(F.array_except(candidates, filter_to_hours("seen")))
    return join_null_safe(
        _count_expected_polls(polls, routes), observations, SERIES_KEY, "left"
    ).select(
        *SERIES_KEY,
        "due_polls",
        (F.col("due_polls") - F.size(filter_to_hours("seen"))).alias("missing_polls"),
        clock.format_timestamp(first_missing).alias("first_missing"),
    )


def first_bus_punctuality(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Compare the scheduled time of each day's first bus with its estimate shortly beforehand.

    A series with no poll or no parseable estimate in that period keeps its row, with nulls.
    """
    hours = repartition_for_skew_join(
        service_hours(routes).filter("first_minute IS NOT NULL")
    )
    in_opening_buffer = F.expr(
        f"scheduled - fetch_second BETWEEN 0 AND {OPENING_BUFFER_MINUTES * 60}"
    )
    announced_at = F.expr("nvl2(announced, fetch_second, NULL)")
    return (
        surviving_buses(records)
        .withColumn("day_type", clock.day_type("date"))
        .join(hours, [*STOP_SERVICE_KEY, "day_type"])
        .withColumn(
            "scheduled", clock.start_of_day_seconds("date") + F.col("first_minute") * 60
        )
        .withColumn(
            "announced",
            F.when(in_opening_buffer, parse_estimate("bus1.estimated_arrival_str")),
        )
        .groupBy(*SERIES_KEY, "scheduled")
        .agg(
            F.min(announced_at).alias("fetched"),
            F.min_by("announced", announced_at).alias("due"),
        )
        .select(
            *SERIES_KEY,
            clock.from_epoch_seconds("scheduled").alias("scheduled_first"),
            clock.format_timestamp("fetched").alias("fetch_timestamp"),
            clock.from_epoch_seconds("due").alias("estimated_first"),
            F.expr("due - scheduled").alias("deviation_seconds"),
        )
    )


def reconcile_with_routes(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Classify each service at a polled stop as present in the feed, the route list, or both."""
    feed_services = materialize(
        distinct_polls(filter_by_rank(records), STOP_SERVICE_KEY)
        .groupBy(*STOP_SERVICE_KEY)
        .agg(F.count("*").alias("polls"), F.max("fetch_second").alias("last_second"))
        .withColumn("last_seen", clock.format_timestamp("last_second"))
    )
    polled_stops = feed_services.select("bus_stop_code").distinct()
    route_services = (
        routes.groupBy(*STOP_SERVICE_KEY)
        .agg(F.count("*").alias("route_rows"))
        .join(repartition_for_skew_join(polled_stops), "bus_stop_code")
    )
    return join_null_safe(
        feed_services, route_services, STOP_SERVICE_KEY, "full"
    ).selectExpr(
        *STOP_SERVICE_KEY,
        "nvl2(polls, nvl2(route_rows, 'both', 'feed_only'), 'routes_only') AS status",
        "coalesce(polls, 0) AS polls",
        "coalesce(route_rows, 0) AS route_rows",
        "last_seen",
    )
