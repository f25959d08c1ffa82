"""Gate each run using a point-in-time lookup of the route list pulls, as of the run's start.

A stop's hours are computed once per version (the ``edition`` column). A new version starts at each
pull of a district that lists the stop, or has just stopped listing it. A run then only has to look
up its stop's latest version. Stops without runs are skipped.

Each pull is valid for a range of versions. An interchange has both many districts and many
versions, so a direct range join would explode. As in a segment tree, each range is split into
aligned power-of-two *blocks*, and each version aggregates the block that contains it at each level.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import (
    repartition_for_skew_join,
    cumulative_window,
    unbounded_window,
)
from kerbclock.operators.service_hours import (
    to_stop_hours,
    gate_by_hours,
    stop_time_aggregates,
    stop_times,
)
from kerbclock.schemas import PULL_KEY
from kerbclock.sources.scratch import materialize

_BLOCK_KEY = ["bus_stop_code", "level", "block"]


def _stop_times_by_pull(pulls: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the district's latest complete stop times as of each pull, valid ``until`` the next."""
    district_window = Window.partitionBy("district").orderBy("pulled_at")
    periods = pulls.select(
        "district",
        F.expr("max(if(is_complete, pulled_at, NULL))")
        .over(cumulative_window(district_window))
        .alias("pulled_at"),
        F.col("pulled_at").alias("since"),
        F.lead("pulled_at").over(district_window).alias("until"),
        F.expr("if(is_complete, NULL, district) AS failed_district"),
    )
    return stop_times(routes, *PULL_KEY).join(
        repartition_for_skew_join(periods), list(PULL_KEY)
    )


def _number_versions(listings: DataFrame) -> DataFrame:
    """Number each stop's versions from 0, with their start time and the stop's version count."""
    stop_window = Window.partitionBy("bus_stop_code").orderBy("moment")
    boundaries = listings.selectExpr(
        "bus_stop_code", "explode(array(since, until)) AS moment"
    )
    version_columns = {
        "edition": F.row_number().over(stop_window) - 1,
        "editions": F.count("*").over(unbounded_window(stop_window)),
    }
    return boundaries.dropna().distinct().withColumns(version_columns)


def _hours_by_version(listings: DataFrame, versions: DataFrame) -> DataFrame:
    # Force a sort-merge join: both tables compress so well that Spark would broadcast millions of rows.
    versions = versions.hint("merge")
    range_starts = versions.toDF("bus_stop_code", "since", "first", "editions")
    range_ends = versions.drop("editions").toDF("bus_stop_code", "until", "end")
    levels = F.expr("explode(sequence(0, length(bin(editions)) - 1)) AS level")
    # Blocks [low, high) are within the range. Only blocks at an odd bound aren't covered at the next level.
    bounds = {
        "low": F.expr("-shiftright(-first, level)"),
        "high": F.expr("shiftright(coalesce(end, editions), level)"),
    }
    boundary_blocks = "array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    aggregates = [
        *stop_time_aggregates(),
        F.min("failed_district").alias("failed_district"),
    ]
    blocks = (
        listings.join(range_starts, ["bus_stop_code", "since"])
        .join(range_ends, ["bus_stop_code", "until"], "left")
        .select("*", levels)
        .withColumns(bounds)
        .filter("low < high")
        .withColumn("block", F.expr(f"explode({boundary_blocks})"))
        .groupBy(*_BLOCK_KEY, "day_type")
        .agg(*aggregates)
    )
    version_blocks = versions.select("*", levels).withColumn(
        "block", F.expr("shiftright(edition, level)")
    )
    grouped = version_blocks.join(blocks, _BLOCK_KEY).groupBy(
        "bus_stop_code", "day_type", "edition"
    )
    return to_stop_hours(grouped.agg(*aggregates))


def _with_version(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the stop's latest version as of each run's start, using a union and a window.

    The number of runs in a window partition is bounded by the time span covered.
    """
    stop_window = Window.partitionBy("bus_stop_code").orderBy("started_at")
    version_starts = versions.select(
        "bus_stop_code", F.col("moment").alias("started_at"), "edition"
    )
    timeline = runs.unionByName(version_starts, allowMissingColumns=True)
    return timeline.withColumn("edition", F.max("edition").over(stop_window)).dropna(
        subset="run_id"
    )


def gate_by_pulls(runs: DataFrame, pulls: DataFrame, routes: DataFrame) -> DataFrame:
    """Gate each run using audited ``pulls`` and the ``routes`` of the complete ones.

    A run's districts are those whose latest complete pull before the run lists its stop. If any of
    them has a later incomplete pull, the run fails and ``failed_district`` is the smallest such district.
    """
    polled_stops = repartition_for_skew_join(runs.select("bus_stop_code").distinct())
    listings = materialize(
        _stop_times_by_pull(
            pulls, routes.join(polled_stops, "bus_stop_code", "left_semi")
        )
    )
    versions = materialize(_number_versions(listings))
    hours = _hours_by_version(listings, versions)
    return gate_by_hours(
        _with_version(runs, versions), repartition_for_skew_join(hours), "edition"
    )
