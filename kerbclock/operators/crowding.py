"""Metrics on the timing and duration of bus crowding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import cumulative_window, get_top_n_rows
from kerbclock.functions.clock import day_type, hour_of_day, format_timestamp
from kerbclock.functions.exact import percentage
from kerbclock.functions.loads import KNOWN_LOADS, UNKNOWN_LOAD
from kerbclock.operators.rollover import (
    has_previous_within_gap,
    series_window,
    with_previous,
)
from kerbclock.schemas import SERIES_KEY


def crowding_profile(typed_records: DataFrame) -> DataFrame:
    """Count reports per load category by stop, day type and hour, and flag the peak hours."""
    load_counts = [
        F.count_if(F.col("load_category") == category).alias(f"{category}_buses")
        for category in (*KNOWN_LOADS, UNKNOWN_LOAD)
    ]
    known_total_sql = " + ".join(f"{category}_buses" for category in KNOWN_LOADS)
    busiest_first = Window.partitionBy("bus_stop_code", "day_type").orderBy(
        F.desc_nulls_last("pct_heavy"), "hour_of_day"
    )
    is_peak = F.col("pct_heavy").isNotNull() & (F.row_number().over(busiest_first) == 1)
    return (
        typed_records.groupBy(
            "bus_stop_code",
            day_type("date").alias("day_type"),
            hour_of_day("fetch_second").alias("hour_of_day"),
        )
        .agg(*load_counts)
        .withColumn("pct_heavy", percentage("heavy_buses", known_total_sql))
        .withColumn("is_peak", is_peak)
    )


def crowding_episodes(snapshots: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Find runs of consecutive snapshots in which a service's next bus was heavily loaded.

    ``relief_snapshots`` counts the snapshots in which the second bus had a light or medium load.
    """
    continues_run = has_previous_within_gap() & F.col("prev_load1").eqNullSafe("heavy")
    episode_window = Window.partitionBy(*SERIES_KEY).orderBy("run_no")
    return (
        with_previous(snapshots, "load1")
        .filter(F.col("load1") == "heavy")
        .withColumn(
            "run_no",
            F.count_if(~continues_run).over(cumulative_window(series_window())),
        )
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            format_timestamp(F.min("fetch_second")).alias("first_fetch"),
            format_timestamp(F.max("fetch_second")).alias("last_fetch"),
            F.count("*").alias("snapshot_rows"),
            F.count_if(F.col("load2").isin("light", "medium")).alias(
                "relief_snapshots"
            ),
        )
        .filter(F.col("snapshot_rows") >= min_snapshots)
        .select(
            *SERIES_KEY,
            F.row_number().over(episode_window).alias("episode_no"),
            "first_fetch",
            "last_fetch",
            "snapshot_rows",
            "relief_snapshots",
        )
    )


def top_crowded_services(typed_records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` stop and service pairs with the most heavy-load reports.

    The counts are exact. Exact deduplication is required anyway, and counting within the same tasks
    costs no more than a frequency sketch would.
    """
    group_keys = ("bus_stop_code", "service_no")
    report_counts = (
        typed_records.filter(
            (F.col("load_category") == "heavy") & F.col("service_no").isNotNull()
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("approx_reports"))
    )
    top_services = get_top_n_rows(
        report_counts, [F.desc("approx_reports"), *group_keys], top_n, "leader_rank"
    )
    return top_services.select(*report_counts.columns, "leader_rank")
