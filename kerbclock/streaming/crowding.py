"""Sliding-window aggregates of waiting time and crowding per stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbclock.functions.clock import format_date, from_epoch_seconds
from kerbclock.functions.exact import rounded_mean
from kerbclock.operators.snapshots import polls_to_snapshots
from kerbclock.schemas import ARRIVALS, RANKS
from kerbclock.sources.warehouse import Warehouse
from kerbclock.streaming.inbox import (
    POLL_TRIGGER,
    Inbox,
    appending_to,
    checkpoint_of,
    start,
)
from kerbclock.streaming.settled import LATENESS_MINUTES, finalized_polls


def _aggregate_by_window(snapshots: DataFrame, length: str, slide: str) -> DataFrame:
    loads = [F.col(f"load{k}") for k in RANKS]
    return (
        snapshots.groupBy("bus_stop_code", F.window("polled_at", length, slide))
        .agg(
            sum(F.count(load) for load in loads).alias("buses"),
            sum(F.count_if(load == "heavy") for load in loads).alias("heavy_buses"),
            sum(F.count_if(load == "medium") for load in loads).alias("medium_buses"),
            rounded_mean("sum(eta1)", "count(eta1)").alias("avg_bus1_eta_minutes"),
        )
        .withColumn("window_start", from_epoch_seconds("unix_seconds(window.start)"))
        .withColumn("date", format_date("window_start"))
        .drop("window")
    )


def start_crowding_windows(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
    lateness_minutes: int = LATENESS_MINUTES,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Append each window to ``crowding_windows`` as soon as all its polls are finalized.

    Chains two aggregations, per poll and then per window. The watermark evicts state from both.
    """
    polls = finalized_polls(inbox.stream(spark, ARRIVALS), lateness_minutes)
    windows = _aggregate_by_window(polls_to_snapshots(polls), length, slide)
    writer = appending_to(Warehouse(spark, output_folder).crowding_windows, windows)
    return start(writer, checkpoint_of(output_folder, "crowding_windows"), trigger)
