"""Sessionize polls into continuous periods per stop. Gaps between sessions indicate outages.

A poll that arrives days late can still bridge two sessions, which rules out session windows with a
watermark. Sessions only grow and merge, so each batch's new polls are merged into stored sessions.
The table is partitioned by session end date: regardless of a session's length, extending it
rewrites one partition, or two across midnight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbclock.frames import cumulative_window
from kerbclock.functions.clock import SECONDS_PER_DAY, format_date, from_epoch_seconds
from kerbclock.operators.records import distinct_polls
from kerbclock.schemas import ARRIVALS
from kerbclock.sources.scratch import cached
from kerbclock.sources.stored_table import BatchLog
from kerbclock.sources.warehouse import Warehouse
from kerbclock.streaming.inbox import POLL_TRIGGER, Inbox, checkpoint_of, start

SESSION_GAP_SECONDS = 300


def _group_into_sessions(
    intervals: DataFrame, keys: list[str], gap_seconds: int
) -> GroupedData:
    """Group intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("session_start") - max_prior_end > F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        intervals.withColumn("after_gap", exceeds_gap)
        .withColumn("run_no", F.count_if("after_gap").over(cumulative_window(window)))
        .groupBy(*keys, "run_no")
    )


def _session_bounds() -> list[Column]:
    return [
        F.expr("min(session_start) session_start"),
        F.expr("max(session_end) session_end"),
    ]


def _new_partial_sessions(
    poll_log: BatchLog, batch_id: int, dates: list[str], gap_seconds: int
) -> DataFrame:
    """Sessionize polls not seen in earlier batches, per stop and date."""
    prior_polls = poll_log.read(dates).filter(F.col("batch_id") < batch_id)
    new_polls = poll_log.read_batch(batch_id, dates).join(
        prior_polls, ["bus_stop_code", "fetch_second"], "anti"
    )
    bounds = dict.fromkeys(
        ["session_start", "session_end"], from_epoch_seconds("fetch_second")
    )
    grouped = _group_into_sessions(
        new_polls.withColumns(bounds), ["bus_stop_code", "date"], gap_seconds
    )
    return grouped.agg(*_session_bounds(), F.count("*").alias("polls")).drop(
        "date", "run_no"
    )


def update_sessions(
    warehouse: Warehouse, records: DataFrame, batch_id: int, gap_seconds: int
) -> None:
    """Log a batch's polls and overwrite the old and new end-date partitions of changed sessions.

    Each session stores the ID of the last batch that changed it. If that batch is retried after a
    failure, the session already includes its polls, so the count is left unchanged.
    """
    poll_log = warehouse.polls
    table = warehouse.poll_sessions
    dates = poll_log.put_batch(distinct_polls(records), batch_id)
    if not dates:
        return
    lookback_ordinal = date.fromisoformat(min(dates)).toordinal() - 1
    stored_dates = table.stored_partitions()
    candidate_dates = [
        day
        for day in stored_dates
        if date.fromisoformat(day).toordinal() >= lookback_ordinal
    ]
    partial_sessions = _new_partial_sessions(poll_log, batch_id, dates, gap_seconds)
    intervals = table.read(candidate_dates).unionByName(
        partial_sessions, allowMissingColumns=True
    )
    has_new_polls = F.count_if(F.isnull("batch_id")) > 0
    merged = _group_into_sessions(intervals, ["bus_stop_code"], gap_seconds).agg(
        *_session_bounds(),
        F.expr(
            f"coalesce(max(polls) FILTER (WHERE batch_id = {batch_id}), sum(polls)) AS polls"
        ),
        F.when(has_new_polls, batch_id).otherwise(F.max("batch_id")).alias("batch_id"),
        F.collect_set("end_date").alias("ended_before"),
    )
    with cached(merged.withColumn("end_date", format_date("session_end"))) as sessions:
        changed = sessions.filter(F.col("batch_id") == batch_id)
        end_dates = changed.selectExpr(
            "explode(array_append(ended_before, end_date)) AS end_date"
        )
        if affected_dates := table.partitions_of(end_dates):
            table.replace_partitions(
                sessions.filter(F.col("end_date").isin(affected_dates)), affected_dates
            )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per session, including open sessions."""
    return warehouse.poll_sessions.read().drop("batch_id", "end_date")


def start_poll_sessions(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Start a streaming query that updates ``poll_sessions`` from bus arrival records."""
    if not 0 <= gap_seconds < SECONDS_PER_DAY:
        raise ValueError(
            "The gap between the polls of a session must be less than a day"
        )
    warehouse = Warehouse(spark, output_folder)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        update_sessions(warehouse, records, batch_id, gap_seconds)

    writer = inbox.stream(spark, ARRIVALS).writeStream.foreachBatch(process_batch)
    return start(writer, checkpoint_of(output_folder, "poll_sessions"), trigger)
