"""Detect runs that got no successful response from the feed before the next poll was due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbclock.functions.clock import POLL_INTERVAL_SECONDS, format_date
from kerbclock.operators.fetches import is_successful_attempt
from kerbclock.schemas import FETCH_ATTEMPTS, POLL_RUNS
from kerbclock.sources.warehouse import Warehouse
from kerbclock.streaming.inbox import (
    POLL_TRIGGER,
    Inbox,
    appending_to,
    checkpoint_of,
    event_time,
    start,
)

# Both inputs arrive in event-time order. The delay only retains rows tied with the latest time.
_TIE_DELAY = "1 second"


def unanswered_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return runs with no successful attempt by their deadline, for batch or streaming inputs.

    Response bodies are validated before any state is stored, and attempts are deduplicated before
    the join. The time bounds let Spark evict state as soon as both inputs have advanced past it.
    """
    timed_runs = runs.withColumn("started", event_time("started_at"))
    deduplicated_attempts = (
        attempts.select(
            # Heartbeats need a non-null join key, or they are dropped before advancing the watermark.
            F.coalesce("run_id", F.lit(0)).alias("called_for"),
            "attempt_id",
            event_time("finished_at").alias("finished"),
            is_successful_attempt().alias("is_good"),
        )
        .withWatermark("finished", _TIE_DELAY)
        .groupBy("called_for", "attempt_id", "finished")
        .agg(F.bool_or("is_good").alias("is_good"))
    )
    deadline = f"started + INTERVAL {POLL_INTERVAL_SECONDS} SECONDS"
    join_condition = F.expr(
        f"run_id = called_for AND finished >= started AND finished <= {deadline}"
    )
    return (
        timed_runs.withWatermark("started", _TIE_DELAY)
        .join(deduplicated_attempts, join_condition, "left")
        .drop("finished")
        .groupBy("run_id", "bus_stop_code", "started_at", "started")
        .agg(
            F.count("attempt_id").alias("failed_attempts"),
            ((F.count("run_id") > 0) & (F.count_if("is_good") == 0)).alias(
                "is_unanswered_run"
            ),
        )
        .filter("is_unanswered_run")
        .select("run_id", "bus_stop_code", "started_at", "failed_attempts")
    )


def start_unanswered_runs(
    spark: SparkSession,
    runs_inbox: Inbox,
    attempts_inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query that appends each unanswered run to ``unanswered_runs`` once.

    Runs must be delivered in ``started_at`` order and attempts in ``finished_at`` order. Either
    inbox may run ahead of the other.
    """
    unanswered = unanswered_runs(
        runs_inbox.stream(spark, POLL_RUNS),
        attempts_inbox.stream(spark, FETCH_ATTEMPTS),
    ).withColumn("date", format_date("started_at"))
    writer = appending_to(Warehouse(spark, output_folder).unanswered_runs, unanswered)
    return start(writer, checkpoint_of(output_folder, "unanswered_runs"), trigger)
