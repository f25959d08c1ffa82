"""Score finalized polls in a stream, using the same operators as the batch jobs.

Polls are finalized in event-time order, so a micro-batch only needs the few preceding snapshots as
context. These are kept as state between batches, so the work is proportional to the new polls.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbclock.functions.clock import format_date
from kerbclock.operators.alerts import ALERT_LOOKBACK, delay_alerts
from kerbclock.operators.rollover import publish_scores, score_snapshots, series_window
from kerbclock.operators.snapshots import polls_to_snapshots
from kerbclock.schemas import ARRIVALS, SCORED_RANKS, column_names
from kerbclock.sources.scratch import materialize
from kerbclock.sources.storage import Storage, join_path
from kerbclock.sources.stored_table import BatchLog, StoredTable
from kerbclock.sources.warehouse import Warehouse
from kerbclock.streaming.inbox import (
    POLL_TRIGGER,
    Inbox,
    appending_to,
    checkpoint_of,
    start,
)
from kerbclock.streaming.settled import (
    LATENESS_MINUTES,
    BUFFERED_RECORDS,
    PollBuffer,
    is_too_late,
)

_STATE_SCHEMA = """
    bus_stop_code string, date string, service_no string, operator string, fetch_timestamp string,
    fetch_second bigint, source_file string, eta1 bigint, eta2 bigint, eta3 bigint, slot int
"""
_STATE_COLUMNS = [*column_names(_STATE_SCHEMA), "is_recent"]
_SCORE_COLUMNS = [
    f"{name}{k}"
    for name in ("drift", "capped", "delay", "on_time")
    for k in SCORED_RANKS
]


def _start_scoring(
    arrivals: DataFrame,
    lateness_minutes: int,
    derive: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], DataFrame],
    lookback: int,
    output: BatchLog,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Stage ``derive(scored)`` per micro-batch, apply ``publish`` to the new rows and append them.

    The last ``lookback`` snapshots per series are flagged ``is_recent`` during scoring, and
    ``derive`` must preserve them. They are saved as state, alternating between two slots so that a
    batch replayed after a failure still reads the previous batch's state unchanged.
    """
    spark = output.spark
    buffer = PollBuffer(spark, join_path(checkpoint, "waiting"), lateness_minutes)
    state = StoredTable(
        spark, join_path(checkpoint, "carried"), _STATE_SCHEMA, ["slot"]
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % 2
        new_df = polls_to_snapshots(buffer.settle(batch_df, batch_id)).withColumn(
            "slot", F.lit(slot)
        )
        combined = state.read([1 - slot]).unionByName(
            new_df.select(*column_names(_STATE_SCHEMA))
        )
        is_recent = F.lead("fetch_second", lookback).over(series_window()).isNull()
        scored = score_snapshots(combined.withColumn("is_recent", is_recent))
        with Storage(spark).staging_folder(checkpoint) as folder:
            staged = materialize(derive(scored), folder)
            output.put_batch(publish(staged.filter(F.col("slot") == slot)), batch_id)
            recent = staged.filter("is_recent")
            # Evict state for earlier dates: their series end once a later date's poll is finalized.
            next_state = recent.filter(
                F.col("date") == recent.agg(F.max("date")).scalar()
            )
            state.replace_partitions(next_state.withColumn("slot", F.lit(slot)))

    records = arrivals.select(*column_names(BUFFERED_RECORDS))
    query = start(records.writeStream.foreachBatch(score_batch), checkpoint, trigger)
    query.lost_rows = buffer.lost_rows
    return query


def start_drift_scores(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
    lateness_minutes: int = LATENESS_MINUTES,
) -> list[StreamingQuery]:
    """Append each snapshot's final scores to ``drift_scores`` exactly once.

    A second query routes records that exceed the allowed lateness to ``too_late_records``.
    """
    warehouse = Warehouse(spark, output_folder)
    arrivals = inbox.stream(spark, ARRIVALS)
    scoring_query = _start_scoring(
        arrivals,
        lateness_minutes,
        derive=lambda scored: scored.select(*_STATE_COLUMNS, *_SCORE_COLUMNS),
        publish=publish_scores,
        lookback=1,
        output=warehouse.drift_scores,
        checkpoint=checkpoint_of(output_folder, "drift_scores"),
        trigger=trigger,
    )
    late_records = arrivals.filter(is_too_late(lateness_minutes)).withColumn(
        "landing_date", format_date("landed_at")
    )
    writer = appending_to(warehouse.too_late_records, late_records)
    return [
        scoring_query,
        start(writer, checkpoint_of(output_folder, "too_late_records"), trigger),
    ]


def start_delay_alerts(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Append one row to ``delay_alerts`` for each streak of consecutive delays to the next bus."""

    def select_alerts_and_state(scored: DataFrame) -> DataFrame:
        alerts_and_state = delay_alerts(scored, also_keep="is_recent")
        return alerts_and_state.select(*_STATE_COLUMNS, "first_fetch", "delay_minutes")

    return _start_scoring(
        inbox.stream(spark, ARRIVALS),
        lateness_minutes,
        derive=select_alerts_and_state,
        publish=lambda staged: staged.filter("delay_minutes IS NOT NULL"),
        lookback=ALERT_LOOKBACK,
        output=Warehouse(spark, output_folder).delay_alerts,
        checkpoint=checkpoint_of(output_folder, "delay_alerts"),
        trigger=trigger,
    )
