"""Finalize polls once their allowed lateness has elapsed and no more records can be accepted.

Records must be delivered in ``landed_at`` order. Lateness depends only on a record's fetch and
landing times, never on the watermark, so batch boundaries and restarts can't change any result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.functions.clock import to_epoch_seconds, format_timestamp
from kerbclock.functions.time_parsing import parse_fetch_time
from kerbclock.operators.records import filter_by_rank, surviving_buses
from kerbclock.schemas import RANKS, column_names
from kerbclock.sources.stored_table import StoredTable
from kerbclock.streaming.inbox import event_time

LATENESS_MINUTES = 30

BUFFERED_RECORDS = """
    bus_stop_code string, fetch_timestamp string, source_file string, service_no string,
    operator string, bus_rank int, estimated_arrival_str string, load string,
    landed_at timestamp_ntz
"""
# The end of the year 9999. Up to this limit, timestamp strings sort chronologically.
_MAX_EPOCH_SECOND = 253_402_300_799


def _exceeds_allowed_lateness(lateness_minutes: int) -> Column:
    """Return the lateness predicate, skipping the expensive fetch time validation."""
    fetch_time_sql = "try_cast(left(fetch_timestamp, 19) AS timestamp_ntz)"
    return F.expr(
        f"landed_at - INTERVAL {lateness_minutes * 60} SECONDS > {fetch_time_sql}"
    )


def is_too_late(lateness_minutes: int) -> Column:
    """Return whether a record has a valid fetch time and exceeds the allowed lateness."""
    return (
        _exceeds_allowed_lateness(lateness_minutes)
        & parse_fetch_time("fetch_timestamp").isNotNull()
    )


def _is_timely(lateness_minutes: int) -> Column:
    return (
        ~_exceeds_allowed_lateness(lateness_minutes)
        & parse_fetch_time("fetch_timestamp").isNotNull()
    )


def finalized_polls(arrivals: DataFrame, lateness_minutes: int) -> DataFrame:
    """Stream ``surviving_buses`` rows, emitting each poll once with event time ``polled_at``.

    Spark uses the minimum of a query's watermarks. Alongside the poll time watermark, a branch that
    emits no rows adds a landing time watermark. It keeps a poll open until its allowed lateness has
    elapsed, and prevents a collector whose clock is ahead from finalizing other collectors' polls.
    """
    is_heartbeat = F.isnull("fetch_timestamp")
    polled_at = F.timestamp_seconds(parse_fetch_time("fetch_timestamp"))
    # Without a rank, a row would be filtered out before it could advance its watermark.
    placeholder_rank = F.lit(1)
    records = (
        arrivals.filter(is_heartbeat | _is_timely(lateness_minutes))
        .withColumn(
            "bus_rank",
            F.when(is_heartbeat, placeholder_rank).otherwise(F.col("bus_rank")),
        )
        .withColumn("polled_at", F.coalesce(polled_at, event_time("landed_at")))
        .withWatermark("polled_at", "0 seconds")
    )
    watermark_stream = (
        arrivals.select(
            event_time("landed_at").alias("polled_at"),
            placeholder_rank.alias("bus_rank"),
        )
        .withWatermark("polled_at", f"{lateness_minutes * 60 + 1} seconds")
        .filter(F.isnull("polled_at"))
    )
    combined = records.unionByName(watermark_stream, allowMissingColumns=True)
    return surviving_buses(combined, extra_keys=["polled_at"])


class PollBuffer:
    """The equivalent of :func:`finalized_polls` for a stream processed batch by batch.

    A watermark only advances between batches, so Spark would keep every poll of a backlog in state.
    Here each batch advances the latest landing time first, and only records of open polls are
    stored. State alternates between two slots so that a batch can be retried, with one extra row
    holding the latest landing time.

    ``lost_rows`` counts, per batch, the on-time records received after their poll was finalized.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness_minutes: int):
        schema = f"{BUFFERED_RECORDS}, latest_landing bigint, slot int"
        self._table = StoredTable(spark, folder, schema, ["slot"])
        self._lateness_minutes = lateness_minutes
        self.lost_rows: dict[int, int] = {}

    def _has_settled(self, latest_landing: int | None) -> Column:
        """Return whether a row's poll is past its allowed lateness, comparing timestamp strings."""
        if latest_landing is None:
            return F.lit(False)
        cutoff = min(
            latest_landing - self._lateness_minutes * 60 - 1, _MAX_EPOCH_SECOND
        )
        return F.col("fetch_timestamp") <= format_timestamp(F.lit(cutoff))

    def settle(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Buffer a batch's open polls and return ``surviving_buses`` for newly finalized polls."""
        slot = batch_id % 2
        if batch_id and str(1 - slot) not in self._table.stored_partitions():
            raise ValueError(
                f"{self._table.path} lacks the open polls of batch {batch_id - 1}"
            )
        buffered = self._table.read([1 - slot])
        (previous_landing,) = buffered.agg(F.max("latest_landing")).first()
        was_finalized = self._has_settled(previous_landing)
        is_lost = (
            was_finalized
            & F.col("bus_rank").isin(*RANKS)
            & _is_timely(self._lateness_minutes)
        )
        latest_landing = F.greatest(
            to_epoch_seconds("max(landed_at)"), F.lit(previous_landing)
        )
        current_landing, lost_count = batch.agg(
            latest_landing, F.count_if(is_lost)
        ).first()
        if lost_count:
            self.lost_rows[batch_id] = lost_count

        def filter_records(condition: Column) -> DataFrame:
            incoming = batch.filter(
                condition
                & ~was_finalized
                & ~_exceeds_allowed_lateness(self._lateness_minutes)
            )
            return filter_by_rank(
                buffered.filter(condition).select(*incoming.columns).union(incoming)
            )

        latest_landing_df = self._table.spark.range(1, numPartitions=1).select(
            F.lit(current_landing).cast("bigint").alias("latest_landing")
        )
        is_finalized = self._has_settled(current_landing)
        next_state = filter_records(~is_finalized).unionByName(
            latest_landing_df, allowMissingColumns=True
        )
        self._table.replace_partitions(next_state.withColumn("slot", F.lit(slot)))
        return surviving_buses(filter_records(is_finalized))
