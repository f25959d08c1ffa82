"""Live departure board with the latest snapshot for each stop and service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbclock.functions.clock import format_date, format_timestamp
from kerbclock.operators.records import dedup_order_sql, filter_valid_records
from kerbclock.operators.snapshots import format_snapshots, polls_to_snapshots
from kerbclock.schemas import ARRIVALS, RANKS, STOP_SERVICE_KEY
from kerbclock.sources.warehouse import Warehouse, bucket_of
from kerbclock.streaming.inbox import POLL_TRIGGER, Inbox, checkpoint_of, start


def latest_snapshots(records: DataFrame) -> DataFrame:
    """Return the latest snapshot per stop and service from a batch or streaming DataFrame.

    Keeps the latest record for each rank, breaking ties by deduplication order. The ``min``
    aggregate is independent of arrival order, and its state is three records per board entry.
    """
    sort_key = f"struct(-fetch_second AS age, {dedup_order_sql()} AS bus)"
    latest_aggs = [
        F.expr(f"min(if(bus_rank = {k}, {sort_key}, NULL)) AS best{k}") for k in RANKS
    ]
    bus_columns = {
        f"bus{k}": F.expr(f"if(best{k}.age = -fetch_second, best{k}.bus, NULL)")
        for k in RANKS
    }
    polls = (
        filter_valid_records(records)
        .groupBy(*STOP_SERVICE_KEY)
        .agg(*latest_aggs)
        .withColumn("fetch_second", -F.least(*(f"best{k}.age" for k in RANKS)))
        .withColumns(
            {**bus_columns, "fetch_timestamp": format_timestamp("fetch_second")}
        )
        .withColumn("date", format_date("fetch_timestamp"))
        .withColumn(
            "first_file", F.least(*(f"{bus}.source_file" for bus in bus_columns))
        )
    )
    snapshots = polls_to_snapshots(polls).filter("source_file = first_file")
    return format_snapshots(snapshots).drop("date")


def start_live_board(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    trigger: str | None = POLL_TRIGGER,
) -> StreamingQuery:
    """Upsert the entries updated by each micro-batch into ``live_board``. Entries never expire."""
    board = Warehouse(spark, output_folder).live_board

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        board.upsert(
            batch_df.withColumn("bucket", bucket_of("bus_stop_code")), STOP_SERVICE_KEY
        )

    entries = latest_snapshots(inbox.stream(spark, ARRIVALS))
    writer = entries.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, checkpoint_of(output_folder, "live_board"), trigger)
