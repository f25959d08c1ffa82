"""Resample the wait for a service's next bus to fixed two-minute slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.clock import POLL_INTERVAL_SECONDS as SLOT
from kerbclock.functions.clock import from_epoch_seconds
from kerbclock.operators.rollover import series_window
from kerbclock.schemas import RANKS, SERIES_KEY


def wait_timeline(snapshots: DataFrame, max_age_seconds: int = 300) -> DataFrame:
    """Return one row per series and slot, from the first snapshot of the series to the last.

    Each slot uses the latest snapshot before the slot ends. Its state is ``observed`` if the
    snapshot falls within the slot, ``filled`` (forward-filled) if it precedes the slot by at most
    ``max_age_seconds``, and otherwise ``gap``, with a null wait. The wait is measured from the slot
    start to the earliest estimated arrival at or after it.

    Each snapshot is exploded into the slots before the next snapshot's slot, which avoids a join.
    """
    fetch_slot = F.expr(f"fetch_second - pmod(fetch_second, {SLOT})")
    last_slot = F.coalesce(F.lead(fetch_slot).over(series_window()) - SLOT, fetch_slot)
    state_sql = f"""CASE WHEN slot <= fetch_second THEN 'observed'
        WHEN slot - fetch_second <= {max_age_seconds} THEN 'filled' ELSE 'gap' END"""
    upcoming = (
        f"if(due{k} >= slot, struct(due{k} due, {k} k, load{k} load), NULL)"
        for k in RANKS
    )
    return (
        snapshots.withColumn("last_slot", last_slot)
        .filter(fetch_slot <= F.col("last_slot"))
        .withColumn("slot", F.explode(F.sequence(fetch_slot, "last_slot", F.lit(SLOT))))
        .withColumn("slot_state", F.expr(state_sql))
        .withColumn(
            "bus", F.expr(f"if(slot_state = 'gap', NULL, least({', '.join(upcoming)}))")
        )
        .select(
            *SERIES_KEY,
            from_epoch_seconds("slot").alias("slot_start"),
            "slot_state",
            F.col("fetch_timestamp").alias("source_fetch"),
            F.expr("bus.due - slot AS wait_seconds"),
            F.expr("bus.load AS load_category"),
        )
    )
