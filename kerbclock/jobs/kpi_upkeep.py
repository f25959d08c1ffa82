"""Incrementally maintain the KPI table so that it matches a full recompute of all records received.

In-order records are merged into their series' row in ``kpi_progress``, so the cost of a batch does
not grow during the day. All records are also logged in ``kpi_inputs``, which is only read to
recompute a series after a late or duplicate poll.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from kerbclock.frames import filter_by_hash, key_hash
from kerbclock.operators.kpi_progress import (
    update_progress,
    kpis_from_progress,
    find_out_of_order_series,
)
from kerbclock.operators.records import filter_valid_records
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.schemas import SERIES_KEY
from kerbclock.sources.scratch import cached
from kerbclock.sources.warehouse import Warehouse


def _update_progress(
    warehouse: Warehouse,
    batch: DataFrame,
    incremental_dates: set[str],
    rebuild_dates: set[str],
) -> None:
    """Apply an unlogged batch to ``kpi_progress``, replaying the log for series to recompute."""
    input_log = warehouse.kpi_inputs
    progress_table = warehouse.kpi_progress
    progress = progress_table.read(incremental_dates)
    incremental_records = batch.filter(batch.date.isin(*incremental_dates))
    stale_series = find_out_of_order_series(progress, incremental_records).select(
        "date", key_hash(SERIES_KEY)
    )
    with cached(stale_series) as stale_keys:
        records = batch.drop("fetch_second")
        if stale_dates := incremental_dates and input_log.partitions_of(stale_keys):
            hashes = stale_keys.select("key_hash")
            progress = filter_by_hash(progress, SERIES_KEY, hashes, "left_anti")
            records = records.unionByName(
                filter_by_hash(input_log.read(stale_dates), SERIES_KEY, hashes)
            )
        snapshots = build_snapshots(records.unionByName(input_log.read(rebuild_dates)))
        progress_table.replace_partitions(
            update_progress(progress, snapshots), covering=rebuild_dates
        )


def update_daily_kpis(
    warehouse: Warehouse, records: DataFrame, retraction_dates: Collection[str] = ()
) -> list[str]:
    """Merge a batch of ``KPI_INPUTS`` rows into ``daily_kpis``, and return the dates rewritten.

    The batch is applied before it is logged, so it is never read back. If it is retried after a
    failure, series that already include it detect it as out of order and are recomputed, and the
    log only gains duplicates, which are deduplicated in favour of the originals. Dates with records
    retracted from the log (``retraction_dates``) or without stored progress are fully recomputed.
    """
    input_log = warehouse.kpi_inputs
    progress_table = warehouse.kpi_progress
    stored_dates = set(progress_table.stored_partitions())
    with cached(filter_valid_records(records)) as batch:
        dates = {*input_log.partitions_of(batch), *retraction_dates}
        if not dates:
            return []
        incremental_dates = (dates & stored_dates) - set(retraction_dates)
        _update_progress(warehouse, batch, incremental_dates, dates - incremental_dates)
        input_log.extend(batch)
    warehouse.daily_kpis.replace_partitions(
        kpis_from_progress(progress_table.read(dates)), covering=dates
    )
    return sorted(dates)
