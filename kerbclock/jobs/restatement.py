"""Publish KPIs at the end of each day, and restate them for late-arriving records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import filter_by_hash, join_null_safe, key_hash
from kerbclock.functions.clock import format_date
from kerbclock.operators.kpis import MEASURES, daily_kpis
from kerbclock.operators.records import filter_valid_records
from kerbclock.schemas import SERIES_KEY
from kerbclock.sources.scratch import materialize
from kerbclock.sources.warehouse import Warehouse


def is_same_day_arrival() -> Column:
    """Return whether a record landed in storage by the end of its fetch date."""
    return F.col("landed_at").cast("date") <= format_date("fetch_timestamp").try_cast(
        "date"
    )


def publish_kpis(records: DataFrame, output_folder: str) -> None:
    """Write the initial KPIs for the records' dates to ``published_kpis``."""
    initial_kpis = daily_kpis(records).withColumns(
        {
            "change_type": F.lit("unchanged"),
            "published_num_snapshots": F.col("num_snapshots"),
        }
    )
    Warehouse(records.sparkSession, output_folder).published_kpis.replace_partitions(
        initial_kpis
    )


def _add_change_type(restated: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``change_type`` and the original ``published_num_snapshots`` to restated rows."""
    measures = F.struct(*MEASURES)
    change_type = (
        F.when(F.isnull("published_num_snapshots"), "inserted")
        .when(measures.eqNullSafe(F.col("stored_values")), F.col("change_type"))
        .otherwise("updated")
    )
    previous = stored.select(
        *SERIES_KEY,
        measures.alias("stored_values"),
        "change_type",
        "published_num_snapshots"
    )
    joined = join_null_safe(restated, previous, SERIES_KEY, "left")
    return joined.withColumn("change_type", change_type)


def _filter_by_dates(records: DataFrame, dates: Collection[str]) -> DataFrame:
    # Filter on the stored column so that predicate pushdown can skip older files.
    recent = records.filter(F.col("fetch_timestamp") >= min(dates, default=""))
    dated_records = recent.withColumn("date", format_date("fetch_timestamp"))
    return dated_records.filter(F.col("date").isin(*dates))


def restate_kpis(
    records: DataFrame, late_records: DataFrame, output_folder: str
) -> DataFrame:
    """Recompute the series affected by ``late_records``, upsert them and return the full table.

    ``records`` holds all records, including the late ones. ``change_type`` is relative to the
    initial publication and does not change when the same records are merged again. Dates without
    late records are not written. An affected date missing from the table is computed in full, which
    also restores a partition lost to a failure during an overwrite.
    """
    table = Warehouse(records.sparkSession, output_folder).published_kpis
    affected_keys = materialize(
        filter_valid_records(late_records)
        .select("date", key_hash(SERIES_KEY))
        .distinct()
    )
    dates = set(table.partitions_of(affected_keys))
    if dates:
        missing_dates = dates - set(table.stored_partitions())
        to_restate = filter_by_hash(
            _filter_by_dates(records, dates - missing_dates), SERIES_KEY, affected_keys
        )
        if missing_dates:
            to_restate = to_restate.unionByName(
                _filter_by_dates(records, missing_dates)
            )
        table.upsert(
            _add_change_type(daily_kpis(to_restate), table.read(dates)), SERIES_KEY
        )
    return table.read()
