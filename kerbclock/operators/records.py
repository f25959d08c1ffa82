"""Deduplication and type conversion for flat bus records.

Duplicates are resolved with ``min`` over a struct instead of a ranking window. This allows map-side
partial aggregation, so a record repeated a billion times costs one shuffled row per scan task,
and the three buses of a poll are shuffled as one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once, key_hash
from kerbclock.functions.clock import format_date, from_epoch_seconds
from kerbclock.functions.exact import from_hundredths, seconds_to_minute_hundredths
from kerbclock.functions.loads import load_category
from kerbclock.functions.time_parsing import parse_estimate, parse_fetch_time
from kerbclock.schemas import BUS_RECORDS, POLL_KEY, RANKS, SNAPSHOT_KEY, column_names


def filter_by_rank(records: DataFrame, ranks: Sequence[int] = RANKS) -> DataFrame:
    """Keep records with the given ranks, by default all ranks that the feed reports."""
    return records.filter(F.col("bus_rank").isin(*ranks))


def filter_valid_fetch_times(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``fetch_timestamp``, adding ``date`` and ``fetch_second``."""
    return (
        df.withColumn(
            "fetch_second", evaluate_once(parse_fetch_time("fetch_timestamp"))
        )
        .filter("fetch_second IS NOT NULL")
        .withColumn("date", format_date("fetch_timestamp"))
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a known rank and a valid fetch time, including duplicates."""
    return filter_valid_fetch_times(filter_by_rank(records))


def distinct_polls(
    records: DataFrame, keys: Sequence[str] = ("bus_stop_code",)
) -> DataFrame:
    """Return distinct valid fetch times per combination of ``keys``. Only these columns are read."""
    return filter_valid_fetch_times(records.select(*keys, "fetch_timestamp").distinct())


def dedup_order_sql(with_position: bool = False) -> str:
    """Return SQL for a struct of a record's values in deduplication sort order, nulls last.

    The position is the final tiebreaker, so omitting it doesn't change the other retained values.
    """
    nullable_columns = (
        ("load", "monitored", "latitude", "longitude") if with_position else ("load",)
    )
    nulls_last = ", ".join(
        f"{name} IS NULL AS lacks_{name}, {name}" for name in nullable_columns
    )
    return f"struct(source_file, estimated_arrival_str, {nulls_last})"


def surviving_buses(
    records: DataFrame,
    ranks: Sequence[int] = RANKS,
    with_position: bool = False,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per poll of a service, with rank K's deduplicated record in the struct ``busK``."""
    dedup_aggregates = [
        F.expr(f"min(record) FILTER (WHERE bus_rank = {k}) AS bus{k}") for k in ranks
    ]
    return filter_valid_fetch_times(
        filter_by_rank(records, ranks)
        .withColumn("record", F.expr(dedup_order_sql(with_position)))
        # Structs use sort-based aggregation. A leading hash resolves most comparisons by sort prefix.
        .groupBy(key_hash(POLL_KEY), *POLL_KEY, *extra_keys)
        .agg(*dedup_aggregates)
        .drop("key_hash")
    )


def _deduplicate_ranks(
    records: DataFrame, ranks: Sequence[int], with_position: bool
) -> DataFrame:
    poll_columns = (*POLL_KEY, "date", "fetch_second")
    stack_args = ", ".join(f"{k}, bus{k}" for k in ranks)
    return (
        surviving_buses(records, ranks, with_position)
        .selectExpr(
            *poll_columns, f"stack({len(ranks)}, {stack_args}) AS (bus_rank, bus)"
        )
        .filter("bus IS NOT NULL")
        .selectExpr(*poll_columns, "bus_rank", "bus.*")
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Keep one complete, unmodified record per stop, poll, service, operator and rank.

    The record with the smallest file name, then estimate, load, tracking flag and position is kept,
    regardless of row order. Records with an unknown rank or an invalid fetch time are dropped.
    """
    return _deduplicate_ranks(records, RANKS, with_position=True).select(
        *column_names(BUS_RECORDS)
    )


def typed_records(
    records: DataFrame, ranks: Sequence[int] = RANKS, with_position: bool = False
) -> DataFrame:
    """Deduplicate the records of the given ranks and add derived columns.

    ``due_second`` is the estimated arrival and ``eta`` the time until then in hundredths of a
    minute; both are null for an unparseable estimate. ``load_category`` is never null.
    """
    derived_columns = {
        "due_second": parse_estimate("estimated_arrival_str"),
        "load_category": load_category("load"),
    }
    return (
        _deduplicate_ranks(records, ranks, with_position)
        .withColumns(derived_columns)
        .withColumn("eta", seconds_to_minute_hundredths("due_second - fetch_second"))
    )


def format_records(typed: DataFrame) -> DataFrame:
    """Format typed records for output, with the estimate as a timestamp and in minutes."""
    return typed.select(
        *SNAPSHOT_KEY,
        "bus_rank",
        from_epoch_seconds("due_second").alias("estimated_arrival_ts"),
        from_hundredths("eta").alias("minutes_to_arrival"),
        "load_category",
    )
