"""A star schema for dashboards: stop, service and date dimensions, and additive daily facts.

The facts are sums and counts, never averages, so any rollup is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import join_null_safe
from kerbclock.functions.clock import day_type
from kerbclock.operators.kpis import partial_aggregates
from kerbclock.operators.rollover import score_snapshots
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.schemas import SERIES_KEY
from kerbclock.sources.scratch import materialize
from kerbclock.sources.stored_table import StoredTable
from kerbclock.sources.warehouse import Warehouse

_SURROGATE_KEYS = ("stop_key", "service_key", "date_key")
# New keys are interleaved across this many hash buckets to avoid a single-partition window.
_NUM_KEY_BUCKETS = 64


def _assign_surrogate_keys(
    df: DataFrame,
    dimension: StoredTable,
    surrogate_key: str,
    natural_key: Sequence[str],
) -> DataFrame:
    """Add ``surrogate_key`` to each row, first inserting new members above the current max key."""
    existing = dimension.read()
    max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_NUM_KEY_BUCKETS))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    new_members = join_null_safe(
        df.select(*natural_key).distinct(), existing, natural_key, "left_anti"
    )
    dimension.append(
        new_members.withColumn(
            surrogate_key, max_key + 1 + (row_num - 1) * _NUM_KEY_BUCKETS + bucket
        )
    )
    return join_null_safe(df, dimension.read(), natural_key)


def load_dates(records: DataFrame, output_folder: str) -> None:
    """Load all bus records for a set of dates, overwriting only those dates' fact partitions.

    Dimensions are append-only and written first, so an interrupted load leaves no orphaned facts.
    Date keys are ``yyyyMMdd`` integers, such as 20260329.
    """
    warehouse = Warehouse(records.sparkSession, output_folder)
    aggregated = (
        score_snapshots(build_snapshots(records))
        .groupBy(*SERIES_KEY)
        .agg(*partial_aggregates())
    )
    facts = materialize(
        aggregated.selectExpr(
            *SERIES_KEY,
            "bigint(replace(date, '-', '')) AS date_key",
            "snapshot_rows",
            "eta1_count AS bus1_eta_count",
            "coalesce(eta1_total, 0) / 100 AS bus1_eta_sum",
            "eta2_count AS bus2_eta_count",
            "coalesce(eta2_total, 0) / 100 AS bus2_eta_sum",
            "(delay1_total + delay2_total) / 100 AS delay_minutes_sum",
            *("on_time_buses", "heavy_buses", "medium_buses"),
        )
    )
    dates = facts.select("date_key", "date", day_type("date").alias("day_type"))
    warehouse.dim_date.append(dates.subtract(warehouse.dim_date.read()))
    facts = _assign_surrogate_keys(
        facts, warehouse.dim_stop, "stop_key", ["bus_stop_code"]
    )
    facts = _assign_surrogate_keys(
        facts, warehouse.dim_service, "service_key", ["service_no", "operator"]
    )
    warehouse.fact_service_day.replace_partitions(facts)


def join_facts_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to its three dimensions."""
    facts = joined = warehouse.fact_service_day.read()
    dimensions = (warehouse.dim_stop, warehouse.dim_service, warehouse.dim_date)
    for key, dimension in zip(_SURROGATE_KEYS, dimensions):
        joined = joined.join(dimension.read(), key)
    return joined.select(
        *_SURROGATE_KEYS, *SERIES_KEY, "day_type", *facts.drop(*_SURROGATE_KEYS).columns
    )
