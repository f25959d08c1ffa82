"""Waiting time, delay, punctuality and crowding KPIs at every grain.

Scored snapshots are first reduced to *partial aggregates*: integer sums and counts. These are
additive, so hourly, running, network-wide and subtotal figures share the same definitions, and the
coarse grains shuffle one row per series instead of one per snapshot. Division happens once, at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import get_grouping_id
from kerbclock.functions.clock import hour_of_day
from kerbclock.functions.exact import rounded_mean, rounded_percentage
from kerbclock.functions.time_parsing import EstimateParser, parse_estimate
from kerbclock.operators.rollover import (
    ON_TIME_BAND,
    has_previous_within_gap,
    score_snapshots,
)
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.schemas import DAILY_KPIS, RANKS, SCORED_RANKS, SERIES_KEY, column_names

MEASURES = tuple(name for name in column_names(DAILY_KPIS) if name not in SERIES_KEY)


def _load_count_sql(category: str) -> str:
    return " + ".join(f"int(load{k} <=> '{category}')" for k in RANKS)


# SQL expression for each partial aggregate over scored snapshots.
_PARTIAL_AGGREGATES = {
    "snapshot_rows": "count(*)",
    "eta1_total": "sum(eta1)",
    "eta1_count": "count(eta1)",
    "eta2_total": "sum(eta2)",
    "eta2_count": "count(eta2)",
    "drift1_total": "sum(capped1)",
    "drift1_count": "count(capped1)",
    "drift2_total": "sum(capped2)",
    "drift2_count": "count(capped2)",
    "delay1_total": "sum(delay1)",
    "delay2_total": "sum(delay2)",
    "on_time_buses": "sum(int(on_time1) + int(on_time2))",
    "heavy_buses": f"sum({_load_count_sql('heavy')})",
    "medium_buses": f"sum({_load_count_sql('medium')})",
}
PARTIAL_AGGREGATE_NAMES = tuple(_PARTIAL_AGGREGATES)

_ROLLUP_LEVELS = {
    "operator_service": ("operator", "service_no"),
    "operator_date": ("operator", "date"),
    "operator": ("operator",),
    "date": ("date",),
    "total": (),
}

# Possible outcomes of comparing the ETA of the bus at rank {k} with its expected ETA.
_OUTCOME_CONDITIONS = {
    "unmatched_cases": "expected{k} IS NULL",
    "vanished_cases": "expected{k} IS NOT NULL AND eta{k} IS NULL",
    "early_cases": "drift{k} < -{band}",
    "on_time_cases": "abs(drift{k}) <= {band}",
    "late_cases": "drift{k} > {band}",
}


def partial_aggregates() -> list[Column]:
    """Return expressions that compute partial aggregates for a group of scored snapshots."""
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in _PARTIAL_AGGREGATES.items()
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that sum rows of partial aggregates."""
    return [F.expr(f"sum({name}) AS {name}") for name in _PARTIAL_AGGREGATES]


def _count_distinct_files() -> Column:
    """Count distinct files in all or part of a series. The poll rate bounds the set (720 a day).

    ``count(DISTINCT ...)`` would first compute every partial aggregate per file, which is slower.
    """
    return F.expr("bigint(size(collect_set(source_file))) AS num_snapshots")


def measures(names: Sequence[str] = MEASURES) -> list[Column]:
    """Return the named KPI columns, computed from a row of partial aggregates."""
    scored_buses = f"{len(SCORED_RANKS)} * snapshot_rows"
    reported_buses = f"{len(RANKS)} * snapshot_rows"
    formulas = {
        "num_snapshots": F.col("num_snapshots"),
        "avg_delay_minutes": rounded_mean("delay1_total + delay2_total", scored_buses),
        "pct_on_time": rounded_percentage("on_time_buses", scored_buses),
        "pct_heavy_load": rounded_percentage("heavy_buses", reported_buses),
        "pct_medium_load": rounded_percentage("medium_buses", reported_buses),
        "peak_crowding_level": F.expr(
            "if(heavy_buses > 0, 'high', if(medium_buses > 0, 'medium', 'low'))"
        ),
    }
    for k in SCORED_RANKS:
        formulas[f"avg_bus{k}_eta_minutes"] = rounded_mean(
            f"eta{k}_total", f"eta{k}_count"
        )
        formulas[f"avg_bus{k}_delay_minutes"] = rounded_mean(
            f"delay{k}_total", "snapshot_rows"
        )
        formulas[f"avg_bus{k}_eta_drift"] = rounded_mean(
            f"drift{k}_total", f"drift{k}_count"
        )
    return [formulas[name].alias(name) for name in names]


def aggregate_series(scored: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute partial aggregates per series. Reuses the partitioning of the matching window."""
    return scored.groupBy(*SERIES_KEY).agg(
        _count_distinct_files(), *partial_aggregates(), *extra_aggregates
    )


def daily_kpis(
    records: DataFrame, parser: EstimateParser = parse_estimate
) -> DataFrame:
    """Aggregate flat bus records to KPIs per stop, date, service and operator, in two shuffles."""
    scored = score_snapshots(build_snapshots(records, parser=parser))
    return aggregate_series(scored).select(*SERIES_KEY, *measures())


def hourly_kpis(scored: DataFrame) -> DataFrame:
    """Compute KPIs per series and hour. Buses have already been matched across the whole day."""
    return (
        scored.groupBy(*SERIES_KEY, hour_of_day("fetch_second").alias("hour_of_day"))
        .agg(_count_distinct_files(), *partial_aggregates())
        .select(*SERIES_KEY, "hour_of_day", *measures())
    )


def running_kpis(scored: DataFrame) -> DataFrame:
    """Compute day-to-date KPIs at every poll, using running sums to avoid recomputing per poll."""
    file_window = Window.partitionBy(*SERIES_KEY, "source_file").orderBy("fetch_second")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("fetch_second")
    running_window = series_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregates = {**_PARTIAL_AGGREGATES, "num_snapshots": "count_if(is_new_file)"}
    return (
        scored.withColumn("is_new_file", F.row_number().over(file_window) == 1)
        .withColumns(
            {name: F.expr(sql).over(running_window) for name, sql in aggregates.items()}
        )
        .filter("NOT prev_fetch_second <=> fetch_second")
        .select(
            "bus_stop_code",
            "date",
            "fetch_timestamp",
            "service_no",
            "operator",
            *measures(),
        )
    )


def network_kpis(scored: DataFrame) -> DataFrame:
    """Compute daily KPIs per service and operator across all stops, weighting snapshots equally."""
    keys = ("date", "service_no", "operator")
    return (
        aggregate_series(scored)
        .groupBy(*keys)
        .agg(
            F.count("bus_stop_code").alias("num_stops"),
            F.sum("num_snapshots").alias("num_snapshots"),
            *merge_partial_aggregates(),
        )
        .select(*keys, "num_stops", *measures())
    )


def operator_rollup(scored: DataFrame) -> DataFrame:
    """Roll up KPIs by operator, service and date. ``grain`` distinguishes subtotals from null keys."""
    keys = ("operator", "service_no", "date")
    grain_labels = [
        F.when(F.grouping_id() == get_grouping_id(level, keys), grain)
        for grain, level in _ROLLUP_LEVELS.items()
    ]
    measure_names = (
        "avg_delay_minutes",
        "pct_on_time",
        "pct_heavy_load",
        "pct_medium_load",
    )
    return (
        scored.groupBy(*SERIES_KEY)
        .agg(*partial_aggregates())
        .groupingSets([list(level) for level in _ROLLUP_LEVELS.values()], *keys)
        .agg(F.coalesce(*grain_labels).alias("grain"), *merge_partial_aggregates())
        .select("grain", *keys, "snapshot_rows", *measures(measure_names))
    )


def measured_punctuality(scored: DataFrame) -> DataFrame:
    """Count each series' buses by comparison outcome and compute punctuality for those compared."""
    outcome_counts = []
    for name, condition in _OUTCOME_CONDITIONS.items():
        rank_counts = [
            f"count_if({condition.format(k=k, band=ON_TIME_BAND)})"
            for k in SCORED_RANKS
        ]
        outcome_counts.append(F.expr(" + ".join(rank_counts)).alias(name))
    compared_buses = "early_cases + on_time_cases + late_cases"
    return (
        scored.groupBy(*SERIES_KEY)
        .agg(*partial_aggregates(), *outcome_counts)
        .select(
            *SERIES_KEY,
            *_OUTCOME_CONDITIONS,
            *measures(["pct_on_time"]),
            rounded_percentage("on_time_cases", compared_buses).alias(
                "pct_on_time_measured"
            ),
        )
    )


def punctuality_by_tracking(scored: DataFrame) -> DataFrame:
    """Compute next-bus punctuality per operator and tracking status.

    Drift for an untracked bus may reflect feed quality rather than actual delay. Only buses
    compared with a recent poll are included. The snapshots must have been built with positions.
    """
    tracking_sql = "CASE monitored1 WHEN 1 THEN 'tracked' WHEN 0 THEN 'untracked' ELSE 'unknown' END"
    return (
        scored.filter(F.isnotnull("drift1") & has_previous_within_gap())
        .groupBy("operator", F.expr(tracking_sql).alias("tracking"))
        .agg(
            F.count("*").alias("compared_buses"),
            rounded_percentage("count_if(on_time1)", "count(*)").alias("pct_on_time"),
            rounded_mean("sum(delay1)", "count(*)").alias("avg_delay_minutes"),
            rounded_mean("sum(abs(capped1))", "count(*)").alias(
                "avg_abs_drift_minutes"
            ),
        )
    )
