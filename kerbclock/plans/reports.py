"""KPI reports for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.functions.clock import format_date
from kerbclock.functions.time_parsing import parse_legacy_estimate
from kerbclock.jobs import restatement, star_schema
from kerbclock.operators import (
    crowding,
    kpi_history,
    kpis,
    punctuality_change,
    sketches,
    timeline,
)
from kerbclock.operators.records import typed_records, filter_valid_records
from kerbclock.operators.rollover import score_snapshots
from kerbclock.plans import inputs
from kerbclock.sources.kpi_csv import read_kpi_csv, write_kpi_csv
from kerbclock.sources.scratch import create_scratch_folder
from kerbclock.sources.warehouse import Warehouse


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait time, delay, punctuality and crowding per stop, date, service and operator."""
    return kpis.daily_kpis(inputs.load_arrivals(spark, data_dir))


def legacy_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs treating ETAs with a timezone as unparseable, to reconcile old reports."""
    return kpis.daily_kpis(inputs.load_arrivals(spark, data_dir), parse_legacy_estimate)


def kpi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the daily report."""
    return kpi_history.preview(daily_kpis(spark, data_dir))


def kpi_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily KPIs to a single sorted CSV file, and read it back."""
    output_dir = create_scratch_folder(spark, "kpi-csv")
    write_kpi_csv(daily_kpis(spark, data_dir), output_dir)
    return read_kpi_csv(spark, output_dir)


def kpi_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish KPIs as of each midnight, merge late-arriving data, and report which rows changed."""
    records = inputs.load_arrivals(spark, data_dir)
    is_same_day = restatement.is_same_day_arrival()
    output_dir = create_scratch_folder(spark, "restatement")
    restatement.publish_kpis(records.filter(is_same_day), output_dir)
    return restatement.restate_kpis(records, records.filter(~is_same_day), output_dir)


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per stop, service and hour."""
    return kpis.hourly_kpis(inputs.load_scored_snapshots(spark, data_dir))


def running_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative daily KPIs as of each poll."""
    return kpis.running_kpis(inputs.load_scored_snapshots(spark, data_dir))


def network_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each service's daily KPIs across all polled stops."""
    return kpis.network_kpis(inputs.load_scored_snapshots(spark, data_dir))


def operator_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay, punctuality and crowding with subtotals by operator, service and date."""
    return kpis.operator_rollup(inputs.load_scored_snapshots(spark, data_dir))


def measured_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality excluding buses that default to on time because they have no baseline."""
    return kpis.measured_punctuality(inputs.load_scored_snapshots(spark, data_dir))


def punctuality_by_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare punctuality between buses with and without live tracking."""
    return kpis.punctuality_by_tracking(
        score_snapshots(inputs.load_snapshots_with_positions(spark, data_dir))
    )


def worst_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed services per day."""
    return kpi_history.worst_services(network_service_kpis(spark, data_dir))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day, week-over-week and rolling seven-day punctuality."""
    return kpi_history.punctuality_trend(daily_kpis(spark, data_dir))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a service's delay at a stop is an outlier against its baseline."""
    return kpi_history.delay_anomalies(daily_kpis(spark, data_dir))


def crowding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's crowding by day type and hour, and identify its peak hour."""
    return crowding.crowding_profile(
        typed_records(inputs.load_arrivals(spark, data_dir))
    )


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a service's next bus was heavily loaded."""
    return crowding.crowding_episodes(inputs.load_snapshots(spark, data_dir))


def approx_crowding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stop and service pairs by number of heavy-load reports."""
    return crowding.top_crowded_services(
        typed_records(inputs.load_arrivals(spark, data_dir))
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the next-bus wait per service and operator."""
    return sketches.wait_quantiles(
        typed_records(inputs.load_arrivals(spark, data_dir), ranks=[1])
    )


def wait_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each service's next-bus wait to two-minute intervals, gap-filling missed polls."""
    return timeline.wait_timeline(inputs.load_snapshots(spark, data_dir))


def punctuality_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily change in punctuality into rate and mix effects per service."""
    return punctuality_change.explain_changes(
        inputs.load_scored_snapshots(spark, data_dir)
    )


def kpi_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema, load the latest date incrementally, and read the facts back."""
    records = inputs.load_arrivals(spark, data_dir)
    output_dir = create_scratch_folder(spark, "star")
    (latest_date,) = filter_valid_records(records).agg(F.max("date")).first()
    is_latest = format_date("fetch_timestamp") == F.lit(latest_date)
    for batch in (records.filter(~is_latest), records.filter(is_latest)):
        star_schema.load_dates(batch, output_dir)
    return star_schema.join_facts_to_dimensions(Warehouse(spark, output_dir))
