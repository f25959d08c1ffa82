"""Queries that compare poll data with the route list."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.operators import coverage, kpis, network, service_hours
from kerbclock.operators.snapshots import build_snapshots, format_snapshots
from kerbclock.plans.inputs import load_arrivals, routes


def _load_snapshots_and_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = load_arrivals(spark, data_dir)
    return build_snapshots(records), service_hours.filter_to_polled_stops(
        routes(spark, data_dir), records
    )


def in_service_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots polled within their stop's service hours."""
    snapshots = service_hours.in_service_snapshots(
        *_load_snapshots_and_routes(spark, data_dir)
    )
    return format_snapshots(snapshots)


def in_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs using only the polls made within service hours."""
    return service_hours.in_service_kpis(*_load_snapshots_and_routes(spark, data_dir))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the expected polls returned data, per stop and date."""
    return coverage.poll_coverage(
        load_arrivals(spark, data_dir), routes(spark, data_dir)
    )


def missing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a service was missing from a poll during its scheduled hours."""
    return coverage.missing_services(
        load_arrivals(spark, data_dir), routes(spark, data_dir)
    )


def first_bus_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's ETA for each day's first bus with its scheduled time."""
    return coverage.first_bus_punctuality(
        load_arrivals(spark, data_dir), routes(spark, data_dir)
    )


def route_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each service at a polled stop is in the feed, the route list, or both."""
    return coverage.reconcile_with_routes(
        load_arrivals(spark, data_dir), routes(spark, data_dir)
    )


def delay_along_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay each service accumulates between polled stops, per day."""
    daily_kpis = kpis.daily_kpis(load_arrivals(spark, data_dir))
    return network.delay_along_route(daily_kpis, routes(spark, data_dir))
