"""Route list queries: ingestion, service hours and network connectivity."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.frames import parallelize_scan
from kerbclock.jobs import route_list
from kerbclock.operators import network, route_integrity, route_pulls, service_hours
from kerbclock.plans import inputs
from kerbclock.sources.scratch import create_scratch_folder
from kerbclock.sources.tables import read_table

# Default reporting period and origin stop for journeys.
FIRST_DATE = "2026-03-23"
LAST_DATE = "2026-04-05"
INTERCHANGE = "0050000"


def _read_route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parallelize_scan(read_table(spark, data_dir, "route_pages"), "page_id")


def route_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each route list pull for completeness, and report its first missing offset, if any."""
    return route_pulls.audit_pulls(_read_route_pages(spark, data_dir)).drop("page_ids")


def route_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each district's latest complete pull, and read the route list back."""
    return route_list.load_route_list(
        _read_route_pages(spark, data_dir), create_scratch_folder(spark, "route-list")
    )


def route_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all complete pulls into a history of first and last bus times, and read it back."""
    output_dir = create_scratch_folder(spark, "route-history")
    return route_list.merge_route_history(
        _read_route_pages(spark, data_dir), output_dir
    )


def unreadable_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable first and last bus times for the route list's maintainers."""
    return service_hours.unreadable_times(inputs.routes(spark, data_dir))


def route_list_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each route for missing, conflicting and out-of-order stops."""
    return route_integrity.check_routes(inputs.routes(spark, data_dir))


def route_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's operating minutes per stop and day type."""
    return service_hours.service_hours(inputs.routes(spark, data_dir))


def service_windows(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_DATE,
    last_date: str = LAST_DATE,
) -> DataFrame:
    """Build the calendar of polling windows for every stop in the route list."""
    return service_hours.service_windows(
        inputs.routes(spark, data_dir), first_date, last_date
    )


def overnight_service_windows(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_DATE,
    last_date: str = LAST_DATE,
) -> DataFrame:
    """Extend polling windows to cover last buses after midnight, and report the added minutes."""
    return service_hours.overnight_windows(
        inputs.routes(spark, data_dir), first_date, last_date
    )


def fewest_rides_from_hub(
    spark: SparkSession, data_dir: str, origin: str = INTERCHANGE
) -> DataFrame:
    """Compute the minimum number of rides from ``origin`` to each stop."""
    return network.fewest_rides(inputs.routes(spark, data_dir), origin)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network."""
    return network.network_components(inputs.routes(spark, data_dir))
