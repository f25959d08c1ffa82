"""Maintain the route list and its history from paginated pulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join
from kerbclock.functions.clock import format_date
from kerbclock.jobs.collection import log_decisions
from kerbclock.operators.known_hours import gate_by_pulls
from kerbclock.operators.route_history import extend_history, get_high_water_marks
from kerbclock.operators.route_pulls import (
    audit_pulls,
    latest_complete_pulls,
    parse_pull_routes,
)
from kerbclock.operators.service_hours import stop_hours, unreadable_times
from kerbclock.schemas import PULL_KEY
from kerbclock.sources.scratch import materialize
from kerbclock.sources.warehouse import Warehouse, bucket_of


class IncompletePullError(RuntimeError):
    """Raised when a route list pull is missing a page."""


def read_current_routes(warehouse: Warehouse) -> DataFrame:
    """Read the stored route list, excluding placeholder rows for empty pages."""
    return warehouse.routes.read().filter(F.isnotnull("list_position")).drop("bucket")


def _audit_and_report(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    pulls = materialize(audit_pulls(pages))
    warehouse.route_pulls.upsert(
        pulls.withColumn("date", format_date("pulled_at")), PULL_KEY
    )
    return pulls


def load_route_list(pages: DataFrame, output_folder: str) -> DataFrame:
    """Replace each district's ``routes`` with its latest complete pull; return the full list.

    Every pull is recorded in ``route_pulls``, with its first missing offset if it is incomplete.
    Incomplete or older pulls never overwrite stored routes.
    """
    warehouse = Warehouse(pages.sparkSession, output_folder)
    pulls = _audit_and_report(pages, warehouse)
    high_water_marks = (
        warehouse.routes.read()
        .groupBy("district")
        .agg(F.max("pulled_at").alias("stored"))
    )
    candidates = latest_complete_pulls(pulls).join(high_water_marks, "district", "left")
    routes = parse_pull_routes(
        pages, candidates.filter("stored IS NULL OR pulled_at >= stored")
    )
    warehouse.routes.upsert(
        routes.withColumn("bucket", bucket_of("district")), ["district"]
    )
    return read_current_routes(warehouse)


def merge_route_history(pages: DataFrame, output_folder: str) -> DataFrame:
    """Merge newer complete pulls into ``route_history`` (SCD Type 2); return the history.

    Changed and removed entries are closed and new versions inserted. Each district's high-water
    mark is derived from its own rows, so the merge is idempotent.
    """
    table = Warehouse(pages.sparkSession, output_folder).route_history
    stored = table.read()
    new_pages = pages.join(
        repartition_for_skew_join(get_high_water_marks(stored)), "district", "left"
    ).filter("merged_through IS NULL OR pulled_at > merged_through")
    pulls = materialize(audit_pulls(new_pages).filter("is_complete"))
    history = stored.join(pulls, "district", "left_semi")
    updated_history = extend_history(history, pulls, parse_pull_routes(pages, pulls))
    table.upsert(
        updated_history.withColumn("bucket", bucket_of("district")), ["district"]
    )
    return table.read().drop("confirmed_at", "bucket")


def _write_stop_hours(warehouse: Warehouse) -> None:
    """Precompute each stop's service hours so that polls don't have to scan the route list."""
    routes = read_current_routes(warehouse)
    warehouse.unreadable_times.replace_partitions(unreadable_times(routes))
    latest_pulls = (
        warehouse.route_pulls.read()
        .groupBy("district")
        .agg(F.max_by("is_complete", "pulled_at").alias("is_complete"))
    )
    stale_routes = routes.join(
        repartition_for_skew_join(latest_pulls.filter("NOT is_complete")), "district"
    )
    failures = stale_routes.groupBy("bus_stop_code").agg(
        F.min("district").alias("failed_district")
    )
    hours = stop_hours(routes).join(failures, "bus_stop_code", "left")
    warehouse.stop_hours.replace_partitions(
        hours, warehouse.stop_hours.stored_partitions()
    )


def update_routes(pages: DataFrame, output_folder: str) -> None:
    """Update the route list, ``stop_hours`` and the route history from the given pulls."""
    load_route_list(pages, output_folder)
    _write_stop_hours(Warehouse(pages.sparkSession, output_folder))
    merge_route_history(pages, output_folder)


def validate_pulls_complete(pages: DataFrame) -> None:
    """Raise :class:`IncompletePullError` if any pull in ``pages`` is incomplete."""
    if pull := audit_pulls(pages).filter("NOT is_complete").first():
        raise IncompletePullError(
            f"The pull of district {pull.district} lacks the page at {pull.first_lacking_offset}"
        )


def check_service_hours_from_pulls(
    runs: DataFrame, pages: DataFrame, output_folder: str
) -> DataFrame:
    """Decide whether each run should poll, using the pulls as of its start; return the decisions.

    Decisions go to ``gate_log`` and pulls to ``route_pulls``. Later pulls never change a decision.
    """
    warehouse = Warehouse(pages.sparkSession, output_folder)
    pulls = _audit_and_report(pages, warehouse)
    routes = parse_pull_routes(pages, pulls.filter("is_complete"))
    decisions = materialize(gate_by_pulls(runs, pulls, routes))
    log_decisions(decisions, warehouse)
    return decisions
