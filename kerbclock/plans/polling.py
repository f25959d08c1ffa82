"""Queries on the polling pipeline and its reliability, from recorded runs and fetch attempts."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.frames import parallelize_scan
from kerbclock.jobs import collection, route_list
from kerbclock.operators import fetches
from kerbclock.operators.cycles import summarise_cycles
from kerbclock.operators.service_hours import gate_runs
from kerbclock.plans import inputs
from kerbclock.sources.raw_folder import landed_envelopes
from kerbclock.sources.scratch import create_scratch_folder
from kerbclock.sources.storage import join_path
from kerbclock.sources.tables import read_table


def _read_runs_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "poll_runs"), read_table(
        spark, data_dir, "fetch_attempts"
    )


def service_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run falls within its stop's service hours, and log the decision."""
    runs = read_table(spark, data_dir, "poll_runs")
    routes = inputs.routes(spark, data_dir)
    return collection.check_service_hours(
        runs, routes, create_scratch_folder(spark, "gate")
    )


def fetch_and_land_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's first successful response to a raw folder, and read the envelopes back."""
    output_dir = create_scratch_folder(spark, "landing")
    raw_dir = join_path(output_dir, "raw")
    collection.land_responses(
        *_read_runs_and_attempts(spark, data_dir), raw_dir, output_dir
    )
    return landed_envelopes(spark, raw_dir).read().drop("finished_at", "date")


def scheduled_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service-hours check, ingestion and transform, and return the published KPIs."""
    runs, attempts = _read_runs_and_attempts(spark, data_dir)
    routes = inputs.routes(spark, data_dir)
    output_dir = create_scratch_folder(spark, "polling")
    raw_dir = join_path(output_dir, "raw")
    return collection.run_polling_chain(runs, attempts, routes, raw_dir, output_dir)


def poll_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each collection cycle's service-hours check and ingestion, and report its outcome."""
    runs, attempts = _read_runs_and_attempts(spark, data_dir)
    output_dir = create_scratch_folder(spark, "cycles")
    decisions = collection.check_service_hours(
        runs, inputs.routes(spark, data_dir), output_dir
    )
    eligible_runs = decisions.filter("decision = 'run'")
    collection.land_responses(
        eligible_runs, attempts, join_path(output_dir, "raw"), output_dir
    )
    decisions_with_schedule = decisions.join(
        runs.select("run_id", "scheduled_at"), "run_id"
    )
    return summarise_cycles(decisions_with_schedule, attempts)


def pull_and_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the service hours in the route pulls available as of its start.

    A run fails if the latest of those pulls was incomplete.
    """
    runs = read_table(spark, data_dir, "poll_runs")
    pages = parallelize_scan(read_table(spark, data_dir, "route_pages"), "page_id")
    return route_list.check_service_hours_from_pulls(
        runs, pages, create_scratch_folder(spark, "gate")
    ).drop("route_rows")


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, last status and successful fetch attempt."""
    return fetches.run_outcomes(*_read_runs_and_attempts(spark, data_dir))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-try successes, successes after retry, failures and latency per stop and day."""
    return fetches.fetch_reliability(*_read_runs_and_attempts(spark, data_dir))


def gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often runs were skipped while buses were running, or executed while none were."""
    runs, attempts = _read_runs_and_attempts(spark, data_dir)
    return fetches.audit_gate(gate_runs(runs, inputs.routes(spark, data_dir)), attempts)
