"""The polling pipeline: check service hours, fetch and land feed responses, publish the KPIs.

Each stage handles any number of stops and executes eagerly, whether the feed requests are made live
or were recorded by other collectors.
"""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.functions.clock import POLL_INTERVAL_SECONDS, format_date
from kerbclock.jobs.transform import refresh_kpis
from kerbclock.operators import fetches
from kerbclock.operators.cycles import summarise_cycles
from kerbclock.operators.service_hours import gate_by_hours, gate_runs, unreadable_times
from kerbclock.sources.kpi_csv import write_kpi_csv
from kerbclock.sources.raw_folder import landed_envelopes
from kerbclock.sources.scratch import materialize
from kerbclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes the runs and the attempt number, and returns their fetch attempts.
Fetch = Callable[[DataFrame, int], DataFrame]
# Allowed clock skew: how far the storage clock may lag behind a collector's.
CLOCK_TOLERANCE = timedelta(minutes=15)


class PollingCycleError(RuntimeError):
    """Raised when a polling cycle that should have collected data collected none."""


def create_polling_runs(stops: DataFrame, started_at: datetime) -> DataFrame:
    """Create one polling run per distinct ``bus_stop_code``, starting at the given local time."""
    return (
        stops.select("bus_stop_code")
        .dropna()
        .distinct()
        .withColumn("started_at", F.lit(started_at.isoformat()).cast("timestamp_ntz"))
        .withColumn("run_id", F.xxhash64("bus_stop_code", "started_at"))
    )


def log_decisions(decisions: DataFrame, warehouse: Warehouse) -> None:
    dated_decisions = decisions.withColumn("date", format_date("started_at"))
    warehouse.gate_log.record(dated_decisions, ["run_id"], "started_at")


def check_service_hours(
    runs: DataFrame, routes: DataFrame, output_folder: str
) -> DataFrame:
    """Decide whether each run should poll, and return the decisions.

    Each decision is written to ``gate_log`` with its service window and route count. Timetable
    entries that could not be parsed are written to ``unreadable_times``.
    """
    warehouse = Warehouse(runs.sparkSession, output_folder)
    warehouse.unreadable_times.replace_partitions(unreadable_times(routes))
    decisions = materialize(gate_runs(runs, routes))
    log_decisions(decisions, warehouse)
    return decisions


def land_responses(
    runs: DataFrame,
    attempts: DataFrame,
    raw_folder: str,
    output_folder: str,
    live: bool = False,
) -> list[str]:
    """Write each run's first successful response to the raw folder, and return the response dates.

    ``run_outcomes`` records every run's outcome and last status. Already landed envelopes are
    skipped, and a date is only rewritten if a later response has the same key as an earlier one.
    ``live`` responses can only conflict with recent files, so older files are not read.
    """
    spark = runs.sparkSession
    outcomes = materialize(fetches.run_outcomes(runs, attempts))
    Warehouse(spark, output_folder).run_outcomes.record(
        outcomes, ["run_id"], "started_at"
    )

    raw_store = landed_envelopes(spark, raw_folder)
    responses = fetches.select_responses_to_land(outcomes)
    dates, earliest = responses.agg(
        F.sort_array(F.collect_set("date")), F.min("finished_at")
    ).first()
    if not dates:
        return []
    key_cols = list(fetches.ENVELOPE_KEY)
    precedence = fetches.landing_precedence()
    existing = (
        raw_store.stored_since(earliest - CLOCK_TOLERANCE) if live else raw_store
    ).read(dates)
    existing_keys = existing.select(*key_cols, precedence.alias("landed"))
    landed = F.col("landed")
    to_write = responses.join(existing_keys, key_cols, "left").filter(
        landed.isNull() | (precedence > landed)
    )
    envelopes = fetches.wrap_responses(to_write, attempts)
    if to_write.filter(landed.isNotNull()).isEmpty():
        raw_store.append(envelopes)
    else:
        raw_store.upsert(envelopes, key_cols)
    log.info("Landed the answers of %d dates in %s", len(dates), raw_folder)
    return dates


def publish_landed_kpis(
    spark: SparkSession, raw_folder: str, output_folder: str, dates: list[str]
) -> DataFrame:
    """Add the new envelopes to ``daily_kpis``, and write the given dates to ``daily_kpis.csv``."""
    refresh_kpis(spark, raw_folder, output_folder, layout="landed")
    kpis = Warehouse(spark, output_folder).daily_kpis.read(dates)
    write_kpi_csv(kpis, output_folder)
    return kpis


def run_polling_chain(
    runs: DataFrame,
    attempts: DataFrame,
    routes: DataFrame,
    raw_folder: str,
    output_folder: str,
) -> DataFrame:
    """Filter recorded runs by service hours, land their responses and return those dates' KPIs.

    Skipped runs land nothing. Each stage is idempotent, so it is safe to rerun after a failure.
    """
    due_runs = check_service_hours(runs, routes, output_folder).filter(
        F.col("decision") == "run"
    )
    dates = land_responses(due_runs, attempts, raw_folder, output_folder)
    return publish_landed_kpis(runs.sparkSession, raw_folder, output_folder, dates)


def _last_error(attempts: DataFrame) -> str:
    (status,) = attempts.agg(F.max_by("http_status", "finished_at")).first()
    if status is None:
        return "no answer"
    return (
        f"HTTP {status}" if status >= 400 else f"HTTP {status} with an unreadable body"
    )


def run_cycle(
    runs: DataFrame,
    fetch: Fetch,
    raw_folder: str,
    output_folder: str,
    retry_after_seconds: float = POLL_INTERVAL_SECONDS,
) -> list[str]:
    """Run one live cycle: check stored service hours, fetch and land. Return the response dates.

    Successful first attempts land immediately, and the other runs are retried once after a delay.
    After all outcomes are recorded, :class:`PollingCycleError` is raised if no due run succeeded,
    or if none was due because a route list pull had failed. A partial failure is only logged.
    """
    warehouse = Warehouse(runs.sparkSession, output_folder)
    decisions = materialize(gate_by_hours(runs, warehouse.stop_hours.read()))
    log_decisions(decisions, warehouse)
    due_runs = decisions.filter(F.col("decision") == "run")
    (failed_district,) = decisions.agg(F.min("failed_district")).first()
    if failed_district is not None:
        log.error(
            "The last pull of %s is incomplete: its stops aren't polled",
            failed_district,
        )
    if due_runs.isEmpty():
        if failed_district is not None:
            raise PollingCycleError(
                f"The last pull of district {failed_district} is incomplete"
            )
        return []

    attempts = fetch(due_runs, 1)
    successes = attempts.filter(fetches.is_successful_attempt())
    succeeded_runs, failed_runs = (
        materialize(due_runs.join(successes, "run_id", how)) for how in ("semi", "anti")
    )
    dates = land_responses(
        succeeded_runs, attempts, raw_folder, output_folder, live=True
    )
    if not failed_runs.isEmpty():
        time.sleep(retry_after_seconds)
        attempts = attempts.union(fetch(failed_runs, 2))
        dates += land_responses(
            failed_runs, attempts, raw_folder, output_folder, live=True
        )

    summary = summarise_cycles(
        decisions.withColumn("scheduled_at", F.lit("now")), attempts
    ).first()
    log.info("%d of %d due runs were answered", summary.answered_runs, summary.due_runs)
    if summary.status == "failed":
        error = _last_error(attempts)
        raise PollingCycleError(
            f"None of {summary.due_runs} due runs was answered: {error}"
        )
    return sorted(set(dates))
