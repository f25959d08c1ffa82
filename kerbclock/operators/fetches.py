"""Process the fetch attempts and feed responses of each polling run.

Responses are selected using narrow rows. Bodies are shuffled only once, when building envelopes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once, histogram, histogram_percentile
from kerbclock.functions import clock, strict_json

ENVELOPE_KEY = ("bus_stop_code", "source_file")


def _has_success_status() -> Column:
    return F.col("http_status") < 400


def is_successful_attempt() -> Column:
    """Return whether an attempt got a non-error status and a single JSON object. Never null."""
    return F.when(_has_success_status(), strict_json.is_json_object("body")).otherwise(
        False
    )


def run_outcomes(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, last HTTP status and first successful attempt.

    ``outcome`` is ``first_call``, ``recovered`` after a retry, ``failed``, or ``silent`` if no
    attempt was recorded. ``attempt_id`` and ``finished_at`` are null if no attempt succeeded.
    """
    attempt = F.struct(
        "task_try", "attempt_no", "attempt_id", "finished_at", "http_status"
    )
    per_run = (
        attempts.select(
            "run_id", attempt.alias("call"), is_successful_attempt().alias("is_good")
        )
        .groupBy("run_id")
        .agg(
            F.min("call").alias("first"),
            F.max("call").alias("last"),
            F.min(F.when(F.col("is_good"), F.col("call"))).alias("answer"),
        )
    )
    outcome = (
        F.when(F.isnull("first"), "silent")
        .when(F.isnull("answer"), "failed")
        .when(F.col("answer.attempt_id") == F.col("first.attempt_id"), "first_call")
        .otherwise("recovered")
    )
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "bus_stop_code",
        clock.format_date("started_at").alias("date"),
        "started_at",
        outcome.alias("outcome"),
        F.col("last.http_status").alias("last_http_status"),
        "answer.attempt_id",
        "answer.finished_at",
    )


def landing_precedence() -> Column:
    """Return the sort key for deduplicating responses with the same file name. The highest wins."""
    return F.struct("finished_at", "attempt_id")


def select_responses_to_land(outcomes: DataFrame) -> DataFrame:
    """Select one response per stop and raw file, named after the second the request finished."""
    file_name = clock.poll_file_name(clock.to_epoch_seconds("finished_at"))
    response = F.struct("run_id", "attempt_id", "finished_at")
    return (
        outcomes.filter(F.isnotnull("attempt_id"))
        .withColumns(
            {"source_file": file_name, "date": clock.format_date("finished_at")}
        )
        .groupBy(*ENVELOPE_KEY, "date")
        .agg(F.max_by(response, landing_precedence()).alias("answer"))
        .select(*ENVELOPE_KEY, "date", "answer.*")
    )


def wrap_responses(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the ``ingestion_timestamp`` and JSON ``envelope`` columns to each response.

    The body is embedded as raw text, which preserves unknown keys and number formats.
    """
    bodies = attempts.select("attempt_id", "body").dropDuplicates(["attempt_id"])
    ingested_at = clock.format_timestamp(clock.to_epoch_seconds("finished_at"))
    header = F.to_json(F.struct("ingestion_timestamp", "bus_stop_code"))
    envelope = F.concat(
        F.regexp_replace(header, r"\}\z", ',"data":'), "body", F.lit("}")
    )
    return (
        responses.join(bodies, "attempt_id")
        .withColumn("ingestion_timestamp", F.translate(ingested_at, " ", "T"))
        .withColumn("envelope", envelope)
    )


def fetch_reliability(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate run outcomes, attempt and timeout counts, and p95 latency per stop and day."""
    stop_day_key = ["bus_stop_code", "date"]
    outcomes = ("silent", "first_call", "recovered", "failed")
    outcome_counts = (
        run_outcomes(runs, attempts)
        .groupBy(*stop_day_key)
        .agg(
            F.count("*").alias("runs"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_runs")
                for name in outcomes
            ),
        )
    )

    latency_seconds = clock.exact_seconds_between("requested_at", "finished_at")
    latencies = (
        attempts.select(
            "attempt_id",
            "run_id",
            F.floor(latency_seconds * 1000).cast("bigint").alias("millis"),
            F.isnull("http_status").alias("timed_out"),
        )
        .distinct()
        .join(runs.withColumn("date", clock.format_date("started_at")), "run_id")
    )
    attempt_stats = (
        histogram(
            latencies, stop_day_key, "millis", F.count_if("timed_out").alias("timeouts")
        )
        .groupBy(*stop_day_key)
        .agg(
            F.sum("frequency").alias("attempts"),
            F.sum("timeouts").alias("timeouts"),
            histogram_percentile("millis", 95).alias("p95_millis"),
        )
    )
    return outcome_counts.join(attempt_stats, stop_day_key, "left").fillna(
        {"attempts": 0, "timeouts": 0}
    )


def audit_gate(decisions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare the polling gate's decisions with the feed's responses, per stop and day.

    An *idle* run polled although the feed listed no service; a *missed* run was skipped although it
    listed some, as happens when last buses run after midnight. ``attempts`` must include those
    recorded outside service hours. A run without a parseable response is neither idle nor missed.
    """
    parsed_body = strict_json.parse_wrapped_json("body", "Services array<string>")
    n_services = F.coalesce(
        F.array_size(strict_json.unwrap_json("listing")["Services"]), F.lit(0)
    )
    service_counts = (
        attempts.filter(_has_success_status())
        .select("run_id", evaluate_once(parsed_body).alias("listing"))
        .filter(strict_json.fits("listing"))
        .groupBy("run_id")
        .agg(F.max(n_services).alias("services"))
    )
    is_polled = F.col("decision") == "run"
    is_missed = ~is_polled & (F.col("services") > 0)
    return (
        decisions.join(service_counts, "run_id", "left")
        .groupBy("bus_stop_code", clock.format_date("started_at").alias("date"))
        .agg(
            F.count_if(is_polled).alias("polled_runs"),
            F.count_if(is_polled & (F.col("services") == 0)).alias("idle_runs"),
            F.count_if(~is_polled).alias("skipped_runs"),
            F.count_if(is_missed).alias("missed_runs"),
            F.min(F.when(is_missed, F.col("started_at"))).alias("first_missed"),
        )
    )
