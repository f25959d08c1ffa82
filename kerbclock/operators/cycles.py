"""Summarise fetch outcomes per collection cycle: the runs that share a two-minute slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.operators.fetches import is_successful_attempt


def summarise_cycles(run_decisions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate runs, with their ``scheduled_at`` and gate ``decision``, into one row per cycle.

    A manually triggered run is its own cycle. ``retry_runs`` counts the due runs that did not
    succeed on the first task try. A cycle is ``skipped`` if it has no due runs, ``failed`` if none
    of them succeeded, ``ok`` if all did, and ``partial`` otherwise.
    """
    successful_runs = (
        attempts.filter(is_successful_attempt())
        .groupBy("run_id")
        .agg(F.expr("bool_or(task_try = 1) AS at_first_try"))
    )
    status_sql = """CASE
        WHEN due_runs = 0 THEN 'skipped' WHEN answered_runs = 0 THEN 'failed'
        WHEN answered_runs = due_runs THEN 'ok' ELSE 'partial' END"""
    is_due = F.col("decision") == "run"
    return (
        run_decisions.join(successful_runs, "run_id", "left")
        .groupBy("scheduled_at", F.expr("nvl2(scheduled_at, NULL, run_id)"))
        .agg(
            F.min("run_id").alias("cycle_id"),
            F.count("*").alias("runs"),
            F.count_if(is_due).alias("due_runs"),
            F.count_if(is_due & F.isnotnull("at_first_try")).alias("answered_runs"),
            F.count_if(is_due & ~F.col("at_first_try").eqNullSafe(True)).alias(
                "retry_runs"
            ),
        )
        .selectExpr(
            *(
                "cycle_id",
                "scheduled_at",
                "runs",
                "due_runs",
                "answered_runs",
                "retry_runs",
            ),
            f"{status_sql} AS status",
        )
    )
