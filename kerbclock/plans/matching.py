"""Queries exposing each transformation step from flat bus records to scored snapshots."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.operators import records, rollover, rollover_audit, smoothing
from kerbclock.operators.snapshots import format_snapshots
from kerbclock.plans import inputs


def dedup_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bus records deterministically by stop, poll, service, operator and rank."""
    return records.deduplicate(inputs.load_arrivals(spark, data_dir))


def arrival_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ETA, minutes to arrival and load category."""
    return records.format_records(
        records.typed_records(inputs.load_arrivals(spark, data_dir))
    )


def snapshot_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per poll and service, with wait and load columns for its three buses."""
    return format_snapshots(inputs.load_snapshots(spark, data_dir))


def rollover_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's match in the previous snapshot and its expected wait time."""
    return rollover.format_matches(inputs.load_scored_snapshots(spark, data_dir))


def eta_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift, delay and on-time flag for the first two buses in each snapshot."""
    return rollover.publish_scores(inputs.load_scored_snapshots(spark, data_dir))


def smoothed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth the next bus's delay with a ten-minute half-life."""
    return smoothing.smooth_delay(inputs.load_scored_snapshots(spark, data_dir))


def rollover_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's delay and punctuality across five departure detection thresholds."""
    return rollover_audit.threshold_sweep(inputs.load_snapshots(spark, data_dir))


def multi_bus_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departure counts between polls, inferred from ETAs, with the fixed rollover rule."""
    return rollover_audit.compare_alignments(inputs.load_snapshots(spark, data_dir))
