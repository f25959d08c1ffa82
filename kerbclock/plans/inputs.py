"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.operators.rollover import score_snapshots
from kerbclock.operators.snapshots import build_snapshots
from kerbclock.operators.tracks import mark_departures
from kerbclock.sources.tables import read_arrivals, read_table


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat arrival records as ingested, including duplicates."""
    return read_arrivals(spark, data_dir)


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current route list."""
    return read_table(spark, data_dir, "bus_routes")


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots, with one row per poll and service."""
    return build_snapshots(load_arrivals(spark, data_dir))


def load_snapshots_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots with each bus's position and tracking flag."""
    return build_snapshots(load_arrivals(spark, data_dir), with_position=True)


def load_scored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots with drift, delay and on-time flags relative to the previous snapshot."""
    return score_snapshots(load_snapshots(spark, data_dir))


def load_marked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots with their polling session and cumulative departure count."""
    return mark_departures(load_snapshots(spark, data_dir))
