"""Bus-level queries: departures, tracks, transfers, positions and speeds."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.operators import positions, tracks, transfers
from kerbclock.operators.records import typed_records
from kerbclock.plans.inputs import (
    load_arrivals,
    load_snapshots_with_positions,
    load_marked_snapshots,
)


def bus_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departures from each stop, with their time and passenger load."""
    return tracks.departures(load_marked_snapshots(spark, data_dir))


def bus_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bus from rank 3 to rank 1 and report its ETA drift."""
    sightings = tracks.sightings(load_marked_snapshots(spark, data_dir))
    return tracks.format_tracks(tracks.summarise_tracks(sightings))


def eta_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ETA error by operator and prediction horizon."""
    sightings = tracks.sightings(load_marked_snapshots(spark, data_dir))
    return tracks.accuracy_by_horizon(tracks.verified_sightings(sightings))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching frequency and the resulting wait time."""
    return tracks.headway_regularity(load_marked_snapshots(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next connection on another service for each bus about to arrive."""
    return transfers.transfer_waits(typed_records(load_arrivals(spark, data_dir)))


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported bus positions and passenger load by grid cell."""
    return positions.position_heatmap(
        typed_records(load_arrivals(spark, data_dir), with_position=True)
    )


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.measure_speeds(load_snapshots_with_positions(spark, data_dir))


def bus_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approaching bus's speed between two polls."""
    return positions.format_speeds(_speeds(spark, data_dir))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with mostly low bus speeds into congestion zones."""
    return positions.congestion_zones(_speeds(spark, data_dir))
