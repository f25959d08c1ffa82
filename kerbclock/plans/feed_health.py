"""Data quality and monitoring queries for the feed and its collectors."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.jobs import monitoring
from kerbclock.operators import quality
from kerbclock.operators.records import typed_records
from kerbclock.plans.inputs import load_arrivals
from kerbclock.sources.scratch import create_scratch_folder


def arrival_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks, store the failing records, and report per date and check."""
    return monitoring.check_quality(
        load_arrivals(spark, data_dir), create_scratch_folder(spark, "quality")
    )


def arrival_parse_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ETA parse failures between the legacy fixed-format and timezone-aware parsers."""
    return quality.compare_parse_modes(typed_records(load_arrivals(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates dropped by deduplication and whether their values conflict."""
    return quality.duplicate_conflicts(load_arrivals(spark, data_dir))


def frozen_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the feed kept returning the same stale estimate."""
    return quality.frozen_estimates(load_arrivals(spark, data_dir))


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of poll files and how many land after their poll date."""
    return quality.landing_lags(load_arrivals(spark, data_dir))


def approx_distinct_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, and estimate each operator's distinct polls and stops from them."""
    return monitoring.summarise_polls(
        load_arrivals(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
