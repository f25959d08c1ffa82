"""Readers for the recorded input tables, each a Parquet file or folder in one data directory."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from kerbclock.frames import empty_dataframe, limit_rows_per_task, get_scan_size_bytes
from kerbclock.schemas import ARRIVALS, INPUT_TABLES
from kerbclock.session import session_with_settings, session_with_partitions
from kerbclock.sources.storage import join_path

# Bus records expand to 30x their on-disk size in the task that reads and sorts them.
MAX_SPLIT_BYTES = 16 << 20
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES)}

# This many records use about 300 MB in a scan task. It is also Arrow's default row group size.
RECORDS_PER_SCAN_TASK = 1 << 20

# The polls built from this many records use about 150 MB in the post-shuffle sort task.
RECORDS_PER_PARTITION = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bus records so that task count, rather than task size, scales with the table.

    This also applies after a shuffle. An aggregation with a map-side combine takes its partition
    count only from the session config. If the caller's session has too few shuffle partitions, the
    result and any DataFrames derived from it are bound to a copy of the session that has enough.
    """
    scan = read_table(spark, data_dir, "arrivals")
    size_bytes = get_scan_size_bytes(scan)
    if size_bytes <= MAX_SPLIT_BYTES:
        return scan
    if size_bytes > MAX_SPLIT_BYTES * scan.rdd.getNumPartitions():
        scan = read_table(
            session_with_settings(spark, SMALL_SPLIT_SETTINGS), data_dir, "arrivals"
        )
    execution_session = session_with_partitions(
        spark, ceil(scan.count() / RECORDS_PER_PARTITION)
    )
    records = limit_rows_per_task(scan, target_rows=RECORDS_PER_SCAN_TASK)
    # A scan keeps the split settings of the session that created it, whichever session runs it.
    # The union binds it to the execution session without affecting that session's other scans.
    return empty_dataframe(execution_session, ARRIVALS).unionByName(records)
