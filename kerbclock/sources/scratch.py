"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbclock.frames import get_scan_size_bytes
from kerbclock.session import session_settings
from kerbclock.sources.storage import Storage, join_path

MAX_LOOKUP_BYTES = 16 << 20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbclock-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    return Storage(spark).new_folder(shared_folder(spark), prefix)


def working_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary shared folder, for use in iterative computations."""
    return Storage(spark).staging_folder(shared_folder(spark))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage by writing it to Parquet.

    Unlike an RDD checkpoint, this computes the data once, supports column pruning, and gives the
    planner an accurate size for broadcast decisions. Upstream shuffle files are cleaned up as soon
    as the write completes. ``folder`` defaults to a new scratch folder.
    """
    spark = rows.sparkSession
    path = join_path(folder or create_scratch_folder(spark, "stage"), uuid.uuid4().hex)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_lookup_table(
    rows: DataFrame, max_broadcast_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Materialize a lookup table for a join whose other side is much more expensive to shuffle.

    A broadcast hint is added only if its files total at most ``max_broadcast_bytes``.
    """
    lookup = materialize(rows)
    return (
        lookup.hint("broadcast")
        if get_scan_size_bytes(lookup) <= max_broadcast_bytes
        else lookup
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the actions in a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
