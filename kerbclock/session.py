"""SparkSession helpers. The library works in any session; these settings only tune performance."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One interchange can hold a third of all rows, so split skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Poll data compresses more than 10x, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The reports share most of their generated code; a larger codegen cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation gives each stream its own class loader, forcing it to recompile that code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# When initialPartitionNum is set, AQE starts from it instead of spark.sql.shuffle.partitions.
_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    app_name: str = "kerbclock",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the caller's SQL and storage config, overridden by ``settings``."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def session_with_partitions(spark: SparkSession, min_partitions: int) -> SparkSession:
    """Return ``spark`` if it has enough shuffle partitions, otherwise a new session that does."""
    counts = {key: spark.conf.get(key) or "" for key in _PARTITION_COUNT_KEYS}
    keys_below_min = [
        key
        for key, count in counts.items()
        if count.isdigit() and int(count) < min_partitions
    ]
    return (
        session_with_settings(spark, dict.fromkeys(keys_below_min, str(min_partitions)))
        if keys_below_min
        else spark
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
