"""SCD Type 2 history of route list entries, with a validity period for each version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import cumulative_window
from kerbclock.schemas import PULL_KEY, TIMETABLE_COLUMNS

ENTRY_KEY = ("district", "service_no", "operator", "direction", "stop_sequence")
_TRACKED_COLUMNS = ("bus_stop_code", "distance_km", *TIMETABLE_COLUMNS)


def get_high_water_marks(history: DataFrame) -> DataFrame:
    """Return the time of the latest pull merged into the history for each district."""
    high_water_mark = F.max(F.greatest("confirmed_at", "valid_to"))
    return history.groupBy("district").agg(high_water_mark.alias("merged_through"))


def extend_history(
    history: DataFrame, pulls: DataFrame, routes: DataFrame
) -> DataFrame:
    """Merge any number of newer complete ``pulls``, whose rows are ``routes``, into the history.

    An open version is treated as an extra observation at the pull that last confirmed it.
    Identical observations in consecutive pulls are then collapsed into versions, in a single pass.
    Each window partition holds one row per pull, for one district or one entry.
    """
    district_window = Window.partitionBy("district").orderBy("pulled_at")
    next_pulls = (
        pulls.select(*PULL_KEY)
        .union(get_high_water_marks(history))
        .withColumn("next_pull", F.lead("pulled_at").over(district_window))
    )

    incoming_entries = (
        routes.filter(F.isnotnull("list_position"))
        .groupBy(*ENTRY_KEY, "pulled_at")
        .agg(F.min_by(F.struct(*_TRACKED_COLUMNS), "list_position").alias("values"))
        .withColumn("valid_from", F.col("pulled_at"))
    )
    open_versions = history.filter(F.isnull("valid_to")).select(
        *ENTRY_KEY,
        F.col("confirmed_at").alias("pulled_at"),
        F.struct(*_TRACKED_COLUMNS).alias("values"),
        "valid_from",
    )

    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("pulled_at")
    in_previous_pull = (
        F.lag("next_pull").over(entry_window).eqNullSafe(F.col("pulled_at"))
    )
    is_unchanged = F.lag("values").over(entry_window).eqNullSafe(F.col("values"))
    version_start = F.max(F.when(~F.col("continues"), F.col("valid_from"))).over(
        cumulative_window(entry_window)
    )
    versions = (
        incoming_entries.unionByName(open_versions)
        .join(next_pulls, list(PULL_KEY))
        .withColumn("continues", in_previous_pull & is_unchanged)
        .withColumns(
            {
                "valid_from": version_start,
                "goes_on": F.lead("continues", 1, False).over(entry_window),
            }
        )
        .filter(~F.col("goes_on"))
        .select(
            *ENTRY_KEY,
            "valid_from",
            F.col("next_pull").alias("valid_to"),
            "values.*",
            F.col("pulled_at").alias("confirmed_at"),
        )
    )
    return versions.unionByName(
        history.filter(F.isnotnull("valid_to")).select(*versions.columns)
    )
