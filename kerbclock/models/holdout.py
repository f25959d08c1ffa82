"""Date-based train/test split, so models are evaluated on unseen days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.operators.records import distinct_polls, filter_by_rank

HELD_OUT_DAYS = 3


def on_latest_dates(records: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Return a predicate on ``date`` that matches the latest ``days`` dates with usable records."""
    dates = distinct_polls(filter_by_rank(records), keys=()).select("date").distinct()
    return F.col("date").isin(
        [row.date for row in dates.orderBy(F.desc("date")).take(days)]
    )
