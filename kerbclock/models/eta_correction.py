"""Correct the feed's ETAs using the historical error of similar estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import limit_rows_per_task
from kerbclock.functions.clock import day_type, hour_of_day, format_timestamp
from kerbclock.functions.exact import from_hundredths
from kerbclock.models.shrinkage import ShrinkageModel
from kerbclock.schemas import RECORD_KEY
from kerbclock.sources.scratch import materialize

_GROUPING_LEVELS = (
    ("bus_rank", "horizon"),
    ("bus_rank", "horizon", "operator", "is_weekday", "hour"),
    ("bus_rank", "horizon", "operator", "service_no"),
)
_SHRINKAGE_STRENGTH = 60
_MEDIAN_ACCURACY = 500


def correct_estimates(verified: DataFrame, is_held_out: Column) -> DataFrame:
    """Fit the feed's error on verified observations and predict wait times for the held-out rows.

    The correction is the median error, which minimises absolute error and is robust to outliers.
    It uses only features available at observation time.
    """
    feed_wait = F.col("feed_minutes")
    actual_wait = F.col("actual_minutes")
    examples = materialize(
        verified.select(
            "bus_stop_code",
            "date",
            "service_no",
            "operator",
            "bus_rank",
            "fetch_second",
            from_hundredths("eta").alias("feed_minutes"),
            ((F.col("arrival_second") - F.col("fetch_second")) / 60).alias(
                "actual_minutes"
            ),
        )
    ).withColumns(
        {
            # Error grows with the horizon, so the buckets widen too: 0, 1, 4, 9, ... minutes.
            "horizon": F.least(F.floor(F.sqrt(feed_wait)), F.lit(12)),
            "is_weekday": day_type("date") == "WD",
            "hour": hour_of_day("fetch_second"),
        }
    )
    median_error = {
        "correction": F.percentile_approx(
            actual_wait - feed_wait, 0.5, _MEDIAN_ACCURACY
        )
    }
    training = limit_rows_per_task(
        examples.filter(~is_held_out), fan_out=len(_GROUPING_LEVELS)
    )
    model = ShrinkageModel.fit(
        training, _GROUPING_LEVELS, median_error, _SHRINKAGE_STRENGTH
    )
    predicted_wait = F.greatest(feed_wait + F.col("correction"), F.lit(0.0))
    return (
        model.estimate(examples.filter(is_held_out), {"correction": 0.0})
        .withColumn("fetch_timestamp", format_timestamp("fetch_second"))
        .select(
            *RECORD_KEY,
            feed_wait,
            actual_wait,
            predicted_wait.alias("predicted_minutes")
        )
    )
