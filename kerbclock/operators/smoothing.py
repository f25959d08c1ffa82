"""Exponentially weighted moving average (EWMA) of delay, with time-based decay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import cumulative_window
from kerbclock.functions.exact import from_hundredths, threshold_to_hundredths
from kerbclock.operators.rollover import DRIFT_CAP, series_window
from kerbclock.schemas import SNAPSHOT_KEY

# Weights double every half-life. This minimum keeps a day's weights under 2**900, so they don't
# overflow a double.
MIN_HALF_LIFE_MINUTES = 2.0


def smooth_delay(scored: DataFrame, half_life_minutes: float = 10.0) -> DataFrame:
    """Exponentially smooth the first bus's delay over unevenly spaced polls.

    The recurrence ``ewma = w * previous + (1 - w) * delay`` unrolls into a running sum: with
    ``g = 2 ** (minutes into the series / half-life)``, the EWMA is the cumulative sum of
    ``(1 - w) * delay * g`` divided by the current ``g``. All terms are non-negative, so no
    precision is lost to cancellation. No series has to be collected or passed to a Python UDF.
    """
    if half_life_minutes < MIN_HALF_LIFE_MINUTES:
        raise ValueError(
            f"The half-life must be at least {MIN_HALF_LIFE_MINUTES} minutes"
        )
    half_life = threshold_to_hundredths(half_life_minutes)
    running_window = cumulative_window(series_window())
    total_elapsed = F.coalesce(F.sum("elapsed").over(running_window), F.lit(0))
    decay = F.coalesce(F.pow(0.5, F.col("elapsed") / half_life), F.lit(0.0))
    growth = F.col("growth")
    ewma = F.sum((1 - decay) * F.col("delay1") * growth).over(running_window) / growth
    return scored.withColumn("growth", F.pow(2.0, total_elapsed / half_life)).select(
        *SNAPSHOT_KEY,
        from_hundredths("delay1").alias("bus1_delay_minutes"),
        from_hundredths(F.least(ewma, F.lit(DRIFT_CAP))).alias("smoothed_delay"),
    )
