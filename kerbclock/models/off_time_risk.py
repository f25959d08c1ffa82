"""Predict the probability that a service's next bus fails the on-time check at the next poll."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.functions.clock import hour_of_day
from kerbclock.functions.exact import from_hundredths
from kerbclock.models.classifier import with_probabilities
from kerbclock.operators.rollover import has_previous_within_gap, series_window
from kerbclock.schemas import SNAPSHOT_KEY
from kerbclock.sources.scratch import materialize


def _bucket_minutes(minute_hundredths: Column) -> Column:
    """Bucket a signed duration on an asinh scale: narrow near zero and wider further out."""
    return F.ceil(2 * F.asinh(from_hundredths(minute_hundredths)))


def _build_features() -> dict[str, Column]:
    """Build categorical features from a snapshot's keys and prior snapshots, avoiding leakage."""
    window = series_window()
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    rolled_over = F.col("rolled_over")
    feature_crosses = {
        "last_wait": [
            rolled_over,
            _bucket_minutes(F.col("prev_eta1")),
            F.round(F.col("elapsed") / 200),
        ],
        "expected_wait": [rolled_over, _bucket_minutes(F.col("expected1"))],
        "last_drift": [
            F.lag(rolled_over).over(window),
            _bucket_minutes(F.lag("capped1").over(window)),
        ],
        "was_frozen": [
            rolled_over,
            F.lag("due1").over(window) == F.lag("due1", 2).over(window),
        ],
        "gap_behind": [
            rolled_over,
            _bucket_minutes(F.col("prev_eta2") - F.col("prev_eta1")),
        ],
        "record_so_far": [
            F.round(10 * F.avg(F.col("on_time1").cast("int")).over(history_window))
        ],
        "hour": [hour_of_day("fetch_second")],
    }
    return {name: F.concat_ws("/", *parts) for name, parts in feature_crosses.items()}


def predict_off_time(scored: DataFrame, is_held_out: Column) -> DataFrame:
    """Fit a logistic regression on earlier dates and predict ``risk`` for each held-out snapshot.

    Only snapshots with an expected ETA from a recent poll can fail the check, so the rest are
    excluded.
    """
    features = _build_features()
    is_eligible = F.isnotnull("expected1") & has_previous_within_gap()
    examples = materialize(
        scored.withColumns(features)
        .filter(is_eligible)
        .select(
            *SNAPSHOT_KEY, (~F.col("on_time1")).cast("int").alias("off_time"), *features
        )
    )
    predictions = with_probabilities(
        examples.filter(is_held_out),
        training=examples.filter(~is_held_out),
        features=list(features),
        label="off_time",
        classes=2,
        regularisation=0.005,
    )
    return predictions.select(
        *SNAPSHOT_KEY, "off_time", F.col("probabilities")[1].alias("risk")
    )
