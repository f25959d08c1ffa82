"""Forecast the load category of a service's next bus, days in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.clock import day_type, second_of_day
from kerbclock.functions.loads import KNOWN_LOADS
from kerbclock.models.classifier import with_probabilities
from kerbclock.schemas import POLL_KEY


def forecast_crowding(
    first_buses: DataFrame, is_held_out: Column, hashed_features: int = 2**15
) -> DataFrame:
    """Predict load category probabilities for the held-out subset of typed rank 1 records.

    Time of day, service and stop are additive effects learned from the earlier dates, so the model
    generalises to hours in which a service has never been polled. Keep ``hashed_features`` well
    above the number of stops and services to limit hash collisions.
    """
    is_weekday = day_type("date") == "WD"
    second = second_of_day("fetch_second")
    time_features = {
        "hour": F.concat_ws("/", is_weekday, F.floor(second / 3600)),
        "half_hour": F.concat_ws("/", is_weekday, F.floor(second / 1800)),
    }
    label = F.array_position(F.lit(list(KNOWN_LOADS)), F.col("load_category")) - 1
    examples = first_buses.withColumns({**time_features, "label": label}).filter(
        F.col("label") >= 0
    )
    forecast = with_probabilities(
        examples.filter(is_held_out),
        training=examples.filter(~is_held_out),
        features=[*time_features, "service_no", "bus_stop_code"],
        label="label",
        classes=len(KNOWN_LOADS),
        regularisation=0.01,
        hashed_features=hashed_features,
    )
    load_probs = [
        F.col("probabilities")[k].alias(f"p_{load}")
        for k, load in enumerate(KNOWN_LOADS)
    ]
    return forecast.select(*POLL_KEY, "load_category", *load_probs)
