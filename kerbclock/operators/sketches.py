"""Bounded-size sketches for approximate quantiles and distinct counts over the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.clock import format_date
from kerbclock.functions.exact import from_hundredths

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_PRECISION = 14


def wait_quantiles(first_buses: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 waits per service and per operator from typed rank 1 records."""
    grain = F.when(F.grouping("service_no") == 1, "operator").otherwise("service")
    quantiles = F.percentile_approx(
        "eta", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        first_buses.filter("eta IS NOT NULL")
        .groupingSets(
            [["operator", "service_no"], ["operator"]], "operator", "service_no"
        )
        .agg(
            grain.alias("grain"),
            F.count("*").alias("observations"),
            quantiles.alias("waits"),
        )
        .select(
            "grain",
            "operator",
            "service_no",
            "observations",
            *(
                from_hundredths(f"waits[{i}]").alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def sketch_polls(records: DataFrame) -> DataFrame:
    """Count records and build HyperLogLog sketches of polls and stops per operator and date."""
    poll_hash = F.xxhash64("bus_stop_code", "fetch_timestamp")
    stop_hash = F.xxhash64("bus_stop_code")
    return records.groupBy(
        "operator", format_date("fetch_timestamp").alias("date")
    ).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(poll_hash, _HLL_PRECISION).alias("polls"),
        F.hll_sketch_agg(stop_hash, _HLL_PRECISION).alias("stops"),
    )


def estimate_polls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct polls and stops per operator, by date and across all input dates."""
    grain = F.when(F.grouping("date") == 1, "all").otherwise("day")
    return (
        sketches.groupingSets([["operator", "date"], ["operator"]], "operator", "date")
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("polls")).alias("approx_polls"),
            F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("approx_stops"),
        )
        .select("grain", "operator", "date", "records", "approx_polls", "approx_stops")
    )
