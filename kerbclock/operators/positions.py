"""Bus position heatmaps, speeds and congestion zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import with_group_aggregates
from kerbclock.functions.geo import (
    CELLS_PER_DEGREE,
    great_circle_km,
    grid_cell,
    is_valid_position,
)
from kerbclock.operators.components import with_component
from kerbclock.operators.rollover import (
    has_previous_within_gap,
    match_buses,
    previous_bus_value_sql,
    with_previous,
)
from kerbclock.schemas import SNAPSHOT_KEY
from kerbclock.sources.scratch import materialize

MAX_PLAUSIBLE_KMH = 100

# Cell IDs are row-major, padded so that neighbour offsets never wrap around the end of a row.
_CELLS_PER_ROW = 400 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)


def _grid_cell_columns(latitude: str, longitude: str) -> list[Column]:
    return [grid_cell(latitude).alias("cell_y"), grid_cell(longitude).alias("cell_x")]


def position_heatmap(typed: DataFrame) -> DataFrame:
    """Count reports, heavy-load reports and services per grid cell in typed records with positions."""
    return (
        typed.filter(is_valid_position("latitude", "longitude"))
        .groupBy(*_grid_cell_columns("latitude", "longitude"))
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("load_category") == "heavy").alias("heavy_reports"),
            F.count_distinct("service_no").alias("services"),
        )
    )


def measure_speeds(snapshots: DataFrame) -> DataFrame:
    """Compute the first bus's speed since the previous poll, from snapshots with positions."""
    prev_coords = ("origin.latitude", "origin.longitude")
    current_coords = ("position1.latitude", "position1.longitude")
    distance = great_circle_km(
        *(f"try_cast({column} AS double)" for column in (*prev_coords, *current_coords))
    )
    elapsed_hours = F.expr("(fetch_second - prev_fetch_second) / 3600")
    return (
        match_buses(with_previous(snapshots, "position1", "position2"))
        .withColumn("origin", F.expr(previous_bus_value_sql("position", 1)))
        .filter(has_previous_within_gap() & (F.col("elapsed") > 0))
        .filter(is_valid_position(*prev_coords) & is_valid_position(*current_coords))
        .withColumn("distance_km", distance)
        .withColumn("speed_kmh", F.try_divide("distance_km", elapsed_hours))
        .withColumn("plausible", F.col("speed_kmh") <= MAX_PLAUSIBLE_KMH)
    )


def format_speeds(speeds: DataFrame) -> DataFrame:
    """Format speed readings for output, casting the bus's current coordinates to doubles."""
    return speeds.selectExpr(
        *SNAPSHOT_KEY,
        "try_cast(position1.latitude AS double) AS latitude",
        "try_cast(position1.longitude AS double) AS longitude",
        "distance_km",
        "speed_kmh",
        "plausible",
    )


def congestion_zones(
    speeds: DataFrame,
    slow_kmh: float = 10,
    min_readings: int = 3,
    min_slow_share: float = 0.5,
) -> DataFrame:
    """Find cells with a high share of slow readings and group them into connected zones.

    Adjacency is symmetric, so each cell only looks up four of its eight neighbours by ID.
    """
    readings, cell = F.col("readings"), F.col("cell")
    slow_cells = materialize(
        speeds.filter("plausible")
        .groupBy(*_grid_cell_columns("position1.latitude", "position1.longitude"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("speed_kmh") < slow_kmh).alias("slow_readings"),
        )
        .filter(
            (readings >= min_readings)
            & (F.col("slow_readings") / readings >= min_slow_share)
        )
        .withColumn("cell", F.expr(f"bigint(cell_y) * {_CELLS_PER_ROW} + cell_x"))
    )
    neighbours = F.explode(
        F.array(*(cell + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges = slow_cells.select(cell.alias("origin"), neighbours.alias("cell"))
    zoned_cells = with_group_aggregates(
        with_component(
            slow_cells, "cell", candidate_edges.join(slow_cells, "cell", "left_semi")
        ),
        "component",
        F.min_by("cell_y", "cell").alias("zone_y"),
        F.min_by("cell_x", "cell").alias("zone_x"),
        F.count("*").alias("zone_cells"),
    )
    return zoned_cells.drop("cell", "component")
