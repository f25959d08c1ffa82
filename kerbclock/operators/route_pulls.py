"""Build the route list from the paginated responses of repeated pulls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import evaluate_once
from kerbclock.functions import strict_json
from kerbclock.schemas import BUS_ROUTES, PULL_KEY, ROUTE_PAGE_SIZE, column_names

# Maps each route list column to its JSON key in the feed.
_FEED_KEYS = {
    "bus_stop_code": "BusStopCode",
    "service_no": "ServiceNo",
    "operator": "Operator",
    "direction": "Direction",
    "stop_sequence": "StopSequence",
    "distance_km": "Distance",
    "wd_first_bus": "WD_FirstBus",
    "wd_last_bus": "WD_LastBus",
    "sat_first_bus": "SAT_FirstBus",
    "sat_last_bus": "SAT_LastBus",
    "sun_first_bus": "SUN_FirstBus",
    "sun_last_bus": "SUN_LastBus",
}
_INTEGER_COLUMNS = ("direction", "stop_sequence")
_NUMERIC_COLUMNS = (*_INTEGER_COLUMNS, "distance_km")


def _page_sizes(pages: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``size`` of the latest valid page per pull and offset.

    Both are null if the offset has no valid page.
    """
    parsed_body = strict_json.parse_wrapped_json("body", "value array<struct<>>")
    routes = F.coalesce(strict_json.unwrap_json("parsed")["value"], F.array())
    is_valid = strict_json.fits("parsed") & F.forall(routes, F.isnotnull)
    return (
        pages.withColumn("parsed", evaluate_once(parsed_body))
        .withColumns(
            {"page_id": F.when(is_valid, F.col("page_id")), "size": F.size(routes)}
        )
        .groupBy(*PULL_KEY, "skip_rows")
        .agg(
            F.max("page_id").alias("page_id"), F.max_by("size", "page_id").alias("size")
        )
    )


def _advance_page_chain(walk: Column, page: Column) -> Column:
    """Merge a page into the accumulator ``walk``, accepting it only at the next expected offset.

    Pages must be processed in offset order.
    """
    accepted_state = F.struct(
        (walk["needed"] + page["size"]).alias("needed"),
        (page["size"] < ROUTE_PAGE_SIZE).alias("ended"),
        page["skip_rows"].alias("last_taken"),
        walk["overlaps"].alias("overlaps"),
    )
    overlap_state = walk.withField(
        "overlaps", F.array_append(walk["overlaps"], page["page_id"])
    )
    return (
        F.when(walk["ended"] | (page["skip_rows"] > walk["needed"]), walk)
        .when(page["skip_rows"] < walk["needed"], overlap_state)
        .otherwise(accepted_state)
    )


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Return one row per pull with its completeness status and accepted page IDs.

    A pull is complete if its pages are contiguous from offset 0 to a final page. The check collects
    only three numbers per offset, never the page body. Offsets are 32-bit, which limits a pull to
    about four million full pages.
    """
    page_metadata = F.expr("nvl2(page_id, struct(skip_rows, size, page_id), NULL)")
    initial_state = F.expr(
        "struct(0L needed, false ended, -1 last_taken, cast(array() AS array<long>) overlaps)"
    )
    visited_ids_sql = "filter(pages, page -> page.skip_rows <= walk.last_taken).page_id"
    return (
        _page_sizes(pages)
        .groupBy(*PULL_KEY)
        .agg(F.sort_array(F.collect_list(page_metadata)).alias("pages"))
        .withColumn(
            "walk",
            evaluate_once(F.aggregate("pages", initial_state, _advance_page_chain)),
        )
        .selectExpr(
            *PULL_KEY,
            "walk.ended AS is_complete",
            "if(walk.ended, walk.needed, NULL) AS route_rows",
            "if(walk.ended, NULL, walk.needed) AS first_lacking_offset",
            f"array_except({visited_ids_sql}, walk.overlaps) AS page_ids",
        )
    )


def latest_complete_pulls(pulls: DataFrame) -> DataFrame:
    """Filter audited pulls to the latest complete pull per district."""
    recency_window = Window.partitionBy("district").orderBy(F.desc("pulled_at"))
    ranked = pulls.filter("is_complete").withColumn(
        "recency", F.row_number().over(recency_window)
    )
    return ranked.filter("recency = 1").drop("recency")


def _route_column_sql(column: str) -> str:
    """Build the SQL that extracts a route list column from the parsed ``route`` struct."""
    value = f"route.{_FEED_KEYS[column]}"
    if column not in _NUMERIC_COLUMNS:
        return strict_json.restore_raw_json_sql(value)
    # Strings keep their quotes when serialised to JSON, so only JSON numbers pass the cast.
    number = (
        f"try_cast({strict_json.restore_raw_json_sql(f'to_json({value})')} AS double)"
    )
    if column not in _INTEGER_COLUMNS:
        return f"if(abs({number}) < double('inf'), {number}, NULL)"
    return f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS int) END"


def parse_pull_routes(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Parse only the accepted pages of audited pulls into route rows with a ``list_position``.

    A page without routes yields one row with a null position, so an empty pull is not lost.
    """
    text_keys = [
        key for column, key in _FEED_KEYS.items() if column not in _NUMERIC_COLUMNS
    ]
    fields = [
        f"{key} {'string' if key in text_keys else 'variant'}"
        for key in _FEED_KEYS.values()
    ]
    quoted_body = strict_json.quote_numbers("body")
    parsed = strict_json.parse_wrapped_json(
        quoted_body, f"value array<struct<{', '.join(fields)}>>"
    )
    exploded = F.posexplode_outer(strict_json.unwrap_json(parsed)["value"]).alias(
        "place", "route"
    )
    page_keys = pulls.selectExpr(*PULL_KEY, "explode(page_ids) AS page_id")
    return (
        pages.join(page_keys, page_keys.columns, "left_semi")
        .select(*PULL_KEY, "skip_rows", exploded)
        .selectExpr(
            *PULL_KEY,
            "bigint(skip_rows) + place AS list_position",
            *(
                f"{_route_column_sql(column)} AS {column}"
                for column in column_names(BUS_ROUTES)
            ),
        )
    )
