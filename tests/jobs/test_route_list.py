"""Test loading the paginated route list and maintaining its history."""

from kerbclock.jobs.route_list import load_route_list, merge_route_history
from kerbclock.operators.route_pulls import audit_pulls
from kerbclock.schemas import ROUTE_PAGES
from kerbclock.sources.warehouse import Warehouse
from tests.support.builders import (
    parse_time,
    make_df,
    make_route_page_row,
    make_route_objects,
)
from tests.support.comparison import collect_sorted_rows


def test_pull_is_complete_when_contiguous_pages_end_in_partial_page(spark):
    full_page = make_route_objects(500)
    partial_page = make_route_objects(2)
    pulls = {
        "cut off": [(0, full_page), (500, '{"value": [{')],
        "ends early": [(0, partial_page), (2, full_page)],
        "lacks its start": [(500, partial_page)],
        "overlaps": [(0, full_page), (250, partial_page), (500, "{}")],
        "oversized": [
            (0, make_route_objects(501)),
            (500, full_page),
            (501, partial_page),
        ],
        "sent again": [(0, full_page), (0, partial_page), (0, "<html>")],
    }
    pages = [
        make_route_page_row(page_id, "04:00", *response, district=name)
        for name, pull in pulls.items()
        for page_id, response in enumerate(pull)
    ]
    audited = audit_pulls(make_df(spark, pages, ROUTE_PAGES))
    assert collect_sorted_rows(
        audited, "district", "route_rows", "first_lacking_offset"
    ) == [
        ("cut off", None, 500),
        ("ends early", 2, None),
        ("lacks its start", None, 0),
        ("overlaps", 500, None),
        ("oversized", 503, None),
        ("sent again", 2, None),
    ]


def test_only_newer_complete_pull_replaces_district(spark, output):
    districts = ("emptied", "older", "shrunk", "unfinished")
    first_batch = [
        make_route_page_row(1, "04:00", 0, make_route_objects(3), name)
        for name in districts
    ]
    load_route_list(make_df(spark, first_batch, ROUTE_PAGES), output)
    second_batch = [
        make_route_page_row(2, "05:00", 0, [], "emptied"),
        make_route_page_row(3, "03:00", 0, make_route_objects(1), "older"),
        make_route_page_row(4, "05:00", 0, make_route_objects(1), "shrunk"),
        make_route_page_row(5, "05:00", 0, make_route_objects(500), "unfinished"),
    ]
    routes = load_route_list(make_df(spark, second_batch, ROUTE_PAGES), output)

    row_counts = dict(collect_sorted_rows(routes.groupBy("district").count()))
    assert row_counts == {"older": 3, "shrunk": 1, "unfinished": 3}
    incomplete = Warehouse(spark, output).route_pulls.read().filter("NOT is_complete")
    assert collect_sorted_rows(incomplete, "district", "first_lacking_offset") == [
        ("unfinished", 500)
    ]


def test_history_closes_changed_and_removed_entries_and_ignores_replayed_pulls(
    spark, output
):
    route_a, route_b = make_route_objects(2)
    updated_a = {**route_a, "WD_FirstBus": "0550"}
    snapshots = [
        [route_a, route_b],
        [route_a],
        [updated_a, route_b],
        [updated_a, route_b],
    ]
    pages = [
        make_route_page_row(hour, f"0{hour}:00", 0, routes)
        for hour, routes in enumerate(snapshots, start=1)
    ]
    for batch in (pages[:2], pages, pages):
        history = merge_route_history(make_df(spark, batch, ROUTE_PAGES), output)
    assert collect_sorted_rows(
        history, "stop_sequence", "valid_from", "valid_to", "wd_first_bus"
    ) == [
        (1, parse_time("01:00"), parse_time("03:00"), "0600"),
        (1, parse_time("03:00"), None, "0550"),
        (2, parse_time("01:00"), parse_time("02:00"), "0600"),
        (2, parse_time("03:00"), None, "0600"),
    ]
