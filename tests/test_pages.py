"""Test parsing of the email platform's JSON responses. The malformed bodies are synthetic test data."""

from __future__ import annotations

import json

import pytest

from rosterflow.definitions import LIBRARY_DIR, SqlDefinitions
from rosterflow.operators.documents import with_flat_object, with_nested_object
from rosterflow.plans.email import loading
from rosterflow.plans.email.events import resolve_metrics, with_tags
from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.tables import read_table
from tests.building import (
    at,
    make_campaign,
    error_page,
    make_member,
    make_metric,
    page,
    make_pulled_event,
)
from tests.comparing import (
    connect_duckdb,
    data_folder,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)

INVALID_JSON_OBJECTS = [
    *(
        '{"a": "x"',
        '{"a": "x", "b": "y',
        '{"a": "x"} z',
        '{"a": "x"}}',
        '{"a": "x"}]',
        '{"a": "x"}, {}',
    ),
    *(
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '{"a": "x", "b": [1 2]}',
        '[{"a": "x"}]',
        "null",
        "1",
        "<html>",
        "",
        None,
    ),
    *('{"a": "x"},null] junk', '{"a": "x"},{}]', '{"a": 1, "a": 01}', '"{}"'),
]


@pytest.mark.parametrize("parse", [with_flat_object, with_nested_object])
def test_only_well_formed_json_objects_are_parsed(spark, parse):
    valid_cases = {
        ' {"a": "x"}\n': "x",
        '{"a": 7}': "7",
        '{"A": 1, "b": {"a": 1}}': None,
        '{"a": 1, "a": 2}': "2",
    }
    expected_structs = {text: (value,) for text, value in valid_cases.items()}
    json_df = spark.createDataFrame(
        [(text,) for text in [*expected_structs, *INVALID_JSON_OBJECTS]], "text string"
    )
    assert dict(
        parse(json_df, "text", "struct<a:string>", "parsed").collect()
    ) == expected_structs | dict.fromkeys(INVALID_JSON_OBJECTS)


def test_filtering_on_tags_parses_json_once(spark, messy_source):
    tagged_df = with_tags(
        read_table(spark, messy_source, "email_events"), "message_id", "url"
    )
    assert (
        get_physical_plan(
            tagged_df.filter("message_id IS NOT NULL AND url IS NOT NULL")
        ).count("from_json")
        == 1
    )


def read_quarantined_rows(spark, output, *columns):
    return collect_sorted(
        StoredTable(spark, loading.quarantine_path(output)).read(), *columns
    )


def test_invalid_pages_are_quarantined_with_response_bodies(spark, source, output):
    pages = [
        page("list", "A", [make_member("p", "e")]),
        ("list", "A", 1, 200, "<html>"),
        ("list", "A", 2, 500, "busy"),
    ]
    source_dir = source(feed_pages=[*pages, pages[1], error_page("segment", "A", 404)])

    loading.validate_pages(spark, source_dir, output)
    assert read_quarantined_rows(spark, output, "verdict", "body") == [
        ("http_error", "busy"),
        ("unreadable", "<html>"),
    ]

    assert collect_sorted(loading.read_audience_members(spark, source_dir, output)) == [
        ("A", "list", 0, "p", "e")
    ]
    assert read_quarantined_rows(spark, output, "page_no", "verdict") == [
        (1, "unreadable"),
        (2, "http_error"),
    ]


def test_keeps_first_valid_entry_per_event_and_quarantines_invalid_entries(
    spark, source, output
):
    invalid_entries = [
        make_pulled_event("E", "yesterday", "p0"),
        make_pulled_event(None, "2025-01-01T00:00:00Z"),
        None,
    ]
    valid_entries = [
        make_pulled_event("E", "2025-01-01T00:30:00+01:00", "p1", {"a": None}),
        make_pulled_event("E", "2025-01-02T00:00:00Z"),
    ]
    pages = [
        page("events", "mo", valid_entries, 10),
        page("events", "mo", invalid_entries, 2),
        ("events", "mo", 3, 200, None),
    ]

    events_df = loading.read_event_pages(spark, source(feed_pages=pages), output)

    assert collect_sorted(events_df) == [
        ("E", "mo", "p1", at("2024-12-31 23:30"), '{"a":null}', 1)
    ]
    assert read_quarantined_rows(spark, output, "page_no", "position", "reason") == [
        (2, 0, "bad_time"),
        (2, 1, "missing_id"),
        (2, 2, "missing_id"),
        (3, None, "unreadable"),
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_pulled_events_match_sql_definition_ignoring_json_formatting(
    spark, messy_source, tables
):
    def normalize_rows(rows):
        return [
            (*row[:4], row[4] and json.loads(row[4]), row[5]) for row in sort_rows(rows)
        ]

    source_dir = messy_source if tables == "messy" else data_folder("sf0.01")
    expected = (
        connect_duckdb(source_dir)
        .execute(SqlDefinitions(LIBRARY_DIR).sql("pulled_events"))
        .fetchall()
    )
    assert normalize_rows(
        loading.read_event_pages(spark, source_dir).collect()
    ) == normalize_rows(expected)


def with_duplicate_json_key(page_row):
    """Return the page with a duplicate JSON key outside `data`, plus a later page with trailing garbage."""
    *request, page_no, status, body = page_row
    duplicate_key_body = '{"links": {"n": 1, "n": 2}, ' + body[1:]
    return [
        (*request, page_no, status, duplicate_key_body),
        (*request, 9, status, f"{body},null] junk"),
    ]


def test_duplicate_keys_and_non_object_entries_do_not_drop_valid_records(spark, source):
    def with_non_object_entries(first, last):
        return [first, 7, json.dumps(last), [last], last]

    time = "2025-01-01T00:00:00Z"
    messages = {
        "campaign-messages": {"data": with_non_object_entries({"id": "M"}, {"id": 1.5})}
    }
    source_dir = source(
        catalog_pages=[
            *with_duplicate_json_key(
                page(
                    "campaigns",
                    "email",
                    with_non_object_entries(
                        *(make_campaign(c, 'é:"', None) for c in "AB")
                    ),
                )
            ),
            *with_duplicate_json_key(
                page("campaign", "A", {"attributes": 7, "relationships": messages})
            ),
            *with_duplicate_json_key(
                page("metrics", "all", with_non_object_entries(OPENED, CLICKED))
            ),
        ],
        feed_pages=[
            *with_duplicate_json_key(
                page(
                    "list",
                    "L",
                    with_non_object_entries(
                        make_member("p", ":a:"), make_member("q", "")
                    ),
                )
            ),
            *with_duplicate_json_key(
                page(
                    "events",
                    "o",
                    with_non_object_entries(
                        make_pulled_event("E", time), make_pulled_event("F", time)
                    ),
                )
            ),
        ],
    )
    validation_results = collect_sorted(
        loading.validate_pages(spark, source_dir), "verdict", "entries"
    )
    assert validation_results == [
        ("ok", 1),
        *[("ok", 5)] * 4,
        *[("unreadable", None)] * 5,
    ]
    assert collect_sorted(loading.read_campaigns(spark, source_dir), "seq", "name") == [
        (0, 'é:"'),
        (4, 'é:"'),
    ]
    assert collect_sorted(loading.read_campaign_details(spark, source_dir)) == [
        ("A", None, [], ["M", "1.5"])
    ]
    assert collect_sorted(resolve_metrics(spark, source_dir)) == [
        ("clicked", "c"),
        ("opened", "o"),
    ]
    members = collect_sorted(
        loading.read_audience_members(spark, source_dir), "seq", "profile_id", "email"
    )
    assert members == [
        (0, "p", ":a:"),
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, "q", ""),
    ]
    assert collect_sorted(loading.read_event_pages(spark, source_dir), "event_id") == [
        ("E",),
        ("F",),
    ]


def test_event_properties_are_preserved_verbatim(spark, source):
    key_counts = {
        '{"k":1,"k":2}': 1,
        f'{{"n":{"1234567" * 6},"x":[1e400,-0.1000000000000000000001,true]}}': 2,
        "{}": 0,
    }
    key_counts[r'{"":":","1:":"2:","q\"":"\\","j":"{\"a\":1}"}'] = 4
    body = json.dumps(
        {"data": [make_pulled_event("ID", "2025-01-01T00:00:00Z", None, "PROPS")]}
    )
    payloads = [*key_counts, '"{}"', "[]", "1"]
    pages = [
        ("events", "o", n, 200, body.replace("ID", str(n)).replace('"PROPS"', payload))
        for n, payload in enumerate(payloads)
    ]
    events = collect_sorted(loading.read_event_pages(spark, source(feed_pages=pages)))
    assert [event[4:] for event in events] == [*key_counts.items(), *[(None, 0)] * 3]


OPENED = make_metric("o", "Opened Email")
CLICKED = make_metric("c", "Clicked Email")


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (
            [[OPENED], [CLICKED, make_metric("o2", "Opened Email")], [OPENED]],
            [("clicked", "c"), ("opened", "o2")],
        ),
        (
            [
                [OPENED],
                [make_metric("o2", "Opened Email"), make_metric("c", "clicked email")],
            ],
            [("opened", "o2")],
        ),
        ([[OPENED, CLICKED], 500], [("clicked", "c"), ("opened", "o")]),
        ([[OPENED], 404, [CLICKED]], []),
        ([[OPENED], 500], []),
    ],
)
def test_metric_pagination_stops_once_both_metrics_are_found(
    spark, source, pages, expected
):
    rows = [
        (error_page if isinstance(data, int) else page)("metrics", "all", data, n)
        for n, data in enumerate(pages)
    ]
    assert (
        collect_sorted(resolve_metrics(spark, source(catalog_pages=rows))) == expected
    )
