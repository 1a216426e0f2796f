"""Test the engagement report on a hand-written catalog where each event exercises one attribution rule."""

from __future__ import annotations

import json

import pytest

from rosterflow.errors import InputError
from rosterflow.operators import joins, partitioning
from rosterflow.plans.email.attribution import Attribution, read_catalog_and_events
from rosterflow.plans.email.campaigns import latest_sent_campaigns
from rosterflow.plans.email.engagement import campaign_engagement, engagement_horizons
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    error_page,
    read_export_text,
    make_member,
    make_metric,
    page,
)
from tests.comparing import get_physical_plan, collect_sorted

OPTIONS = {"search": "News", "as_of": at("2024-03-15")}
ANN = "ann@example.com"
BOB = "bob@example.com"
DEE = "dee@example.com"

CAMPAIGNS = [
    make_campaign("C1", "News 1", "2024-01-10T09:00:00-05:00"),
    make_campaign("C2", "News 10", "2024-01-17T09:00:00Z"),
    make_campaign("C3", "News 11", None, "Draft", "2024-02-01T00:00:00Z"),
    make_campaign("C5", "Promo", "2024-02-03T00:00:00Z"),
    make_campaign("C6", "News 0", None, created_at="2023-12-01T00:00:00Z"),
]
CATALOG = [
    page("campaigns", "email", CAMPAIGNS),
    page("campaigns", "sms", [make_campaign("C4", "News 12", "2024-02-02T00:00:00Z")]),
    METRICS_PAGE,
    page("metrics", "all", [make_metric("mx", "Opened Email")], 1),
    make_detail_page("C1", "2024-01-10T09:00:00-05:00", ["A", "B"], ["M1"]),
    make_detail_page("C2", "2024-01-17T09:00:00Z", ["A"], []),
    make_detail_page("C6", None, ["E", "B"], ["M6"]),
]
FEEDS = [
    page(
        "segment",
        "A",
        [
            make_member("u1", "Ann@Example.com"),
            make_member("u2", BOB),
            make_member("u6", None),
        ],
    ),
    error_page("segment", "B", 404),
    page(
        "list",
        "B",
        [
            make_member("u1", "Ann@Example.com"),
            make_member("u3", ANN),
            make_member("u4", DEE),
        ],
    ),
    page("segment", "E", []),
    page("list", "E", [make_member("u5", "eve@example.com")]),
]
EVENTS = {
    "window start is inclusive": ("mo", "u1", "2024-01-09 09:00", {"$message": "M1"}),
    "just before the window": ("mo", "u1", "2024-01-09 08:59:59", {"$message": "M1"}),
    "empty ID is skipped": (
        "mo",
        "u3",
        "2024-01-11",
        {"$message": "", "Message ID": "M1"},
    ),
    "one name fits two campaigns": (
        "mo",
        "u2",
        "2024-01-18",
        {"Campaign Name ": "News 10"},
    ),
    "wrong first ID hides the right one": (
        "mo",
        "u2",
        "2024-01-12",
        {"$message": "ZZ", "message_id": "M1"},
    ),
    "window end is exclusive": ("mo", "u4", "2024-03-10 09:00", {"$message": "M1"}),
    "anonymous match blocks the fallback": (
        "mc",
        None,
        "2024-01-18",
        {"$message": "C2"},
    ),
    "counted by the fallback": ("mc", "u2", "2024-01-19", {}),
    "not a recipient": ("mo", "u9", "2024-01-11", {"$message": "M1"}),
    "metric from a later page": ("mx", "u4", "2024-01-11", {"$message": "M1"}),
}


@pytest.fixture
def site(source):
    events = [(name, *row, json.dumps(props)) for name, (*row, props) in EVENTS.items()]
    return lambda catalog=CATALOG, feeds=FEEDS: source(
        catalog_pages=catalog * 2, feed_pages=feeds * 2, email_events=events * 2
    )


def test_report_counts_engagement_and_logs_fallback_warning(
    spark, site, output, caplog
):
    campaign_engagement(spark, site(), output, count=2, **OPTIONS)
    assert (
        read_export_text(spark, output)
        == f"email,opened,clicked\r\n{ANN},2,0\r\n{BOB},2,1\r\n{DEE},0,0\r\n"
    )
    assert (
        "C1 (News 1): no clicked event matches, so the fallback counts all 2"
        in caplog.text
    )


def test_horizons_with_broadcast_disabled(spark, site, output, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    engagement_horizons(spark, site(), output, horizons=[9, 0, 1], **OPTIONS)
    assert [
        read_export_text(spark, output, f"engagement_{n}").split("\r\n")[1:-1]
        for n in (0, 1, 9)
    ] == [
        [],
        [f"{ANN},0,0", f"{BOB},1,0"],
        [f"{ANN},2,0", f"{BOB},2,1", f"{DEE},1,0"],
    ]


def test_campaign_with_failed_audience_request_is_skipped_but_counts_toward_limit(
    spark, site, caplog
):
    report_df = campaign_engagement(
        spark, site(feeds=[*FEEDS, error_page("list", "B", 500, 1)]), count=2, **OPTIONS
    )
    assert collect_sorted(report_df) == [(ANN, 0, 0), (BOB, 1, 0)]
    assert "C1 (News 1): skipped" in caplog.text


def test_failed_event_request_keeps_recipients_with_zero_counts(spark, site, caplog):
    report_df = campaign_engagement(
        spark,
        site([*CATALOG, error_page("campaign_events", "C1", 429)]),
        count=2,
        **OPTIONS,
    )
    assert collect_sorted(report_df) == [(ANN, 0, 0), (BOB, 1, 0), (DEE, 0, 0)]
    assert "C1 (News 1): counted as zero" in caplog.text


def test_zero_campaign_count_exports_header_only(spark, site, output):
    campaign_engagement(spark, site(), output, count=0, **OPTIONS)
    assert read_export_text(spark, output) == "email,opened,clicked\r\n"


@pytest.mark.parametrize(
    ("catalog", "search", "message"),
    [
        (CATALOG, "news", "no sent campaign matches"),
        ([*CATALOG, error_page("campaigns", "email", 500, 1)], "News", "campaign list"),
        (
            [*CATALOG[:-1], error_page("campaign", "C6", 404)],
            "News",
            "detail of campaign C6",
        ),
    ],
)
def test_unmatched_search_or_incomplete_catalog_raises_input_error(
    spark, site, catalog, search, message
):
    with pytest.raises(InputError, match=message):
        campaign_engagement(spark, site(catalog), search=search)


def test_negative_campaign_counts_are_rejected(spark, empty_source):
    with pytest.raises(ValueError, match="negative"):
        latest_sent_campaigns(spark, empty_source, count=-1)
    with pytest.raises(ValueError, match="negative"):
        engagement_horizons(spark, empty_source, horizons=[2, -1])


@pytest.mark.parametrize("details", [(), ("event_id", "ts")])
def test_duplicate_events_add_partitions_without_changing_counts(
    spark, site, monkeypatch, details
):
    catalog, events_df = read_catalog_and_events(spark, site(), OPTIONS["as_of"])
    expected = collect_sorted(Attribution(catalog, events_df, *details).tallies())
    duplicated_df = events_df.union(events_df)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1)
    partition_counts = [
        catalog.labelled_events(df).rdd.getNumPartitions()
        for df in (events_df, duplicated_df)
    ]
    assert (
        partition_counts[1]
        == 2 * partition_counts[0]
        > 2 * partitioning.get_shuffle_partitions(spark)
    )
    assert (
        expected
        and collect_sorted(Attribution(catalog, duplicated_df, *details).tallies())
        == expected
    )


def test_metric_and_time_filters_are_pushed_down_to_event_scan(spark, site, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    catalog, events_df = read_catalog_and_events(spark, site(), OPTIONS["as_of"])
    plan = get_physical_plan(catalog.labelled_events(events_df))
    assert (
        "In(metric_id, [mc,mo])" in plan
        and "GreaterThanOrEqual(ts,2024-01-09T09:00)" in plan
    )
    assert plan.count("from_json") == 1
