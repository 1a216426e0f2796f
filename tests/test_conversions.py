"""Test which email events a purchase can be attributed to. All accounts and emails are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from rosterflow.plans.email.attribution import CampaignCatalog
from rosterflow.plans.email.conversions import campaign_conversions
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    make_member,
    numbered,
    page,
)
from tests.comparing import collect_sorted

SENT_AT = "2025-06-01T00:00:00Z"
PURCHASED_AT = at("2025-06-10 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)
CAMPAIGN_EVENT_PROPERTIES = json.dumps({"$message": "M"})


@pytest.fixture
def shop(source):
    """Return a factory that builds a source with the given email events and five orders.

    There is one order each for two users sharing an email, another recipient, a user without an email and a guest.
    """
    members = [
        ("ann", "ann@x"),
        ("ann", "ANN@x"),
        ("bo", "bo@x"),
        ("idle", "idle@x"),
        (None, "bo@x"),
        ("blank", ""),
    ]
    return lambda *events: source(
        users=numbered(["Ann@x"], ["ann@x"], ["bo@x"], [None]),
        posts=numbered(*[("shop_order", "wc-completed", PURCHASED_AT)] * 5),
        post_meta=numbered(
            *((order_id, "_customer_user", str(order_id)) for order_id in range(1, 5))
        ),
        catalog_pages=[
            page("campaigns", "email", [make_campaign("C", "Newsletter", SENT_AT)]),
            make_detail_page("C", SENT_AT, ["A"], ["M"]),
            METRICS_PAGE,
        ],
        feed_pages=[page("segment", "A", [make_member(*member) for member in members])],
        email_events=events,
    )


def test_parses_only_buyer_events_within_attribution_window(spark, shop, monkeypatch):
    original_label = CampaignCatalog.label
    labelled_events = []

    def label_spy(catalog, events, *columns):
        labelled_events.extend(collect_sorted(events, "event_id"))
        return original_label(catalog, events, *columns)

    monkeypatch.setattr(CampaignCatalog, "label", label_spy)
    source_dir = shop(
        (
            "in reach",
            "mo",
            "ann",
            PURCHASED_AT - timedelta(1),
            CAMPAIGN_EVENT_PROPERTIES,
        ),
        (
            "too early",
            "mc",
            "ann",
            PURCHASED_AT - timedelta(6),
            CAMPAIGN_EVENT_PROPERTIES,
        ),
        (
            "too late",
            "mc",
            "ann",
            PURCHASED_AT + ONE_MICROSECOND,
            CAMPAIGN_EVENT_PROPERTIES,
        ),
        ("no buyer", "mc", "idle", PURCHASED_AT, CAMPAIGN_EVENT_PROPERTIES),
    )
    attributed_df = campaign_conversions(spark, source_dir).dropna(subset="event_id")
    assert collect_sorted(attributed_df, "order_id", "event_id") == [
        (1, "in reach"),
        (2, "in reach"),
    ]
    assert labelled_events == [("in reach",)]


@pytest.mark.parametrize("days", [0, 5])
def test_attribution_window_is_inclusive_and_ignores_duplicate_or_anonymous_events(
    spark, shop, days
):
    earliest_event = (
        "earliest",
        "mo",
        "ann",
        PURCHASED_AT - timedelta(days),
        CAMPAIGN_EVENT_PROPERTIES,
    )
    source_dir = shop(
        earliest_event,
        earliest_event,
        (
            "too early",
            "mc",
            "ann",
            PURCHASED_AT - timedelta(days) - ONE_MICROSECOND,
            CAMPAIGN_EVENT_PROPERTIES,
        ),
        ("latest", "mo", "bo", PURCHASED_AT, CAMPAIGN_EVENT_PROPERTIES),
        (
            "too late",
            "mc",
            "bo",
            PURCHASED_AT + ONE_MICROSECOND,
            CAMPAIGN_EVENT_PROPERTIES,
        ),
        ("no properties", "mc", "bo", PURCHASED_AT, None),
        *(
            (f"by {profile}", "mc", profile, PURCHASED_AT, CAMPAIGN_EVENT_PROPERTIES)
            for profile in (None, "", "blank")
        ),
    )
    attributions = collect_sorted(
        campaign_conversions(spark, source_dir, days=days), "order_id", "event_id"
    )
    assert attributions == [
        (1, "earliest"),
        (2, "earliest"),
        (3, "latest"),
        (4, None),
        (5, None),
    ]
