"""Boundary and tie-breaking tests, each with its own small dataset and hand-computed expected rows."""

from __future__ import annotations

import json
from datetime import timedelta

from rosterflow.plans.email.attribution import single_campaign_attribution
from rosterflow.plans.email.campaigns import campaign_windows
from rosterflow.plans.email.reading import engagement_by_hour
from rosterflow.plans.logins.activity import rolling_active_members
from rosterflow.plans.logins.security import shared_address_groups
from rosterflow.plans.members.profiles import member_attributes
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    numbered,
    page,
)
from tests.comparing import collect_sorted


def test_login_keeps_member_active_for_exactly_7_and_28_days(spark, source):
    start = at("2025-01-01 23:59:59")
    attempts = [
        (1, 0, 1),
        (1, 0, 1),
        (2, 0, 1),
        (2, 6, 1),
        (1, 36, 1),
        (9, -5, 1),
        (1, 40, 0),
    ]
    login_log = numbered(
        *(
            (user_id, "", start + timedelta(day), result)
            for user_id, day, result in attempts
        )
    )
    periods = [
        (1, 2, 2, 2, 1.0),
        (5, 0, 2, 2, 0.0),
        (1, 1, 2, 2, 0.5),
        (6, 0, 1, 2, 0.0),
        (15, 0, 0, 2, 0.0),
    ]
    periods += [(6, 0, 0, 1, 0.0), (2, 0, 0, 0, None), (1, 1, 1, 1, 1.0)]
    daily_counts = [counts for num_days, *counts in periods for _ in range(num_days)]
    active_df = rolling_active_members(
        spark, source(users=[(1,), (2,)], login_log=login_log)
    )
    assert collect_sorted(active_df) == [
        (start.date() + timedelta(day), *counts)
        for day, counts in enumerate(daily_counts)
    ]


def test_shared_ip_links_at_most_20_members(spark, source):
    users_by_ip = {
        "office": [*range(1, 21), 99],
        "proxy": range(21, 42),
        "home": [20, 21, 21],
        "home ": [22],
        "": [1, 42],
    }
    logins = [
        (user_id, "", "2025-01-01", 1, ip)
        for ip, user_ids in users_by_ip.items()
        for user_id in user_ids
    ]
    login_log = numbered(
        *logins, (23, "", "2025-01-01", 0, "office"), (24, "", None, 1, "office")
    )
    groups_df = shared_address_groups(
        spark, source(users=numbered(*[()] * 42), login_log=login_log)
    )
    assert collect_sorted(groups_df) == [
        (user_id, 1, 21) if user_id <= 21 else (user_id, user_id, 1)
        for user_id in range(1, 42)
    ]


def test_duplicate_attributes_keep_first_value_even_if_blank(spark, source):
    attributes = numbered(
        *(
            (1, "first_name", "Ann "),
            (1, "first_name", "Abe"),
            (1, "last_name", " Lee "),
            (1, "NICKNAME", "x"),
        ),
        *(
            (2, "first_name", "NULL"),
            (2, "first_name", "Bo"),
            (2, "nickname", ""),
            (2, "billing_city", "Köln"),
        ),
        (9, "first_name", "Gone"),
    )
    source_path = source(
        users=[(1, " Ann@X"), (2, None), (3, "c")], user_meta=attributes
    )
    assert collect_sorted(member_attributes(spark, source_path)) == [
        (1, " ann@x", "Ann ", " Lee ", None, None, "Ann   Lee"),
        (2, "", None, None, None, "Köln", "N/A"),
        (3, "c", None, None, None, None, "N/A"),
    ]


def test_campaign_windows_use_wall_clock_time_from_detail_page(spark, source):
    campaigns = [
        *(make_campaign(name, name, "2020-01-01") for name in "ABCD"),
        make_campaign("E", "E", None, "sent"),
    ]
    pages = [
        page("campaigns", "email", campaigns),
        make_detail_page("A", "2025-06-10T09:00:00.750-05:00", [], ["m", "", "M", "m"]),
        make_detail_page("B", "2025-02-30", [], [""]),
        make_detail_page("C", "", [], []),
    ]
    assert collect_sorted(campaign_windows(spark, source(catalog_pages=pages))) == [
        (
            "A",
            "A",
            at("2025-06-10 09:00"),
            at("2025-06-09 09:00"),
            at("2025-08-09 09:00"),
            ["M", "m"],
        ),
        ("B", "B", at("2025-05-02"), at("2025-05-01"), at("2025-07-01"), ["B"]),
        *(
            (name, name, at("2025-06-01"), at("2025-05-31"), at("2025-07-31"), [name])
            for name in "CD"
        ),
    ]


def test_attribution_prefers_message_match_then_latest_campaign_then_lowest_id(
    spark, source
):
    campaigns = {
        "A": ("News 1", "2025-06-01"),
        "C": ("News 10", "2025-06-05"),
        "B": ("News 10", "2025-06-05"),
    }
    pages = [
        page(
            "campaigns",
            "email",
            [
                make_campaign(campaign_id, *fields)
                for campaign_id, fields in campaigns.items()
            ],
        ),
        *(
            make_detail_page(campaign_id, send_date, [], [f"M{campaign_id}"])
            for campaign_id, (_, send_date) in campaigns.items()
        ),
        METRICS_PAGE,
    ]
    name_props = {"Campaign Name": "News 10"}
    message_props = {"$message": "MA"}
    events = [
        ("e1", "mo", "p", "2025-06-06", json.dumps(name_props | message_props)),
        ("e2", "mc", None, "2025-06-04", json.dumps(name_props)),
        ("e3", "mo", "p", "2025-06-03 23:59:59", json.dumps(name_props)),
        ("e4", "mo", "p", "2025-07-31", json.dumps(message_props)),
        ("e5", "mc", "p", "2025-06-06"),
    ]
    assert collect_sorted(
        single_campaign_attribution(
            spark, source(catalog_pages=pages, email_events=events * 2)
        )
    ) == [
        ("e1", "opened", "A", "message", 3),
        ("e2", "clicked", "B", "name", 3),
        ("e3", "opened", "A", "name", 1),
        ("e4", "opened", None, None, 0),
        ("e5", "clicked", None, None, 0),
    ]


def test_engagement_by_hour_counts_distinct_readers_across_weeks(spark, source):
    events = [
        ("e1", "mo", "p", "2025-03-09 02:00"),
        ("e2", "mc", "p", "2025-03-16 02:59:59"),
        ("e3", "mo", "", "2025-03-10"),
        ("e4", "other", "q", "2025-03-10"),
    ]
    nonzero_counts = {(7, 2): (1, 1, 1), (1, 0): (1, 0, 0)}
    expected = [
        (day, hour, *nonzero_counts.get((day, hour), (0, 0, 0)))
        for day in range(1, 8)
        for hour in range(24)
    ]
    assert (
        collect_sorted(
            engagement_by_hour(
                spark, source(catalog_pages=[METRICS_PAGE], email_events=events * 2)
            )
        )
        == expected
    )
