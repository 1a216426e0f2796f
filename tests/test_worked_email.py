"""Tests for the email jobs, using four campaigns and hand-computed expected rows."""

from __future__ import annotations

import json
import logging
from datetime import date

import pytest

from rosterflow.cli import main
from rosterflow.errors import InputError
from rosterflow.plans.email.conversions import campaign_conversions
from rosterflow.plans.email.recipients import unengaged_recipients
from rosterflow.plans.email.runs import engagement_run_summary
from rosterflow.sinks.tables import StoredTable
from rosterflow.sinks.tabs import Workbook
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    error_page,
    read_export_text,
    make_member,
    numbered,
    page,
    write_source,
)
from tests.comparing import collect_sorted, run_jobs_concurrently
from tests.stopping import stop_at_commit

# Audience IDs by campaign ID. Fetching fails for campaign C2's events and for audience F.
AUDIENCES = {"C1": ["A"], "C2": ["A", "B"], "C3": ["B", "F"], "C4": ["B"]}
SEND_DATES = {
    "C1": "2025-06-10",
    "C2": "2025-03-01",
    "C3": "2025-02-01",
    "C4": "2024-10-01",
}
C1_EVENT_PROPERTIES = json.dumps({"$message": "M-C1"})

SOURCE_TABLES = {
    "catalog_pages": [
        page(
            "campaigns",
            "email",
            [
                make_campaign(campaign_id, f"Newsletter {campaign_id}", send_date)
                for campaign_id, send_date in SEND_DATES.items()
            ],
        ),
        *(
            make_detail_page(
                campaign_id, send_date, AUDIENCES[campaign_id], [f"M-{campaign_id}"]
            )
            for campaign_id, send_date in SEND_DATES.items()
        ),
        error_page("campaign_events", "C2", 500),
        METRICS_PAGE,
    ],
    "feed_pages": [
        page(
            "segment",
            "A",
            [
                make_member("p", "old@x"),
                make_member("p", "Ann@x"),
                make_member("p", "old@x"),
                make_member(None, "ann@x"),
            ],
        ),
        error_page("segment", "B", 404),
        page("list", "B", [make_member("q", "bo@y"), make_member("r", "")]),
        error_page("segment", "F", 500),
    ],
    "email_events": 2
    * [
        ("e1", "mc", "p", "2025-06-11", C1_EVENT_PROPERTIES),
        ("e2", "mo", "p", "2025-06-12", C1_EVENT_PROPERTIES),
        ("e3", "mo", "p", "2025-06-12", C1_EVENT_PROPERTIES),
        ("e4", "mo", "p", "2025-06-13"),
        ("e5", "mo", "q", "2025-06-13", C1_EVENT_PROPERTIES),
        ("e6", "mo", "q", "2024-09-30"),
        ("e7", "mo", None, "2024-11-29 23:59:59"),
        ("e8", "mo", "q", "2024-11-30"),
    ],
    "users": [(1, "ANN@x"), (2, "bo@y")],
    "login_log": numbered(
        (1, "ann", "2025-06-10", 1),
        (2, "bo", "2024-09-28", 1),
        (2, "bo", "2024-10-04", 1),
    ),
    "posts": numbered(
        *(
            ("shop_order", "wc-completed", order_time)
            for order_time in (
                "2025-06-11",
                "2025-06-16",
                "2025-06-16 00:00:01",
                "2025-06-18",
                *["2025-06-14"] * 3,
                None,
            )
        )
    ),
    "post_meta": numbered(
        *(
            (order_id, "_customer_user", user_id)
            for order_id, user_id in enumerate("11112911", 1)
        ),
        *(
            (1, "_order_total", "19"),
            (2, "_order_total", "1,00"),
            (3, "_order_total", "-4.00"),
        ),
        (7, "_subscription_renewal", None),
    ),
}

AUDIENCE_A_RECIPIENTS = [
    ("", "ann@x", "ann@x", False),
    ("p", "Ann@x", "ann@x", True),
    ("p", "old@x", "old@x", False),
]
AUDIENCE_B_RECIPIENTS = [("q", "bo@y", "bo@y", True)]

EXPECTED = {
    "campaign_recipients": [
        (campaign_id, *row)
        for campaign_id, rows in {
            "C1": AUDIENCE_A_RECIPIENTS,
            "C2": AUDIENCE_A_RECIPIENTS + AUDIENCE_B_RECIPIENTS,
            "C4": AUDIENCE_B_RECIPIENTS,
        }.items()
        for row in rows
    ],
    "resolve_audiences": [
        ("A", "segment", "ok", 4),
        ("B", "list", "ok", 2),
        ("F", "segment", "failed", 0),
    ],
    "credited_emails": [
        ("C1", "p", "ann@x"),
        ("C2", "p", "ann@x"),
        ("C2", "q", "bo@y"),
        ("C4", "q", "bo@y"),
    ],
    "mailed_emails": [("ann@x", ["A"]), ("bo@y", ["B"]), ("old@x", ["A"])],
    "attributed_events": [
        ("C1", "e1", "clicked", "p", at("2025-06-11"), "message"),
        ("C1", "e2", "opened", "p", at("2025-06-12"), "message"),
        ("C1", "e3", "opened", "p", at("2025-06-12"), "message"),
        ("C1", "e5", "opened", "q", at("2025-06-13"), "message"),
        ("C4", "e6", "opened", "q", at("2024-09-30"), "fallback"),
    ],
    "campaign_profile_engagement": [
        ("C1", "p", 2, 1),
        ("C1", "q", 1, 0),
        ("C4", "q", 1, 0),
    ],
    "credited_engagement": [("C1", "p", 2, 1, "ann@x"), ("C4", "q", 1, 0, "bo@y")],
    "email_totals": [("ann@x", 2, 1), ("bo@y", 1, 0)],
    "domain_engagement": [("x", 2, 1, 1, 2, 1, 0.5), ("y", 1, 1, 0, 1, 0, 1.0)],
    "campaign_performance": [
        ("C1", "ok", 2, 2, 1, 1, 1, 0.5, 0.5),
        ("C2", "engagement_failed", 3, 0, 0, 0, 0, None, None),
        ("C3", "recipients_failed", 0, 0, 0, 0, 0, None, None),
        ("C4", "ok", 1, 1, 0, 1, 0, 1.0, 0.0),
    ],
    "campaign_login_response": [
        ("C1", 1, 0, 1, 1),
        ("C2", 2, 0, 0, 0),
        ("C3", 0, 0, 0, 0),
        ("C4", 1, 1, 0, 0),
    ],
    "audience_overlap": [("A", "B", 2, 1, 0, 0.0)],
    "identity_clusters": [
        ("ann@x", "ann@x", 2, 1, 1),
        ("bo@y", "bo@y", 1, 1, 1),
        ("old@x", "ann@x", 2, 1, 1),
    ],
    "engagement_by_weeks": [
        *(
            (weeks, email, 0, 0)
            for weeks in (1, 2)
            for email in ("ann@x", "bo@y", "old@x")
        ),
        *(
            (weeks, *row)
            for weeks in (4, 6)
            for row in (("ann@x", 3, 1), ("bo@y", 1, 0), ("old@x", 3, 1))
        ),
    ],
    "event_campaign_matches": [
        ("C1", "e1", "clicked", "message"),
        *(("C1", event_id, "opened", "message") for event_id in ("e2", "e3", "e5")),
    ],
    "attribution_match_counts": [
        *(("C1", "clicked", 1, 1, False), ("C1", "opened", 4, 3, False)),
        *(
            (campaign_id, event_type, 0, 0, False)
            for campaign_id in ("C2", "C3")
            for event_type in ("clicked", "opened")
        ),
        *(("C4", "clicked", 0, 0, False), ("C4", "opened", 2, 0, True)),
    ],
    "report_window_events": [
        ("C1", "e1", "clicked", "p", at("2025-06-11"), "message"),
        *(
            ("C1", event_id, "opened", "p", at("2025-06-12"), "message")
            for event_id in ("e2", "e3")
        ),
        ("C1", "e4", "opened", "p", at("2025-06-13"), None),
        ("C1", "e5", "opened", "q", at("2025-06-13"), "message"),
        ("C4", "e6", "opened", "q", at("2024-09-30"), None),
        ("C4", "e7", "opened", None, at("2024-11-29 23:59:59"), None),
    ],
    "event_property_drift": [
        (date(2025, 6, 1), "mc", "$message", 1, 0, 1.0),
        (date(2025, 6, 1), "mo", "$message", 3, 0, 0.75),
    ],
    "engagement_run_summary": [
        ("C1", 1, "Newsletter C1", "ok", 3, 2, 2, 0, 0),
        ("C2", 2, "Newsletter C2", "engagement_failed", 4, 1, 3, 0, 0),
        ("C3", 3, "Newsletter C3", "recipients_failed", None, 0, 3, 0, 0),
        ("C4", 4, "Newsletter C4", "ok", 1, 0, 3, 2, 0),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("site"), SOURCE_TABLES)


@pytest.fixture(scope="module")
def results(spark, site):
    yield from run_jobs_concurrently(spark, site, EXPECTED)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job]


def test_attributes_purchase_to_last_click_in_window_with_fallback_to_last_open(
    spark, site, output
):
    assert collect_sorted(campaign_conversions(spark, site, output)) == [
        (1, 1, 19, "C1", "e1", "clicked"),
        (2, 1, None, "C1", "e1", "clicked"),
        (3, 1, -4, "C1", "e2", "opened"),
        *(
            (order_id, user_id, None, None, None, None)
            for order_id, user_id in {4: 1, 5: 2, 6: None}.items()
        ),
    ]
    assert collect_sorted(StoredTable(spark, output).read()) == [("C1", 3, 15)]


def test_unengaged_recipients_are_exported(spark, site, output):
    unengaged_df = unengaged_recipients(spark, site, output, as_of=at("2025-06-13"))
    assert collect_sorted(unengaged_df) == [("bo@y", at("2024-11-30"), 1)]
    assert (
        read_export_text(spark, output)
        == "email,last_activity,audiences\nbo@y,2024-11-30 00:00:00,1\n"
    )


def test_report_and_summary_are_replaced_atomically(
    spark, site, tmp_path, output, caplog
):
    report_path = str(tmp_path / "sheets")
    command = [
        "engagement_run_summary",
        "--source",
        site,
        "--output",
        output,
        "--count",
        "1",
    ]
    with caplog.at_level(logging.INFO, "rosterflow"):
        assert (
            main(
                [
                    *command,
                    "--report-target",
                    report_path,
                    "--report-tab",
                    "1 Week",
                    "--summary-tab",
                    "Run",
                ]
            )
            == 0
        )
    assert (
        "campaign C1 (Newsletter C1): 3 recipients bring the report to 2 rows"
        in caplog.messages
    )

    output_options = {
        "report_target": report_path,
        "report_tab": "1 Week",
        "summary_tab": "Run",
    }
    with stop_at_commit(f"{output}/Run"):
        engagement_run_summary(spark, site, output, **output_options)
    with pytest.raises(InputError, match="no sent campaign"):
        engagement_run_summary(spark, site, output, search="Sale", **output_options)

    report_rows = collect_sorted(Workbook(spark, report_path).read("1 Week"))
    summary_rows = collect_sorted(Workbook(spark, output).read("Run"))
    assert [",".join(cells) for _, _, cells in report_rows] == [
        "email,opened,clicked",
        "ann@x,2,1",
        "old@x,0,0",
    ]
    assert [",".join(cells) for _, _, cells in summary_rows[1:]] == [
        "C1,1,Newsletter C1,ok,3,2,2,0,0"
    ]
