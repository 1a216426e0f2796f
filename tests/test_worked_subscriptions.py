"""Tests for the subscription jobs, using a small dataset and hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.building import at, numbered, write_source
from tests.comparing import run_jobs_concurrently

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
SUBSCRIPTION = "shop_subscription"

SOURCE_TABLES = {
    "users": [
        (1, "Ann@x", "ann", "2025-01-10"),
        (2, None, "bo", "2025-01-31"),
        (3, "cy@x", "cy", "2025-02-01"),
    ],
    "posts": [
        (1, "shop_order", "wc-completed", "2025-01-10"),
        (2, "shop_order", "wc-failed", "2025-01-20"),
        (3, "shop_order", "wc-completed", "2025-02-10"),
        # Account 1 has two contiguous terms followed by a gap; account 2 has two with the same start timestamp.
        (11, SUBSCRIPTION, "wc-cancelled", "2025-01-10", 1, "2025-02-01"),
        (12, SUBSCRIPTION, "wc-expired", "2025-02-01", 0, "2025-03-31 23:59:59"),
        (13, SUBSCRIPTION, "wc-on-hold", "2025-04-01", 0, "2025-04-02"),
        (21, SUBSCRIPTION, "wc-active", "2025-01-20", 2),
        (22, SUBSCRIPTION, "wc-cancelled", "2025-01-20", 0, "2025-03-01"),
        (31, SUBSCRIPTION, "wc-cancelled", "2025-02-15", 1, "2025-01-01"),
        (32, SUBSCRIPTION, "wc-pending", "2025-02-15", 1),
    ],
    "post_meta": numbered(
        *(
            (post_id, "_customer_user", user_id)
            for post_id, user_id in {
                11: "1",
                12: " 01 ",
                13: "1",
                21: "2",
                22: "2",
            }.items()
        ),
        *(
            (31, "_customer_user", "guest"),
            (31, "_customer_user", "3"),
            (32, "_customer_user", "3"),
        ),
        *(
            (post_id, "_billing_period", plan)
            for post_id, plan in {
                11: "month",
                12: "month",
                13: "year",
                21: "year",
            }.items()
        ),
        *(
            (22, "_billing_period", "month"),
            (22, "_billing_period", "week"),
            (31, "_billing_period", "NULL"),
        ),
        *(
            (1, "_order_total", "10.00"),
            (3, "_order_total", "10,00"),
            (3, "_subscription_renewal", "11"),
        ),
        *(
            (post_id, "_subscription_resubscribe", previous_id)
            for post_id, previous_id in {12: "11", 13: "12", 22: "22"}.items()
        ),
    ),
    "order_items": numbered(
        *((post_id, "line_item") for post_id in (11, 12, 12, 13, 21, 22, 1)),
        (11, "tax"),
    ),
    "order_item_meta": numbered(
        *(
            (item_id, "_line_total", total)
            for item_id, total in enumerate(
                ["10", "20.00", "-5", "100", "50", "1", "10"], 1
            )
        ),
        *((8, "_line_total", "7"), (1, "_line_total", "99"), (7, "_product_id", "P")),
        *[(4, "_product_id", "170209")] * 2,
    ),
    "login_log": numbered(
        (1, "ann", "2025-01-10", 1),
        (1, "ann", "2025-05-02", 1),
        (2, "bo", "2025-05-01 23:59", 1),
    ),
    "user_points": numbered(
        (1, 1736467199, 1, "", "redeemed", 1), (2, 1750000000, 1, "", "redeemed", 1)
    ),
}

OWNED_SUBSCRIPTIONS = {
    11: (1, 11, at("2025-01-10"), "wc-cancelled"),
    12: (1, 12, at("2025-02-01"), "wc-expired"),
    13: (1, 13, at("2025-04-01"), "wc-on-hold"),
    21: (2, 21, at("2025-01-20"), "wc-active"),
    22: (2, 22, at("2025-01-20"), "wc-cancelled"),
    31: (3, 31, at("2025-02-15"), "wc-cancelled"),
}

EXPECTED = {
    "subscription_terms": [
        (11, 1, "month", "wc-cancelled", at("2025-01-10"), at("2025-02-01"), True),
        (
            12,
            1,
            "month",
            "wc-expired",
            at("2025-02-01"),
            at("2025-03-31 23:59:59"),
            False,
        ),
        (13, 1, "year", "wc-on-hold", at("2025-04-01"), None, False),
        (21, 2, "year", "wc-active", at("2025-01-20"), None, False),
        (22, 2, "month", "wc-cancelled", at("2025-01-20"), at("2025-03-01"), False),
        (31, None, "unknown", "wc-cancelled", at("2025-02-15"), at("2025-02-15"), True),
    ],
    "current_subscription": [
        (1, 13, "wc-on-hold", "year", at("2025-01-10"), 3, 1),
        (2, 21, "wc-active", "year", at("2025-01-20"), 2, 1),
    ],
    "membership_spells": [
        (1, 1, at("2025-01-10"), at("2025-03-31 23:59:59"), 2, None),
        (1, 2, at("2025-04-01"), None, 1, 1),
        (2, 1, at("2025-01-20"), None, 2, None),
    ],
    "plan_transitions": [
        ("month", "month", 1, 1, 0.5),
        ("month", "year", 1, 1, 0.5),
        ("year", "month", 1, 1, 1.0),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 2, 1.0),
        (JAN, 1, 2, 2, 1.0),
        (JAN, 2, 2, 1, 0.5),
        (JAN, 3, 2, 2, 1.0),
    ],
    "monthly_subscription_flow": [
        *(("month", JAN, 0, 2, 0, 2, None), ("month", FEB, 2, 1, 1, 2, 0.5)),
        *(("month", MAR, 2, 0, 2, 0, 1.0), ("month", APR, 0, 0, 0, 0, None)),
        *(("unknown", JAN, 0, 0, 0, 0, None), ("unknown", FEB, 0, 1, 1, 0, None)),
        *(("unknown", MAR, 0, 0, 0, 0, None), ("unknown", APR, 0, 0, 0, 0, None)),
        *(("year", JAN, 0, 1, 0, 1, None), ("year", FEB, 1, 0, 0, 1, 0.0)),
        *(("year", MAR, 1, 0, 0, 1, 0.0), ("year", APR, 1, 1, 0, 2, 0.0)),
    ],
    "recurring_revenue_movements": [
        (JAN, 0, 182, 0, 0, 0, 0, 182),
        (FEB, 182, 0, 0, 60, 0, 0, 242),
        (MAR, 242, 0, 0, 0, 12, 180, 50),
        (APR, 50, 0, 100, 0, 0, 0, 150),
    ],
    "member_funnel": [(JAN, 2, 1, 1, 0), (FEB, 1, 0, 0, 0)],
    "dormant_subscribers": [(2, "", at("2025-01-20"), at("2025-05-01 23:59"), 61)],
    "login_subscription_state": [
        (1, 1, 11, "month", "subscribed"),
        (2, 1, 13, "year", "subscribed"),
        (3, 2, 22, "month", "subscribed"),
    ],
    "product_revenue_monthly": [(JAN, "P", 1, 1, 10, 0)],
    "subscription_revenue": [
        (11, 2, at("2025-02-10"), 10, 1),
        (31, 1, at("2025-01-10"), 10, 0),
        (32, 1, at("2025-01-10"), 10, 0),
    ],
    "live_product_mix": [("170209", "wc-on-hold", 2, 1, 1)],
    "paying_customers": [(1,), (3,)],
    "cancel_counts": [(1, 1), (2, 2), (3, 1)],
    "subscription_owners": list(OWNED_SUBSCRIPTIONS.values()),
    "first_subscriptions": [
        OWNED_SUBSCRIPTIONS[11],
        OWNED_SUBSCRIPTIONS[21],
        OWNED_SUBSCRIPTIONS[31],
    ],
    "subscription_periods": [
        *((11, "month"), (12, "month"), (13, "year"), (21, "year")),
        *((22, "month"), (22, "week"), (31, "NULL")),
    ],
    "qualifying_lines": [(13, 1, 4, "170209")] * 2,
    "subscription_survival": [
        *(
            ("month", 22, 3, 1, pytest.approx(2 / 3)),
            ("month", 40, 2, 1, pytest.approx(1 / 3)),
        ),
        *(("month", 58, 1, 1, 0.0), ("unknown", 0, 1, 1, 0.0)),
    ],
    "resubscription_chains": [
        *((11, 11, 0, 3), (12, 11, 1, 3), (13, 11, 2, 3)),
        *((21, 21, 0, 1), (22, None, None, None), (31, 31, 0, 1), (32, 32, 0, 1)),
    ],
    "repeated_meta_audit": [
        ("order_item_meta", 1, "_line_total", 2, 2, 1, "10"),
        ("order_item_meta", 4, "_product_id", 2, 1, 11, "170209"),
        ("post_meta", 22, "_billing_period", 2, 2, 13, "month"),
        ("post_meta", 31, "_customer_user", 2, 2, 6, "guest"),
    ],
    "mailing_list_gaps": [
        ("ann@x", 1, 1, 0, "subscriber_not_mailed"),
        ("cy@x", 1, 0, 0, "account_not_mailed"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    yield from run_jobs_concurrently(
        spark, write_source(tmp_path_factory.mktemp("site"), SOURCE_TABLES), EXPECTED
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job]
