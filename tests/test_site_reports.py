"""End-to-end tests for the four site database reports, from hand-written tables to exact export contents."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from rosterflow.plans.logins.report import build_login_report_rows, login_report
from rosterflow.plans.points.completion import completion_report
from rosterflow.plans.points.ledger import points_ledger
from rosterflow.plans.subscriptions.summary import subscriber_summary
from rosterflow.sources.tables import read_tables
from tests.building import at, read_export_text, numbered, write_source
from tests.comparing import get_physical_plan, collect_sorted

ORDER = "shop_order"
SUBSCRIPTION = "shop_subscription"
UNLOCK = "wlm_add_to_membership"

OWNERS = {
    100: 1,
    101: 1,
    102: 1,
    201: 2,
    202: 2,
    301: 3,
    302: 3,
    401: 4,
    501: 5,
    400: "guest",
}
PERIODS = {101: "month", 102: "year", 202: "year", 301: "week"}
MODULES = {1: [1, 2, 2, 5], 2: [1, 2, 3], 3: [1], 4: [8, 9], 5: [1, 2]}

TABLES = {
    "users": numbered(
        ["Ann@Example.com"],
        *([f"{name}@example.com"] for name in ("bob", "cy", "dee", "eve")),
    ),
    "user_meta": numbered(
        (1, "first_name", "Ann"),
        (1, "last_name", 'Lee, "Jr"'),
        (3, "first_name", "Cy"),
        (3, "first_name", "Cy"),
    ),
    "posts": [
        (100, ORDER, "wc-completed", "2023-03-01 10:00", 0),
        (101, SUBSCRIPTION, "wc-cancelled", "2023-01-05 10:00", 0),
        (102, SUBSCRIPTION, "wc-active", "2023-03-01 10:00", 100),
        (200, ORDER, "wc-completed", "2022-12-01 08:00", 0),
        (201, SUBSCRIPTION, "wc-pending", "2022-12-01 08:00", 200),
        (202, SUBSCRIPTION, "wc-on-hold", "2023-01-05 08:00", 200),
        (300, ORDER, "wc-completed", "2023-02-01", 0),
        (301, SUBSCRIPTION, "wc-expired", "2023-02-01", 300),
        (302, SUBSCRIPTION, "wc-cancelled", "2023-02-01", 0),
        (400, ORDER, "wc-processing", "2023-04-01", 0),
        (401, SUBSCRIPTION, "wc-active", "2023-04-01", 400),
        (501, SUBSCRIPTION, "wc-pending-cancel", "2023-05-01", 0),
    ],
    "post_meta": numbered(
        *((post, "_customer_user", str(owner)) for post, owner in OWNERS.items()),
        *((post, "_billing_period", period) for post, period in PERIODS.items()),
    ),
    "order_items": numbered([102], [102], [202], [401], [501], [301]),
    "order_item_meta": numbered(
        *(
            (item, "_product_id", product)
            for item, product in enumerate(["11", "12", "11", "11", "99", "11"], 1)
        ),
        (5, "_qty", "11"),
    ),
    "login_log": numbered(
        (3, "a,b", "2023-01-04", 2),
        (1, "ann", "2022-12-31 23:59:59", 1),
        (1, "ann", "2023-01-01", 1),
        (2, "bob", "2023-01-02 08:00", 0),
        (9, "gone", "2023-01-02 09:00", 1),
        (0, "NULL", "2023-01-03", None),
    ),
    "point_rules": numbered(
        (UNLOCK, 10), (UNLOCK, 10), (UNLOCK, None), ("other", 10), (UNLOCK, 10)
    ),
    "user_points": numbered(
        *(
            (user, 100, 10, "deducted", "redeemed", module)
            for user, modules in MODULES.items()
            for module in modules
        ),
        (2, 1704153599, None, "added", "earned", None),
        (1, 1704153599, 5, "expired", "earned", 7),
        (3, 1704153600, 10, "deducted", "redeemed", 2),
        (9, 1704240000, 7, "added", "earned", None),
    ),
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("site"), TABLES)


def test_login_report(spark, site, output):
    login_report(spark, site, output)
    assert read_export_text(spark, output) == (
        "Date,Email,Logged In\n"
        "2023-01-01,Ann@Example.com,Success\n"
        "2023-01-02,bob,Failed\n"
        "2023-01-02,,Success\n"
        "2023-01-03,,Failed\n"
        '2023-01-04,"a,b",Failed\n'
    )


def test_missing_source_preserves_previous_export(spark, site, output):
    login_report(spark, site, output, since=at("2023-01-04"))
    with pytest.raises(AnalysisException):
        login_report(spark, f"{site}/nowhere", output)
    assert (
        read_export_text(spark, output)
        == 'Date,Email,Logged In\n2023-01-04,"a,b",Failed\n'
    )


def test_login_report_pushes_down_cutoff_and_prunes_columns(spark, site, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(
        build_login_report_rows(*read_tables(spark, site, "login_log", "users"))
    )
    assert "GreaterThanOrEqual(login_time,2023-01-01" in plan
    assert "ip:string" not in plan and "user_registered" not in plan


def test_subscriber_summary_shows_first_subscription_and_includes_duplicates_in_cancel_count(
    spark, site, output
):
    subscriber_summary(spark, site, output)
    assert read_export_text(spark, output) == (
        "Date,Email,Name,Status,Payment Plan,Number of Cancels\n"
        '2023-01-05,ann@example.com,"Ann Lee, ""Jr""",Cancelled,Monthly,1\n'
        "2023-01-05,bob@example.com,N/A,On Hold,Yearly,0\n"
        "2023-02-01,cy@example.com,Cy,wc-expired,week,2\n"
    )


def test_billions_of_attribute_combinations_are_counted_without_materialization(
    spark, source
):
    rows_per_key = 3000
    source_dir = source(
        users=[(1, "desk@example.com")],
        user_meta=numbered(
            *(
                (1, key, f"n{n}")
                for key in ("first_name", "last_name")
                for n in range(rows_per_key)
            )
        ),
        posts=[(1, ORDER, "wc-completed"), (2, SUBSCRIPTION, "wc-cancelled", None, 1)],
        post_meta=numbered(
            (2, "_customer_user", "1"), *[(2, "_billing_period", "year")] * rows_per_key
        ),
    )
    assert collect_sorted(
        subscriber_summary(spark, source_dir), "date", "name", "cancel_count"
    ) == [(None, "n0 n0", rows_per_key**3)]


def test_points_ledger_excludes_orphans_before_applying_limit(spark, site, output):
    points_ledger(spark, site, output, limit=3)
    assert read_export_text(spark, output) == (
        "Date,Email,Points,Status\n"
        "2024-01-01,ann@example.com,5,expired\n"
        "2024-01-01,bob@example.com,0,Added\n"
        "2024-01-02,cy@example.com,10,Unlocked\n"
    )


def test_points_ledger_dates_use_given_time_zone(spark, site, output):
    points_ledger(spark, site, output, limit=1, zone="America/Chicago")
    assert read_export_text(spark, output).endswith(
        "Status\n2024-01-01,cy@example.com,10,Unlocked\n"
    )


def test_completion_report_uses_module_count_and_repeats_email_per_line_item(
    spark, site, output
):
    completion_report(spark, site, output, product_ids=["11", "12"], excluded_ids=[5])
    header, *emails = read_export_text(spark, output).splitlines()
    assert (header, sorted(emails)) == (
        "Email",
        ["ann@example.com", "ann@example.com", "dee@example.com"],
    )


def test_completion_report_is_empty_when_no_modules_are_required(spark, site):
    assert completion_report(
        spark, site, product_ids=["11", "12"], excluded_ids=[1, 2, 5]
    ).isEmpty()
