"""Tests for the login and points jobs on small logs with hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.building import at, numbered, write_source
from tests.comparing import run_jobs_concurrently

# The last second of 2025-06-30.
YESTERDAY_EPOCH_SECONDS = 1_751_327_999

SOURCE_TABLES = {
    "users": [
        (1, "ann@x", "ann"),
        (2, " Ann@X", "bo"),
        (3, "anna@x", "cy"),
        (4, "nan@x", "di"),
    ],
    "login_log": numbered(
        # Five failures at most 300 seconds apart (two identical), and a sixth that exceeds the gap by one second.
        (0, "admin", "2024-12-29 10:00", 0, "A"),
        *[(0, " Admin", "2024-12-29 10:05", None, "A")] * 2,
        (0, "admin", "2024-12-29 10:10", 2, "A"),
        (0, "admin", "2024-12-29 10:15", 0, ""),
        (0, "admin", "2024-12-29 10:20:01", 0, "B"),
        # Two streaks: a Sunday and the following Monday, then two consecutive weeks after a gap.
        (1, "ann", "2024-12-29 10:10", 1, "A"),
        (1, "ann", "2024-12-30", 1, "A"),
        (1, "ann", "2025-01-13", 1, "A"),
        (1, "ann", "2025-01-26 23:59:59", 1, "A"),
        (9, "gone", "2024-12-29 10:15:01", 1, "A"),
        (2, "bo", None, 1, "A"),
        *((0, name, None, 0, "A") for name in ("ANN@x ", "an@x")),
    ),
    "user_points": numbered(
        (1, YESTERDAY_EPOCH_SECONDS, 10, "added"),
        (1, YESTERDAY_EPOCH_SECONDS, -10, "added"),
        (1, None, 5, "added"),
        (1, 100, -8, "deducted", "redeemed", 1),
        (1, 200, None, "deducted", "redeemed", 1),
        (1, 300, 7, "Added", "redeemed", 5),
        (9, 100, 3, "expired", "redeemed", 2),
        (9, 200, 2, "added", "redeemed", 3),
        (None, 100, 1, "added"),
    ),
    "point_rules": [
        (1, "wlm_add_to_membership", 10),
        (2, "wlm_add_to_membership"),
        (5, "wlm_add_to_membership", 10),
    ],
}

EXPECTED = {
    "failed_login_bursts": [
        ("admin", at("2024-12-29 10:00"), at("2024-12-29 10:15"), 5, 1)
    ],
    "success_after_failures": [
        (7, 1, "A", at("2024-12-29 10:10"), 3, at("2024-12-29 10:00"))
    ],
    "login_streaks": [(1, 4, 2, date(2024, 12, 23), 2)],
    "daily_logins": [
        (date(2024, 12, 29), 8, 2, 6, 1, 1),
        *(
            (day, 1, 1, 0, 1, 0)
            for day in (date(2024, 12, 30), date(2025, 1, 13), date(2025, 1, 26))
        ),
    ],
    "duplicate_accounts": [(1, 2, 0), (1, 3, 1), (2, 3, 1)],
    "duplicate_account_groups": [
        (1, "ann@x", 1, 3),
        (2, "ann@x", 1, 3),
        (3, "anna@x", 1, 3),
    ],
    "points_running_balance": [
        *(
            (1, 1, 10, 7),
            (2, 1, 10, 17),
            (3, 1, 5, 5),
            (4, 1, -8, -3),
            (5, 1, 0, -3),
            (6, 1, 0, -3),
        ),
        *((7, 9, -3, -3), (8, 9, 2, -1)),
    ],
    "unspent_points_aging": [(1, 1, 10, 7, 1), (2, 1, 10, 10, 1)],
    "unlock_counts": [(1, 1), (9, 2)],
    "completed_counts": [(1, 1)],
    "full_ledger": [
        (1, YESTERDAY_EPOCH_SECONDS, date(2025, 6, 30), "ann@x", 10, "Added"),
        (2, YESTERDAY_EPOCH_SECONDS, date(2025, 6, 30), "ann@x", -10, "Added"),
        (3, None, None, "ann@x", 5, "Added"),
        (4, 100, date(1970, 1, 1), "ann@x", -8, "Unlocked"),
        (5, 200, date(1970, 1, 1), "ann@x", 0, "Unlocked"),
        (6, 300, date(1970, 1, 1), "ann@x", 7, "Added"),
    ],
    "unlock_progress": [(1, 1, 1, [], True, True)],
    "module_pairs": [(1, 5, 1, 1, 1, 2.0), (2, 3, 1, 1, 1, 2.0)],
    "module_paths": [(1, 5, 1, 1.0, 200.0), (2, 3, 1, 1.0, 100.0)],
    "points_monthly_totals": [
        ("detail", "1970-01", "Added", 3, 2, 10),
        ("detail", "1970-01", "Unlocked", 2, 1, 8),
        ("detail", "1970-01", "expired", 1, 1, 3),
        ("detail", "2025-06", "Added", 2, 1, 20),
        ("detail", "unknown", "Added", 1, 1, 5),
        ("period", "1970-01", "all", 6, 2, 21),
        ("period", "2025-06", "all", 2, 1, 20),
        ("period", "unknown", "all", 1, 1, 5),
        ("status", "all", "Added", 6, 2, 35),
        ("status", "all", "Unlocked", 2, 1, 8),
        ("status", "all", "expired", 1, 1, 3),
        ("total", "all", "all", 9, 2, 46),
    ],
    "failed_name_matches": [
        *(("an@x", user, 1, 1) for user in (1, 2, 4)),
        ("ann@x", 1, 0, 1),
        ("ann@x", 2, 0, 1),
    ],
    "double_entry_audit": [("login_log", 2, 3, 2)],
    "late_arrival_audit": [
        *(("login_log", 0, 10), ("login_log", 28, 1)),
        *(("user_points", 0, 2), ("user_points", 20269, 6)),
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
