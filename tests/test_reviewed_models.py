"""Tests for models trained on staff review labels: hand-computed features and accuracy on held-out rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, expr

from rosterflow.models.fitting import fit_and_score_random_forest
from rosterflow.models.scanners import build_engagement_features, scanner_profiles
from rosterflow.models.takeovers import build_ip_usage_features, takeover_risk
from rosterflow.plans.email.attribution import read_catalog_and_events
from rosterflow.sources.tables import read_tables
from tests.building import METRICS_PAGE, make_campaign, make_detail_page, numbered, page
from tests.comparing import (
    pairwise_roc_auc,
    connect_duckdb,
    data_folder,
    collect_sorted,
)


def test_ip_features_use_both_logs_and_label_comes_from_last_closed_case(spark, source):
    source_dir = source(
        users=[(1,), (2,)],
        login_log=numbered(
            (1, "", "2025-01-01 12:00", 1, "home"),
            (2, "", "2025-01-01", 1, "site only"),
        ),
        app_logins=numbered(
            *((user, "", "2025-01-02 12:00", 1, "home") for user in (1, 2, 9)),
            *(
                (0, "", time, 0, "thief")
                for time in ("2025-02-01 02:29:59", "2025-02-01 02:30", None)
            ),
            *(
                (1, "", time, 1, "thief")
                for time in ("2025-02-01 03:00", "2025-02-01 06:00", None)
            ),
            *((2, "", "2025-03-01 09:00", 1, ip) for ip in ("hotel", "", None)),
        ),
        security_cases=numbered(
            *(
                (1, "thief", None, outcome)
                for outcome in ("false_alarm", "takeover", "open")
            ),
            *((2, "home", None, outcome) for outcome in ("takeover", "false_alarm")),
            *((2, "hotel", None, "open"), (None, "home", None, "takeover")),
        ),
    )
    features = build_ip_usage_features(
        *read_tables(spark, source_dir, "app_logins", "login_log", "users")
    )
    assert collect_sorted(
        features,
        "user_id",
        "ip",
        "logins",
        "site_logins",
        "night_share",
        "members",
        "failures",
        "guesses",
    ) == [
        (1, "home", 2, 1, 0.0, 3, 0, 0),
        (1, "thief", 2, 0, 0.5, 1, 3, 1),
        (2, "home", 1, 0, 0.0, 3, 0, 0),
        (2, "hotel", 1, 0, 0.0, 1, 0, 0),
    ]
    labels = collect_sorted(
        takeover_risk(spark, source_dir), "user_id", "ip", "takeover"
    )
    assert labels == [
        (1, "home", False),
        (1, "thief", True),
        (2, "home", False),
        (2, "hotel", None),
    ]


def test_engagement_features(spark, source):
    pages = [
        page("campaigns", "email", [make_campaign("C", "News", None)]),
        make_detail_page("C", "2025-06-01 09:00", [], ["M"]),
    ]
    props = json.dumps({"$message": "M", "machine_open": True})
    events = [
        ("a", "mo", "p", "2025-06-01 09:10:00", props),
        ("b", "mc", "p", "2025-06-01 09:10:05", props),
        ("c", "mc", "p", "2025-06-01 09:10:11"),
        ("d", "mc", "p", "2025-06-02 09:10:00"),
        ("e", "mo", "", "2025-06-02"),
    ]
    source_dir = source(catalog_pages=[*pages, METRICS_PAGE], email_events=events * 2)
    (features,) = collect_sorted(
        build_engagement_features(*read_catalog_and_events(spark, source_dir))
    )
    assert features == pytest.approx(
        ("p", 4, 2, 3 / 5, 2 / 5, 1 / 3, 1 / 3, 1 / 5, 1 / 4, 2 / 3, 2 / 3)
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    def compute_scores(label_expr):
        df = spark.range(0, 300, 1, 1).withColumn("verdict", expr(label_expr))
        return collect_sorted(
            fit_and_score_random_forest(
                df, [col("id")], "verdict", "score", split_by="id"
            ),
            "id",
            "score",
        )

    baseline_scores = compute_scores("id BETWEEN 100 AND 200")
    assert baseline_scores[150][1] > 0.9 > 0.1 > baseline_scores[20][1]
    assert (
        compute_scores("(id BETWEEN 100 AND 200) != (crc32(string(id)) % 5 = 0)")
        == baseline_scores
    )


def test_detects_takeovers_of_held_out_members(spark):
    source_dir = data_folder("sf0.1")
    rows = takeover_risk(spark, source_dir).collect()
    query = """SELECT DISTINCT uid, ip FROM app_logins
               WHERE login_result = 1 AND login_time IS NOT NULL AND ip != '' AND uid IN (SELECT id FROM users)"""
    assert sorted(row[:2] for row in rows) == sorted(
        connect_duckdb(source_dir).execute(query).fetchall()
    )
    assert (
        pairwise_roc_auc(
            [(row.ip, row.risk, row.takeover) for row in rows if row.held_out]
        )
        > 0.9
    )


def test_detects_held_out_scanners(spark):
    rows = scanner_profiles(spark, data_folder("sf0.1")).collect()
    assert len({row.profile_id for row in rows}) == len(rows) and all(
        0 <= row.scanner_score <= 1 for row in rows
    )
    assert (
        pairwise_roc_auc(
            [
                (row.profile_id, row.scanner_score, row.scanner)
                for row in rows
                if row.held_out
            ]
        )
        > 0.85
    )
