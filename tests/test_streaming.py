"""Tests for streaming tables. Files arrive one at a time, and the query restarts from its checkpoint for each."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from rosterflow.sources.tables import stream_table
from rosterflow.streaming.email import (
    DailyEmailActivity,
    EventIngest,
    LiveCampaignEngagement,
    ReadingSessions,
)
from rosterflow.streaming.logins import FailedLoginAlerts, LiveLoginReport
from rosterflow.streaming.points import CompletionMilestones, LivePointsBalances
from tests.building import (
    METRICS_PAGE,
    at,
    make_campaign,
    make_detail_page,
    make_member,
    page,
    make_pulled_event,
    write_rows,
)
from tests.comparing import collect_sorted
from tests.stopping import stop_at_commit


@pytest.fixture
def deliver(spark, tmp_path, set_conf):
    """Provide a helper that writes rows to a new file, runs the job until caught up, and returns its table's rows."""
    set_conf("spark.sql.shuffle.partitions", 2)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(job, *rows):
        if rows:
            write_rows(landing_dir / f"{uuid4().hex}.parquet", job.follows, rows)
        job.start(stream_table(spark, str(landing_dir), job.follows)).awaitTermination()
        return collect_sorted(job.read())

    return run


def test_login_report_appends_late_attempts(spark, source, output, deliver):
    job = LiveLoginReport(spark, source(users=[(1, "Ann@example.com")]), output)
    assert job.read().isEmpty()
    deliver(job, (1, 1, "ann", "2025-01-01", 1), (2, 1, "ann", "2022-12-31", 1))
    assert deliver(job, (3, 1, "ann", "2023-01-01", None), (4, 1, "ann", None, 1)) == [
        (1, date(2025, 1, 1), "Ann@example.com", "Success"),
        (3, date(2023, 1, 1), "ann", "Failed"),
    ]


def test_late_failure_triggers_alert_in_its_event_time_windows(
    spark, empty_source, output, deliver
):
    job = FailedLoginAlerts(spark, empty_source, output, min_failures=3)
    on_time_rows = [
        (1, 0, "a", "2025-03-09 02:05", 0, "ip"),
        (2, 0, None, "2025-03-09 02:10", None, "ip"),
    ]
    assert (
        deliver(
            job,
            *on_time_rows,
            (3, 0, "a", "2025-06-01", 0, "ip"),
            (4, 0, "a", None, 0, "ip"),
        )
        == []
    )
    late_rows = [
        (5, 0, "A", "2025-03-09 02:14:59", 2, "ip"),
        (6, 0, "b", "2025-03-09 02:14", 1, "ip"),
    ]
    assert deliver(job, *late_rows) == [("ip", at("2025-03-09 02:05"), 3, 2)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_balances_apply_replayed_batch_exactly_once(
    spark, empty_source, output, deliver, after_commit
):
    job = LivePointsBalances(spark, empty_source, output)
    deliver(job, (1, 1, 100, 10, "added"), (2, 2, None, 5, "other"))
    with stop_at_commit(f"{output}/table", after_commit):
        deliver(job, (3, 1, 50, -4, "deducted"))
    assert deliver(job, (4, 1, 60, 1, "expired"), (5, None, 1, 1, "added")) == [
        (1, 5, 3, at("1970-01-01 00:01:40")),
        (2, 0, 1, None),
    ]


def test_late_redemption_moves_milestone_earlier(spark, source, output, deliver):
    def make_redemption(id_, seconds, module):
        return id_, 1, seconds, 10, "deducted", "redeemed", module

    source_dir = source(
        point_rules=[(module, "wlm_add_to_membership", 10) for module in (1, 2, 5)]
    )
    job = CompletionMilestones(spark, source_dir, output)
    assert (
        deliver(
            job,
            make_redemption(1, 10, 1),
            make_redemption(2, 20, 1),
            make_redemption(3, 20, 5),
            make_redemption(4, 0, 2),
        )
        == []
    )
    assert deliver(job, make_redemption(5, 50, 2)) == [
        (1, at("1970-01-01 00:00:50"), 2)
    ]
    assert deliver(job, make_redemption(6, 30, 9)) == [
        (1, at("1970-01-01 00:00:30"), 3)
    ]


def test_state_of_members_without_milestone_does_not_accumulate_in_worker(
    spark, source, output, deliver, monkeypatch
):
    original_apply = GroupedData.applyInPandasWithState
    emitted_row_count = spark.sparkContext.accumulator(0)

    def apply_with_row_count(grouped_data, update_state, **options):
        def update_and_count(key, batches, state):
            for pdf in update_state(key, batches, state):
                emitted_row_count.add(len(pdf))
                yield pdf

        return original_apply(grouped_data, update_and_count, **options)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_with_row_count)
    job = CompletionMilestones(
        spark,
        source(point_rules=[(n, "wlm_add_to_membership", 10) for n in (1, 2)]),
        output,
    )
    member_ids = [-(2**63), *range(-100, 100), 2**63 - 1]
    assert (
        deliver(job, *((n, n, 20, 10, "deducted", "redeemed", 1) for n in member_ids))
        == []
    )
    # A worker flushes its state updates only when it emits rows.
    assert emitted_row_count.value == len(member_ids)
    completed_ids = [-(2**63), -1, 63, 64, 2**63 - 1]
    milestones = deliver(
        job, *((n, n, 10, 10, "deducted", "redeemed", 2) for n in completed_ids)
    )
    assert sorted(milestones) == [
        (n, at("1970-01-01 00:00:20"), 2) for n in completed_ids
    ]


def test_deduplication_keeps_earliest_listed_event_regardless_of_arrival_order(
    spark, empty_source, output, deliver
):
    def make_event_page(page_no, *extra_events):
        event = make_pulled_event("E", "2025-01-01T00:00:00Z", f"p{page_no}", {"a": 1})
        return page("events", "mo", [event, *extra_events], page_no)

    job = EventIngest(spark, empty_source, output)
    page_with_bad_entry = make_event_page(5, make_pulled_event("F", "soon"))
    deliver(job, page_with_bad_entry, ("events", "mo", 6, 200, None))
    deliver(job, make_event_page(2))
    events = deliver(job, make_event_page(9), page_with_bad_entry)
    assert [row[:5] for row in events] == [
        ("E", "mo", "p2", at("2025-01-01"), '{"a":1}')
    ]
    assert collect_sorted(job.quarantine.read(), "page_no", "reason") == [
        (5, "bad_time"),
        (6, "unreadable"),
    ]


def test_daily_activity_ignores_duplicates_and_updates_past_days(
    spark, empty_source, output, deliver
):
    job = DailyEmailActivity(spark, empty_source, output)
    first_event = ("a", "m", "p", "2025-01-01 10:00")
    deliver(job, first_event, ("b", "m", "p", "2025-06-01"))
    assert deliver(
        job, first_event, ("c", "m", "p", "2025-01-01"), ("d", "m", "", "2025-01-01")
    ) == [
        (date(2025, 1, 1), "m", 3, 1, 1),
        (date(2025, 6, 1), "m", 1, 1, 0),
    ]


def test_watermark_evicts_old_state(spark, empty_source, output, deliver):
    job = DailyEmailActivity(spark, empty_source, output, max_late_days=10)
    deliver(job, ("a", "m", "p", "2025-01-01"), ("b", "m", "p", "2025-06-11"))
    assert deliver(
        job,
        ("too late", "m", "q", "2025-01-01"),
        ("just in time", "m", "q", "2025-06-01"),
    ) == [
        (date(2025, 1, 1), "m", 1, 1, 0),
        (date(2025, 6, 1), "m", 1, 1, 0),
        (date(2025, 6, 11), "m", 1, 1, 0),
    ]
    for operator_id in (0, 1):
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{output}/progress")
        )
        assert state_df.selectExpr("min(key.event_day)").first()[0] == date(2025, 6, 1)


def test_late_event_merges_two_sessions(spark, source, output, deliver):
    def at_minute(offset):
        return at("2025-03-09 01:45") + timedelta(minutes=offset)

    job = ReadingSessions(spark, source(catalog_pages=[METRICS_PAGE]), output)
    first_event = ("a", "mo", "p", at_minute(0))
    assert (
        len(
            deliver(
                job,
                first_event,
                ("b", "mc", "p", at_minute(60)),
                ("c", "mo", "p", at_minute(90.5)),
            )
        )
        == 3
    )
    assert deliver(
        job,
        first_event,
        ("d", "mo", "p", at_minute(30)),
        ("e", "other", "p", at_minute(75)),
    ) == [
        ("p", at_minute(0), at_minute(60), 2, 1),
        ("p", at_minute(90.5), at_minute(90.5), 1, 0),
    ]


def test_very_late_event_scans_only_nearby_sessions(
    spark, empty_source, output, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("parquet.block.row.count.limit", 200)
    job = ReadingSessions(spark, empty_source, output)
    start = "timestampadd(HOUR, id, TIMESTAMP_NTZ'2020-01-01 00:50')"
    hourly_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "'p' AS profile_id", f"{start} started_at", f"{start} ended_at"
    )
    job.table.replace(
        hourly_df.selectExpr(
            "*", "date(started_at) AS first_day", "date(ended_at) AS last_day"
        )
    )

    events = [("p", at("2020-02-01 00:05")), ("p", at("2024-06-01 23:55"))]
    nearby_df = job._sessions_near(
        spark.createDataFrame(events, "profile_id string, ts timestamp_ntz")
    )
    assert {at("2020-01-31 23:50"), at("2024-06-01 23:50")} <= {
        row.started_at for row in nearby_df.collect()
    }
    scan = nearby_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 100 < scan.metrics().apply("numOutputRows").value() < 1000


def test_first_match_retracts_fallback_counts(spark, source, output, deliver):
    sent_at = "2025-06-01T00:00:00Z"
    source_dir = source(
        catalog_pages=[
            page("campaigns", "email", [make_campaign("C", "Newsletter", sent_at)]),
            make_detail_page("C", sent_at, ["A"], ["M"]),
            METRICS_PAGE,
        ],
        feed_pages=[
            page("segment", "A", [make_member("p", "P@x"), make_member("q", "q@x")])
        ],
    )
    job = LiveCampaignEngagement(spark, source_dir, output)
    unmatched_event = ("a", "mo", "p", "2025-06-02")
    assert collect_sorted(job.read()) == [("p@x", 0, 0), ("q@x", 0, 0)]
    assert deliver(job, unmatched_event, ("b", "mc", "p", "2025-06-02")) == [
        ("p@x", 1, 1),
        ("q@x", 0, 0),
    ]
    matched_event = ("c", "mo", "q", "2025-06-01", json.dumps({"$message": "M"}))
    assert deliver(
        LiveCampaignEngagement(spark, source_dir, output),
        unmatched_event,
        matched_event,
    ) == [("p@x", 0, 1), ("q@x", 1, 0)]


def test_alert_state_stores_usernames_not_individual_failures(
    spark, empty_source, output, deliver
):
    job = FailedLoginAlerts(spark, empty_source, output, max_late_days=50)
    alerts = deliver(
        job, *((n, 0, f"name {n % 3}", "2025-01-01", 0, "ip") for n in range(500))
    )
    assert [alert[2:] for alert in alerts] == [(500, 3)] * 2
    state_dfs = (
        spark.read.format("statestore")
        .option("operatorId", n)
        .load(f"{output}/progress")
        for n in (0, 1)
    )
    assert sorted(state_df.count() for state_df in state_dfs) == [2, 6]


def make_job_input(job, ids):
    """Build one input row per ID, each of which inserts or updates one row in the job's table."""
    if isinstance(job, EventIngest):
        return [
            page(
                "events", "mo", [make_pulled_event(f"E{n}", "2025-01-01T00:00:00Z")], n
            )
            for n in ids
        ]
    if isinstance(job, CompletionMilestones):
        return [(n, n, 10, 10, "deducted", "redeemed", 1) for n in ids]
    return [
        (f"E{n}", "mo", f"p{n}", "2025-06-02", json.dumps({"$message": "M"}))
        for n in ids
    ]


@pytest.mark.parametrize(
    "live_table", [EventIngest, CompletionMilestones, LiveCampaignEngagement]
)
def test_small_batch_does_not_read_or_rewrite_table(
    spark, source, output, deliver, monkeypatch, live_table
):
    sent_at = "2025-06-01T00:00:00Z"
    source_dir = source(
        point_rules=[(1, "wlm_add_to_membership", 10)],
        catalog_pages=[
            page("campaigns", "email", [make_campaign("C", "Newsletter", sent_at)]),
            make_detail_page("C", sent_at, ["A"], ["M"]),
            METRICS_PAGE,
        ],
        feed_pages=[
            page("segment", "A", [make_member(f"p{n}", f"{n}@x") for n in range(301)])
        ],
    )
    job = live_table(spark, source_dir, output)
    deliver(job, *make_job_input(job, range(300)))
    existing_files = set(Path(output).rglob("*.parquet"))
    read_spy = Mock(wraps=job.table.read)
    monkeypatch.setattr(job.table, "read", read_spy)

    assert len(deliver(job, *make_job_input(job, [300]))) == 301
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(output).rglob("*.parquet")) - existing_files
    )
    # The only read comes from deliver() collecting the result.
    assert 1 <= rows_written <= 2 and read_spy.call_count == 1
