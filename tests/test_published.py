"""Jobs return the same rows from published intermediate tables as from raw tables, and never use stale ones."""

from __future__ import annotations

from functools import partial

from rosterflow.concurrency import run_concurrently
from rosterflow.definitions import LIBRARY_DIR, SqlDefinitions
from rosterflow.jobs import BATCH_JOBS
from rosterflow.plans.email.attribution import read_catalog_and_events
from rosterflow.plans.email.events import read_events
from rosterflow.plans.subscriptions.terms import read_terms
from tests.building import write_rows
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted

DEFINITIONS = SqlDefinitions(LIBRARY_DIR)


def test_jobs_read_published_terms_and_tagged_events(spark, messy_source, tmp_path):
    source_paths = f"{tmp_path},{messy_source}"

    def assert_job_matches_sql(name):
        assert_matches_sql(
            BATCH_JOBS[name](spark, source_paths), DEFINITIONS.sql(name), messy_source
        )

    for name in ("subscription_terms", "tag_email_events"):
        BATCH_JOBS[name](spark, messy_source, str(tmp_path / name))
    catalog, events = read_catalog_and_events(spark, source_paths)
    for published_df in (events, read_terms(spark, source_paths)):
        assert {str(tmp_path) in file for file in published_df.inputFiles()} == {True}
    assert "PartitionFilters: [isnotnull(event_month" in get_physical_plan(
        catalog.labelled_events(events)
    )

    # The published tags do not include links, so top_links falls back to the raw events.
    names = (
        "monthly_subscription_flow",
        "login_subscription_state",
        "member_overview",
        "click_open_lag",
        "top_links",
    )
    run_concurrently(spark, *(partial(assert_job_matches_sql, name) for name in names))


def test_stale_table_is_skipped_with_warning(spark, tmp_path, caplog):
    raw_dir = tmp_path / "email_events.parquet"
    published_dir = tmp_path / "clean"
    raw_dir.mkdir()
    write_rows(
        raw_dir / "first.parquet", "email_events", [("old", "mo", "p", "2025-01-01")]
    )
    BATCH_JOBS["tag_email_events"](
        spark, str(tmp_path), str(published_dir / "tag_email_events")
    )
    write_rows(
        raw_dir / "second.parquet", "email_events", [("new", "mo", "p", "2025-06-30")]
    )

    assert collect_sorted(
        read_events(spark, f"{published_dir},{tmp_path}"), "event_id"
    ) == [("new",), ("old",)]
    assert "raw tables have changed" in caplog.text
    assert collect_sorted(read_events(spark, str(published_dir)), "event_id") == [
        ("old",)
    ]
