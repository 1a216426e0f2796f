"""Load the email platform's stored API responses and raw events into clean tables.

Jobs that can encounter invalid input write it to a separate `quarantine` table inside their output directory.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rosterflow.functions.text import null_if_empty
from rosterflow.functions.times import calendar_date, month_start
from rosterflow.operators.documents import with_nested_object
from rosterflow.operators.intervals import get_time_bounds
from rosterflow.operators.joins import SideTable
from rosterflow.plans.email.events import deduplicate_events, with_tags
from rosterflow.plans.published import input_fingerprint
from rosterflow.sinks.tables import StoredTable, publish_table
from rosterflow.sources.catalog import (
    parse_campaign_details,
    parse_metrics,
    parse_campaigns_with_seq,
)
from rosterflow.sources.feeds import (
    parse_audience_pages,
    extract_members_with_seq,
    pulled_events,
)
from rosterflow.sources.pages import PAGE_KEY, parse_pages
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize, output_path

log = logging.getLogger(__name__)

# 404s are expected and not quarantined: the platform returns one when an audience is of the other type.
_BAD_PAGE_CONDITION = "verdict IN ('http_error', 'unreadable')"


def quarantine_path(output: str) -> str:
    return f"{output}/quarantine"


def _quarantine_rejects(rejects: DataFrame, output: str) -> None:
    reject_count = publish_table(rejects, quarantine_path(output)).count()
    if reject_count:
        log.warning(
            "%d pages or entries could not be used; they are listed in %s",
            reject_count,
            quarantine_path(output),
        )


def validate_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate every stored API response from the email platform, and quarantine the invalid ones."""
    catalog, feed = (
        read_table(spark, source, table).withColumn("source_table", lit(table))
        for table in ("catalog_pages", "feed_pages")
    )
    pages = (
        catalog.unionByName(feed)
        .groupBy("source_table", *PAGE_KEY)
        .agg(
            expr("count(*) AS copies"),
            expr("first(http_status) AS http_status"),
            expr("first(body) AS body"),
        )
    )
    non_array_body = expr("IF(verdict = 'ok' AND data IS NULL, body, NULL)")
    parsed = with_nested_object(
        parse_pages(pages, "array<struct<>>"),
        non_array_body,
        "struct<data:struct<>>",
        "single",
    )
    validation_results = materialize(
        parsed.selectExpr(
            "source_table",
            *PAGE_KEY,
            "copies",
            "verdict",
            "IF(verdict = 'ok', coalesce(array_size(data), int(single.data IS NOT NULL)), NULL) AS entries",
            "http_status",
            f"IF({_BAD_PAGE_CONDITION}, body, NULL) AS body",
        )
    )
    _quarantine_rejects(
        validation_results.filter(_BAD_PAGE_CONDITION).drop("entries"),
        output_path(spark, output),
    )
    return validation_results.drop("http_status", "body")


def read_campaigns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the campaign lists as a table, with each campaign once per channel and its place in the list."""
    return publish_table(
        parse_campaigns_with_seq(read_table(spark, source, "catalog_pages")), output
    )


def read_campaign_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each campaign's send time, included audiences and message IDs."""
    return publish_table(
        parse_campaign_details(read_table(spark, source, "catalog_pages")), output
    )


def read_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the metric catalog as a table, with each entry's page and position."""
    return publish_table(
        parse_metrics(read_table(spark, source, "catalog_pages")).distinct(), output
    )


def read_audience_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the members of all segments and lists in arrival order, and quarantine invalid pages."""
    output = output_path(spark, output)
    pages = materialize(parse_audience_pages(read_table(spark, source, "feed_pages")))
    _quarantine_rejects(pages.filter(_BAD_PAGE_CONDITION).drop("data"), output)
    return publish_table(extract_members_with_seq(pages), output)


def read_event_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the latest pull of event pages as one typed row per event."""
    output = output_path(spark, output)
    pull = pulled_events(read_table(spark, source, "feed_pages"))
    _quarantine_rejects(pull.rejects, output)
    return publish_table(pull.events.drop("arrival"), output)


def tag_email_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated event history, with each event's message ID and campaign name.

    The table is partitioned by `event_month` and sorted by timestamp within partitions, so `read_tagged_events`
    can use partition pruning for months and data skipping on the stored `event_day` for days.
    """
    fingerprint = input_fingerprint(spark, source, "tag_email_events")
    tagged = with_tags(
        read_table(spark, source, "email_events"), "message_id", "campaign_name"
    )
    profile_id = null_if_empty("profile_id").alias("profile_id")
    events = deduplicate_events(
        tagged, "metric_id", profile_id, "ts", "message_id", "campaign_name"
    )
    with_dates = events.withColumns(
        {"event_day": calendar_date("ts"), "event_month": month_start("ts")}
    )
    return publish_table(
        with_dates, output, ["event_month"], sort_by=["ts"], progress=fingerprint
    ).select(*events.columns)


def read_tagged_events(
    spark: SparkSession, output: str, start_date: date, end_date: date
) -> DataFrame:
    """Read events in an inclusive date range from the table published by `tag_email_events`."""
    month_filter = col("event_month").between(start_date.replace(day=1), end_date)
    day_filter = col("event_day").between(start_date, end_date)
    return (
        StoredTable(spark, output)
        .read()
        .filter(month_filter & day_filter)
        .drop("event_day", "event_month")
    )


def upsert_pulled_events(store: StoredTable, pulled_events: DataFrame) -> None:
    """Insert a pull's new events, and set `origin` to "both" on matching historical events.

    The upsert is idempotent and writes only these rows, in a single commit. The store is scanned once with a
    narrow projection to find matches, then again to fetch their full rows.
    """
    pulled_events = materialize(
        pulled_events.select("event_id", "metric_id", "profile_id", "ts", "props")
    )
    matched = store.read(only=SideTable.of(pulled_events.select("event_id")))
    matched_keys = materialize(matched.select("event_id", "ts"))
    inserts = pulled_events.join(matched_keys, "event_id", "left_anti").withColumn(
        "origin", lit("pull")
    )
    updates = matched.filter(
        col("ts").between(*get_time_bounds(matched_keys, "ts", "ts"))
        & (col("origin") == "history")
    )
    store.upsert(inserts.unionByName(updates.withColumn("origin", lit("both"))))


def merge_email_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the latest pull of event pages into the event store, initializing it from the event history if needed."""
    output = output_path(spark, output)
    email_events, feed_pages = read_tables(spark, source, "email_events", "feed_pages")
    store = StoredTable(spark, output, key=["event_id"], sort_by=["ts"])
    if not store.exists():
        store.replace(email_events.distinct().withColumn("origin", lit("history")))
    pull = pulled_events(feed_pages)
    _quarantine_rejects(pull.rejects, output)
    upsert_pulled_events(store, pull.events)
    return store.read().drop("props")
