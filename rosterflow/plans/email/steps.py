"""Intermediate tables of the engagement report, for tracing how a recipient's metrics were derived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.email.attribution import Attribution, read_catalog_and_events
from rosterflow.plans.email.audiences import RecipientResolver, read_campaign_audiences
from rosterflow.plans.email.engagement import (
    build_latest_catalog,
    read_all_engagement,
    sum_per_email,
)
from rosterflow.plans.email.events import read_events
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH
from rosterflow.sources.tables import read_table


def report_window_events(
    spark: SparkSession,
    source: str,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List every open and click in the attribution windows of the report's campaigns, with its match method if any."""
    catalog = build_latest_catalog(
        read_table(spark, source, "catalog_pages"), count, search, as_of
    )
    events = catalog.in_windows(
        catalog.labelled_events(read_events(spark, source), "profile_id", "ts")
    )
    return events.select(
        "campaign_id", "event_id", "kind", "profile_id", "ts", "matched_by"
    )


def attributed_events(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the opens and clicks attributed to each sent campaign, with the match method: message, name or fallback."""
    events = Attribution(
        *read_catalog_and_events(spark, source, as_of), "event_id", "ts"
    ).tallies()
    return events.select(
        "campaign_id", "event_id", "kind", "profile_id", "ts", "matched_by"
    )


def credited_engagement(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the email address credited with each active recipient profile's opens and clicks, per sent campaign."""
    return read_all_engagement(spark, source, as_of).credited()


def email_totals(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum the opens and clicks of each active recipient over all sent campaigns."""
    return sum_per_email(read_all_engagement(spark, source, as_of).credited())


def credited_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return the single credited email address for each recipient profile in each sent campaign."""
    recipients = RecipientResolver(
        read_campaign_audiences(spark, source)
    ).per_campaign()
    return recipients.filter("credited").select("campaign_id", "profile_id", "email")


def mailed_emails(spark: SparkSession, source: str) -> DataFrame:
    """List every email address targeted by a sent campaign, with the audiences that included it."""
    return (
        read_campaign_audiences(spark, source)
        .emails()
        .selectExpr("email", "sort_array(audiences) AS audiences")
    )
