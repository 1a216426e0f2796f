"""Select campaigns and derive the attribution windows and message IDs used to match their events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    expr,
    size,
    sort_array,
    when,
)

from rosterflow.functions.columns import ColumnOrName
from rosterflow.functions.text import empty_if_null, first_nonblank
from rosterflow.functions.times import attribution_window, attribution_anchor
from rosterflow.operators.joins import SideTable
from rosterflow.operators.ranking import top_n_per_key
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH
from rosterflow.sources.catalog import parse_campaign_details, parse_campaigns
from rosterflow.sources.pages import is_failed_request
from rosterflow.sources.tables import read_table


def get_sent_campaigns(
    catalog_pages: DataFrame, search: str = "", channel: str = "email"
) -> DataFrame:
    """Return the channel's sent campaigns whose name contains `search` (literal, case-sensitive match)."""
    campaigns = parse_campaigns(catalog_pages.filter(col("resource_id") == channel))
    return campaigns.filter((col("status") == "Sent") & col("name").contains(search))


def select_latest_campaigns(campaigns: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` campaigns with a 1-based `recency` rank.

    Timestamps are compared as strings, and ties preserve the source order.
    """
    if count < 0:
        raise ValueError(f"the number of campaigns must not be negative, got {count}")
    with_sort_key = campaigns.withColumn(
        "sort_key", empty_if_null(first_nonblank("send_time", "created_at"))
    )
    return top_n_per_key(
        with_sort_key, ["channel"], [desc("sort_key"), "arrival"], count, "recency"
    )


def normalize_message_ids(
    message_ids: ColumnOrName, campaign_id: ColumnOrName
) -> Column:
    """Sort and deduplicate the message IDs, falling back to the campaign ID if there are none."""
    return when(
        size(message_ids) > 0, sort_array(array_distinct(message_ids))
    ).otherwise(array(campaign_id))


def with_attribution_windows(
    campaigns: DataFrame, catalog_pages: DataFrame, as_of: datetime
) -> DataFrame:
    """Add `anchor`, `window_start`, `window_end`, `message_ids` and `audience_ids` from the campaign details."""
    start, end = attribution_window("anchor")
    return (
        campaigns.drop("send_time")
        .join(parse_campaign_details(catalog_pages), "campaign_id", "left")
        .withColumn("anchor", attribution_anchor("send_time", as_of))
        .withColumns({"window_start": start, "window_end": end})
        .withColumn("message_ids", normalize_message_ids("message_ids", "campaign_id"))
    )


def prepare_campaigns(
    campaigns: DataFrame, catalog_pages: DataFrame, as_of: datetime
) -> SideTable:
    """Enrich campaigns with attribution windows and the `detail_failed` and `events_failed` fetch flags."""
    failures = (
        catalog_pages.filter(is_failed_request())
        .groupBy(col("resource_id").alias("campaign_id"))
        .agg(
            expr("bool_or(resource = 'campaign' AND page_no = 0) AS detail_failed"),
            expr("bool_or(resource = 'campaign_events') AS events_failed"),
        )
    )
    enriched = with_attribution_windows(campaigns, catalog_pages, as_of).join(
        failures, "campaign_id", "left"
    )
    return SideTable.of(enriched.fillna(False, ["detail_failed", "events_failed"]))


def read_sent_campaigns(spark: SparkSession, source: str, as_of: datetime) -> SideTable:
    """Read and prepare all sent email campaigns."""
    catalog_pages = read_table(spark, source, "catalog_pages")
    return prepare_campaigns(get_sent_campaigns(catalog_pages), catalog_pages, as_of)


def latest_sent_campaigns(
    spark: SparkSession,
    source: str,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
) -> DataFrame:
    """Select the latest sent email campaigns whose name contains the search string."""
    latest = select_latest_campaigns(
        get_sent_campaigns(read_table(spark, source, "catalog_pages"), search), count
    )
    return latest.select("campaign_id", "recency", "name", "sort_key")


def campaign_windows(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each sent email campaign's attribution window and the message IDs that identify its events."""
    catalog_pages = read_table(spark, source, "catalog_pages")
    windows = with_attribution_windows(
        get_sent_campaigns(catalog_pages), catalog_pages, as_of
    )
    return windows.select(
        "campaign_id", "name", "anchor", "window_start", "window_end", "message_ids"
    )
