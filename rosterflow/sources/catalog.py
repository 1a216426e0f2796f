"""Parse campaigns, campaign details and the metric catalog from `catalog_pages`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rosterflow.functions.text import empty_if_null
from rosterflow.operators.ranking import first_per_key
from rosterflow.sources.pages import (
    explode_entries,
    explode_entries_with_seq,
    select_resource_pages,
    parse_pages,
)
from rosterflow.storage.scratch import materialize

_CAMPAIGN_LIST_SCHEMA = """array<struct<
    id:string,
    attributes:struct<name:string,status:string,send_time:string,created_at:string>
>>"""
_CAMPAIGN_DETAIL_SCHEMA = """struct<
    attributes:struct<send_time:string,audiences:struct<included:array<string>>>,
    relationships:struct<`campaign-messages`:struct<data:array<struct<id:string>>>>
>"""
_METRIC_LIST_SCHEMA = "array<struct<id:string,attributes:struct<name:string>>>"


def parse_campaigns(catalog_pages: DataFrame) -> DataFrame:
    """Return the first list entry per campaign and channel, with a sortable `arrival` column."""
    entries_df = explode_entries(
        parse_pages(
            catalog_pages.filter("resource = 'campaigns'"), _CAMPAIGN_LIST_SCHEMA
        )
    )
    return _deduplicate_campaigns(
        entries_df.withColumn("arrival", struct("page_no", "position")), "arrival"
    )


def parse_campaigns_with_seq(catalog_pages: DataFrame) -> DataFrame:
    """Like `parse_campaigns`, but with a per-channel sequence number `seq` instead of `arrival`."""
    parsed_df = materialize(
        parse_pages(
            select_resource_pages(catalog_pages, "campaigns"), _CAMPAIGN_LIST_SCHEMA
        ).drop("body")
    )
    return _deduplicate_campaigns(explode_entries_with_seq(parsed_df), "seq")


def _deduplicate_campaigns(entries_df: DataFrame, order_col: str) -> DataFrame:
    campaigns_df = entries_df.filter("entry.id != ''").select(
        col("resource_id").alias("channel"),
        col("entry.id").alias("campaign_id"),
        order_col,
        empty_if_null("entry.attributes.name").alias("name"),
        empty_if_null("entry.attributes.status").alias("status"),
        "entry.attributes.send_time",
        "entry.attributes.created_at",
    )
    return first_per_key(campaigns_df, ["channel", "campaign_id"], [order_col])


def parse_campaign_details(catalog_pages: DataFrame) -> DataFrame:
    """Return the raw `send_time`, included `audience_ids` and non-empty `message_ids` of each valid detail page."""
    details_df = parse_pages(
        select_resource_pages(catalog_pages.filter("page_no = 0"), "campaign"),
        _CAMPAIGN_DETAIL_SCHEMA,
    )
    return details_df.filter("verdict = 'ok'").selectExpr(
        "resource_id AS campaign_id",
        "data.attributes.send_time",
        "coalesce(data.attributes.audiences.included, array()) AS audience_ids",
        "coalesce(filter(data.relationships.`campaign-messages`.data.id, id -> id != ''), array()) AS message_ids",
    )


def filter_metric_pages(catalog_pages: DataFrame) -> DataFrame:
    return catalog_pages.filter("resource = 'metrics' AND resource_id = 'all'")


def parse_metrics(catalog_pages: DataFrame) -> DataFrame:
    """Return `page_no`, `position`, `metric_id` and `name` for metrics with an ID. Pages are not deduplicated."""
    entries_df = explode_entries(
        parse_pages(filter_metric_pages(catalog_pages), _METRIC_LIST_SCHEMA)
    )
    return entries_df.filter("entry.id != ''").selectExpr(
        "page_no",
        "position",
        "entry.id AS metric_id",
        "coalesce(entry.attributes.name, '') AS name",
    )
