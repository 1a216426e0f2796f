"""Parse audience members and newly pulled events from `feed_pages`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rosterflow.functions.times import event_time
from rosterflow.operators.ranking import first_per_key
from rosterflow.sources.pages import (
    explode_entries,
    explode_entries_with_seq,
    select_resource_pages,
    parse_pages,
)
from rosterflow.storage.scratch import materialize

AUDIENCE_KINDS = ("segment", "list")

_MEMBER_LIST_SCHEMA = "array<struct<id:string,attributes:struct<email:string>>>"
_EVENT_LIST_SCHEMA = """array<struct<
    id:string,
    attributes:struct<datetime:string,event_properties:string>,
    relationships:struct<profile:struct<data:struct<id:string>>>
>>"""


def parse_audience_pages(feed_pages: DataFrame) -> DataFrame:
    """Parse all segment and list pages, keeping invalid pages in the result."""
    return parse_pages(
        select_resource_pages(feed_pages, *AUDIENCE_KINDS), _MEMBER_LIST_SCHEMA
    ).drop("body")


def parse_audience_members(feed_pages: DataFrame) -> DataFrame:
    """Return `audience_id`, `kind`, a sortable `arrival`, and the raw `profile_id` and `email` per member entry."""
    return _select_member_columns(
        explode_entries(parse_audience_pages(feed_pages)),
        "struct(page_no, position) AS arrival",
    )


def extract_members_with_seq(parsed_pages: DataFrame) -> DataFrame:
    """Like `parse_audience_members`, but with a sequence number `seq` instead of `arrival`.

    Expects the materialized output of `parse_audience_pages`.
    """
    return _select_member_columns(explode_entries_with_seq(parsed_pages), "seq")


def _select_member_columns(entries_df: DataFrame, order_expr: str) -> DataFrame:
    return entries_df.selectExpr(
        "resource_id AS audience_id",
        "resource AS kind",
        order_expr,
        "entry.id AS profile_id",
        "entry.attributes.email",
    )


class EventPull(NamedTuple):
    """A pull of event pages, split into valid events and rejected records.

    `events` is deduplicated by event ID, keeping the first valid entry and its source position as `arrival`.
    `rejects` has one row per invalid page (`position` is null) or entry, with a `reason` and the rejected `content`.
    """

    events: DataFrame
    rejects: DataFrame


def validate_event_entries(event_pages: DataFrame) -> DataFrame:
    """Return one row per entry or invalid page, with `reason` and `content` set on rows that fail validation."""
    reject_reason_sql = """CASE WHEN verdict != 'ok' THEN verdict
                     WHEN coalesce(entry.id, '') = '' THEN 'missing_id'
                     WHEN ts IS NULL THEN 'bad_time' END"""
    return (
        parse_pages(event_pages, _EVENT_LIST_SCHEMA, objects=["event_properties"])
        .withColumn("body", expr("IF(verdict = 'ok', NULL, body)"))
        .selectExpr(
            "resource_id",
            "page_no",
            "verdict",
            "body",
            "posexplode_outer(data) AS (position, entry)",
        )
        .filter("verdict != 'ok' OR position IS NOT NULL")
        .withColumn("ts", event_time("entry.attributes.datetime"))
        .withColumns(
            {
                "props": col("entry.attributes.event_properties"),
                "reason": expr(reject_reason_sql),
            }
        )
        .selectExpr(
            "entry.id AS event_id",
            "resource_id AS metric_id",
            "entry.relationships.profile.data.id AS profile_id",
            "ts",
            "props",
            "coalesce(array_size(array_distinct(json_object_keys(props))), 0) AS property_count",
            "struct(resource_id, page_no, position) AS arrival",
            "reason",
            "IF(reason IS NULL, NULL, coalesce(to_json(entry), body)) AS content",
        )
    )


def pulled_events(feed_pages: DataFrame) -> EventPull:
    """Flatten event pages into deduplicated events and rejects, parsing the pages once for both outputs."""
    valid_df, rejected_df = split_valid_and_rejected(
        materialize(validate_event_entries(select_resource_pages(feed_pages, "events")))
    )
    return EventPull(first_per_key(valid_df, ["event_id"], ["arrival"]), rejected_df)


def split_valid_and_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_event_entries` into valid and rejected rows."""
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "arrival.*", "reason", "content"
    )
    return validated_df.filter("reason IS NULL").drop("reason", "content"), rejected_df
