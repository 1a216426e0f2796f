"""Resolve the open and click metrics, and extract message tags from event properties."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at, when

from rosterflow.functions.columns import ColumnOrName
from rosterflow.functions.text import first_nonblank, null_if_empty
from rosterflow.operators.distinct import deduplicate_rows
from rosterflow.operators.documents import with_flat_object
from rosterflow.plans.published import read_published
from rosterflow.sources.catalog import parse_metrics, filter_metric_pages
from rosterflow.sources.pages import is_failed_request
from rosterflow.sources.tables import read_table

# Event kind -> metric name in the platform's catalog.
METRIC_NAMES = {"opened": "Opened Email", "clicked": "Clicked Email"}

# Tag -> candidate event property keys, in priority order. The trailing space occurs in the source data.
TAG_PROPERTIES = {
    "message_id": ("$message", "$attributed_message", "Message ID", "message_id"),
    "campaign_name": ("Campaign Name", "Campaign Name "),
    "url": ("URL",),
    "machine_open": ("machine_open",),
}

_UNBOUNDED_PAGE_NO = 2**63 - 1


def choose_metrics(catalog_pages: DataFrame) -> DataFrame:
    """Select one `metric_id` per `kind` from a catalog that may contain duplicate metric names.

    Pagination stops at the first page by which both names have appeared, and the last entry for each name up to
    and including that page is used. Returns no rows if any request in that range failed.
    """
    kind_by_name = create_map(
        *(lit(text) for kind, name in METRIC_NAMES.items() for text in (name, kind))
    )
    metrics = (
        parse_metrics(catalog_pages)
        .withColumn("kind", try_element_at(kind_by_name, "name"))
        .filter("kind IS NOT NULL")
    )
    failed_pages = (
        filter_metric_pages(catalog_pages)
        .filter(is_failed_request())
        .selectExpr("page_no", "'failed' AS kind")
    )
    first_pages = (
        metrics.select("page_no", "kind")
        .unionByName(failed_pages)
        .selectExpr(
            *(
                f"min(IF(kind = '{kind}', page_no, NULL)) AS {kind}"
                for kind in (*METRIC_NAMES, "failed")
            )
        )
    )
    last_page = first_pages.selectExpr(
        f"IF(opened IS NULL OR clicked IS NULL, {_UNBOUNDED_PAGE_NO}, greatest(opened, clicked)) AS last_page",
        "failed",
    ).selectExpr("IF(failed <= last_page, NULL, last_page)")
    candidates = metrics.filter(col("page_no") <= last_page.scalar())
    return candidates.groupBy("kind").agg(
        expr("max_by(metric_id, struct(page_no, position)) AS metric_id")
    )


def collect_metric_ids(catalog_pages: DataFrame) -> dict[str, str]:
    """Collect `choose_metrics` (at most two rows) so that metric ID filters can be pushed down to the event scan."""
    return dict(choose_metrics(catalog_pages).collect())


def resolve_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Resolve one metric ID for opens and one for clicks from the metric catalog."""
    return choose_metrics(read_table(spark, source, "catalog_pages"))


def opens_and_clicks(
    email_events: DataFrame, metric_ids: Mapping[str, str]
) -> DataFrame:
    """Filter to the given metrics, add `kind` and replace an empty `profile_id` with null. Does not deduplicate."""
    kind = when(col("metric_id") == metric_ids.get("opened"), "opened").otherwise(
        "clicked"
    )
    filtered = email_events.filter(col("metric_id").isin(*metric_ids.values()))
    return filtered.withColumns(
        {"kind": kind, "profile_id": null_if_empty("profile_id")}
    )


def read_events(spark: SparkSession, source: str, *tags: str) -> DataFrame:
    """Read the event history, preferring the `tag_email_events` output if the source has it with all `tags`."""
    published = read_published(spark, source, "tag_email_events")
    if published is not None and set(tags) <= set(published.columns):
        return published
    return read_table(spark, source, "email_events")


def read_opens_and_clicks(spark: SparkSession, source: str, *tags: str) -> DataFrame:
    metric_ids = collect_metric_ids(read_table(spark, source, "catalog_pages"))
    return with_tags(
        opens_and_clicks(read_events(spark, source, *tags), metric_ids), *tags
    )


def with_tags(events: DataFrame, *tags: str) -> DataFrame:
    """Add a column per tag, holding its first non-blank top-level property from `TAG_PROPERTIES`, or null."""
    if set(tags) <= set(events.columns):
        return events
    fields = ",".join(f"`{key}`:string" for tag in tags for key in TAG_PROPERTIES[tag])
    tag_columns = {
        tag: first_nonblank(*(col("_props")[key] for key in TAG_PROPERTIES[tag]))
        for tag in tags
    }
    return (
        with_flat_object(events, "props", f"struct<{fields}>", "_props")
        .withColumns(tag_columns)
        .drop("_props")
    )


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `event_id` and `columns`, and deduplicate by ID. Rows sharing an ID are identical, so any can be kept.

    Projecting first keeps the event properties out of the shuffle.
    """
    return deduplicate_rows(events.select("event_id", *columns), identity=["event_id"])


def count_events_by_kind(
    opened_alias: str = "opened", clicked_alias: str = "clicked"
) -> list[Column]:
    """Return aggregate expressions that count opens and clicks under the given aliases."""
    return [
        expr(f"count_if(kind = 'opened') AS {opened_alias}"),
        expr(f"count_if(kind = 'clicked') AS {clicked_alias}"),
    ]
