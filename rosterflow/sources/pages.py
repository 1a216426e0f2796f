"""Parse the email platform's stored API responses: one row per request, with request metadata and the JSON body.

A page is valid if its HTTP status is 200 and its body is a well-formed JSON object. Its entries are the elements
of `data`, with arrival order defined by page number and position. No partial data is recovered from invalid pages.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rosterflow.operators.documents import with_nested_object
from rosterflow.operators.joins import SideTable
from rosterflow.operators.running import with_running_sum
from rosterflow.storage.scratch import materialize

PAGE_KEY = ["resource", "resource_id", "page_no"]
HTTP_OK = 200
HTTP_NOT_FOUND = 404


def is_failed_request() -> Column:
    return col("http_status") != HTTP_OK


def select_resource_pages(pages: DataFrame, *resources: str) -> DataFrame:
    """Filter pages to the given resources and deduplicate them. The shuffle also balances the parsing workload."""
    return pages.filter(col("resource").isin(*resources)).dropDuplicates(PAGE_KEY)


def parse_pages(
    pages: DataFrame, data_schema: str, objects: Collection[str] = ()
) -> DataFrame:
    """Add `data`, parsed with `data_schema`, and a `verdict` status: ok, not_found, http_error or unreadable.

    Fields listed in `objects` are kept as JSON strings.
    """
    body = when(~is_failed_request(), col("body"))
    parsed_df = with_nested_object(
        pages, body, f"struct<data:{data_schema}>", "_page", objects
    )
    page_status = (
        when(col("http_status") == HTTP_NOT_FOUND, "not_found")
        .when(is_failed_request(), "http_error")
        .when(col("_page").isNull(), "unreadable")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {"data": col("_page.data"), "verdict": page_status}
    ).drop("_page")


def explode_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `entry`, with the page key and the entry's `position` in the page."""
    return parsed_pages.selectExpr(*PAGE_KEY, "posexplode(data) AS (position, entry)")


def explode_entries_with_seq(parsed_pages: DataFrame) -> DataFrame:
    """Like `explode_entries`, plus `seq`, a 0-based sequence number per resource ID in arrival order.

    Uses a running sum of page sizes to avoid sorting the entries. `parsed_pages` should be materialized.
    """
    page_sizes_df = materialize(
        parsed_pages.selectExpr(*PAGE_KEY, "size(data) AS size").filter("size > 0")
    )
    running_totals_df = with_running_sum(
        page_sizes_df, ["resource", "resource_id"], ["page_no"], "size", "through"
    )
    page_offsets = SideTable.of(
        running_totals_df.selectExpr(*PAGE_KEY, "through - size AS first")
    )
    return (
        parsed_pages.join(page_offsets.for_join, PAGE_KEY)
        .selectExpr(*PAGE_KEY, "first", "posexplode(data) AS (position, entry)")
        .selectExpr(*PAGE_KEY, "position", "entry", "first + position AS seq")
    )
