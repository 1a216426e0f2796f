"""Attribute open and click events to campaigns.

An event matches every campaign whose attribution window contains it and whose message ID or name it matches. If a
campaign has no matches for an event kind, it falls back to counting every event of that kind in its window.

Matching depends only on an event's label (`EVENT_LABEL_COLUMNS`), which millions of events can share. Distinct
labels are therefore matched to campaigns first, so each event needs only a single lookup.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
)

from rosterflow.concurrency import run_concurrently
from rosterflow.functions.text import names_overlap
from rosterflow.functions.times import WINDOW_AFTER, WINDOW_BEFORE, seconds_between
from rosterflow.operators.intervals import TimeWindows
from rosterflow.operators.joins import SideTable, attach_counts, lookup_join
from rosterflow.operators.partitioning import repartition_by_row_count
from rosterflow.plans.email.campaigns import prepare_campaigns, get_sent_campaigns
from rosterflow.plans.email.events import (
    deduplicate_events,
    collect_metric_ids,
    opens_and_clicks,
    read_events,
    with_tags,
)
from rosterflow.settings import AS_OF
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize

# `moment` is the event timestamp, bucketed so that it still falls within the same campaign windows.
EVENT_LABEL_COLUMNS = ("kind", "moment", "message_id", "campaign_name")


def match_method() -> Column:
    """Return how an event matches a campaign: `message` by message ID, else `name` by name overlap, else null."""
    matches_message_id = array_contains("message_ids", col("message_id"))
    return when(matches_message_id, "message").when(
        names_overlap("name", "campaign_name"), "name"
    )


def uses_fallback() -> Column:
    return expr("window_events > 0 AND matched_events = 0")


@dataclass(frozen=True)
class CampaignCatalog:
    """Prepared campaigns to analyze, with the metric ID for each event kind."""

    campaigns: SideTable
    metrics: Mapping[str, str]

    @classmethod
    def of(
        cls, campaigns: DataFrame, catalog_pages: DataFrame, as_of: datetime
    ) -> CampaignCatalog:
        tasks = (
            lambda: prepare_campaigns(campaigns, catalog_pages, as_of),
            lambda: collect_metric_ids(catalog_pages),
        )
        return cls(*run_concurrently(catalog_pages.sparkSession, *tasks))

    @property
    def windows(self) -> TimeWindows:
        return TimeWindows(self.campaigns, WINDOW_BEFORE + WINDOW_AFTER)

    def labelled_events(self, email_events: DataFrame, *columns: str) -> DataFrame:
        """Return deduplicated opens and clicks within the campaigns' time range.

        The result contains `event_id`, `EVENT_LABEL_COLUMNS` and the requested `columns`.
        """
        return self.label(
            self.windows.prune(email_events, "ts", "event_month"), *columns
        )

    def label(self, email_events: DataFrame, *columns: str) -> DataFrame:
        """Like `labelled_events`, but without pruning events outside the campaign windows."""
        events = opens_and_clicks(email_events, self.metrics)
        labelled = self.windows.coarsen(
            with_tags(events, "message_id", "campaign_name"), "ts", "moment"
        )
        if not events.isStreaming:
            labelled = repartition_by_row_count(labelled, events.count(), "event_id")
        return deduplicate_events(labelled, *EVENT_LABEL_COLUMNS, *columns)

    def in_windows(self, labelled_events: DataFrame) -> DataFrame:
        """Join each row to every campaign whose window contains it, adding the campaign columns and `matched_by`."""
        return self.windows.join(labelled_events, "moment").withColumn(
            "matched_by", match_method()
        )

    def matches(self, labelled_events: DataFrame) -> SideTable:
        """Return one row per distinct label and matching campaign, with `campaign_id`, `anchor` and `matched_by`."""
        pairs = self.in_windows(
            labelled_events.select(*EVENT_LABEL_COLUMNS).distinct()
        ).filter("matched_by IS NOT NULL")
        return SideTable.of(
            pairs.select(*EVENT_LABEL_COLUMNS, "campaign_id", "anchor", "matched_by")
        )

    def matched_events(self, email_events: DataFrame, *columns: str) -> DataFrame:
        """Return one row per deduplicated event and matching campaign."""
        events = materialize(self.labelled_events(email_events, *columns))
        return lookup_join(events, self.matches(events).for_join, EVENT_LABEL_COLUMNS)

    def assigned_events(self, labelled_events: DataFrame) -> DataFrame:
        """Add each event's best `campaign_id` and `matched_by` (null if unmatched), and its `candidates` count.

        Message matches take precedence over name matches. Ties are broken by latest campaign, then lowest ID.
        """
        events = materialize(labelled_events)
        matches = self.matches(events)
        best_matches = matches.rows.groupBy(*EVENT_LABEL_COLUMNS).agg(
            expr(
                "min(struct(matched_by != 'message', moment - anchor, campaign_id, matched_by)) AS best"
            ),
            expr("count(*) AS candidates"),
        )
        return lookup_join(
            events, matches.derive(best_matches).for_join, EVENT_LABEL_COLUMNS, "left"
        ).selectExpr(
            *events.columns,
            "best.campaign_id",
            "best.matched_by",
            "coalesce(candidates, 0) AS candidates",
        )

    def per_kind(self, kind_column: str = "kind") -> DataFrame:
        """Return one row per campaign and event kind that has a metric ID."""
        return self.campaigns.rows.withColumn(
            kind_column, explode(lit(list(self.metrics)).cast("array<string>"))
        )


class Attribution:
    """Events attributed to each campaign, excluding campaigns whose event request failed.

    Events are aggregated by label, profile and any `detail_columns`, and only the counts are materialized.
    """

    def __init__(
        self, catalog: CampaignCatalog, email_events: DataFrame, *detail_columns: str
    ):
        campaigns = catalog.campaigns
        valid_catalog = replace(
            catalog,
            campaigns=campaigns.derive(campaigns.rows.filter("NOT events_failed")),
        )
        self._kept = ("profile_id", *detail_columns)
        events = valid_catalog.labelled_events(
            email_events, *(name for name in self._kept if name != "event_id")
        )
        if "event_id" in detail_columns:
            # Events are already deduplicated; grouping again would hold two more copies of each in memory.
            event_counts = events.withColumn("events", lit(1).cast("long"))
        else:
            event_counts = events.groupBy(*EVENT_LABEL_COLUMNS, *self._kept).agg(
                count("*").alias("events")
            )
        self._tallies = materialize(event_counts)
        self._matches = valid_catalog.matches(self._tallies)
        # Compute this before dropping events without a profile: a single anonymous match disables the fallback.
        matched_kinds = self._matches.rows.selectExpr(
            "campaign_id", "kind AS lacking"
        ).distinct()
        unmatched = valid_catalog.per_kind("lacking").join(
            matched_kinds, ["campaign_id", "lacking"], "left_anti"
        )
        self._fallback_windows = replace(
            valid_catalog.windows,
            table=valid_catalog.campaigns.derive(unmatched, growth=2),
        )

    def fallback_tallies(self) -> DataFrame:
        event_counts = self._fallback_windows.join(
            self._tallies, "moment", expr("kind = lacking")
        )
        return event_counts.selectExpr(
            "campaign_id", "kind", *self._kept, "'fallback' AS matched_by", "events"
        )

    def tallies(self) -> DataFrame:
        """Return `events` counts by campaign, excluding null profiles; `matched_by` is message, name or fallback."""
        fallback = self.fallback_tallies()
        matched = lookup_join(
            self._tallies, self._matches.for_join, EVENT_LABEL_COLUMNS
        ).select(*fallback.columns)
        return matched.unionByName(fallback).filter("profile_id IS NOT NULL")

    def per_profile(self) -> DataFrame:
        return (
            self.tallies()
            .groupBy("campaign_id", "profile_id")
            .agg(*sum_events_by_kind())
        )


def sum_events_by_kind(
    opened: str = "opened", clicked: str = "clicked"
) -> list[Column]:
    """Return aggregate expressions that sum `events` for each kind, using the given aliases."""
    aliases = {"opened": opened, "clicked": clicked}
    return [
        expr(f"sum(IF(kind = '{kind}', events, 0)) AS {alias}")
        for kind, alias in aliases.items()
    ]


def read_catalog_and_events(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> tuple[CampaignCatalog, DataFrame]:
    """Read the catalog of all sent email campaigns and the event history."""
    catalog_pages = read_table(spark, source, "catalog_pages")
    return CampaignCatalog.of(
        get_sent_campaigns(catalog_pages), catalog_pages, as_of
    ), read_events(spark, source)


def event_campaign_matches(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Join opens and clicks to every sent campaign that matches on attribution window and on message ID or name."""
    catalog, email_events = read_catalog_and_events(spark, source, as_of)
    return catalog.matched_events(email_events).select(
        "campaign_id", "event_id", "kind", "matched_by"
    )


def attribution_match_counts(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count in-window and matched events per campaign and kind, flagging where the fallback inflates the counts."""
    catalog, email_events = read_catalog_and_events(spark, source, as_of)
    counts = (
        catalog.in_windows(
            catalog.labelled_events(email_events).groupBy(*EVENT_LABEL_COLUMNS).count()
        )
        .groupBy("campaign_id", "kind")
        .agg(
            expr("sum(count) AS window_events"),
            expr("sum(IF(matched_by IS NULL, 0, count)) AS matched_events"),
        )
    )
    campaign_kinds = catalog.per_kind().select("campaign_id", "kind")
    return attach_counts(campaign_kinds, counts, ["campaign_id", "kind"]).withColumn(
        "uses_fallback", uses_fallback()
    )


def campaign_profile_engagement(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count attributed opens and clicks per sent campaign and profile, including non-recipients."""
    return Attribution(*read_catalog_and_events(spark, source, as_of)).per_profile()


def single_campaign_attribution(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each open and click to at most one campaign, and count the candidates the reports attribute it to."""
    catalog, email_events = read_catalog_and_events(spark, source, as_of)
    assigned = catalog.assigned_events(catalog.label(email_events))
    return assigned.select(
        "event_id", "kind", "campaign_id", "matched_by", "candidates"
    )


def approx_open_delay_quantiles(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the delay between a campaign's send and its matching opens.

    Each estimate is an observed delay with a relative rank error of at most about 1 / `accuracy`.
    """
    catalog, email_events = read_catalog_and_events(spark, source, as_of)
    opens = catalog.matched_events(
        email_events.filter(col("metric_id") == catalog.metrics.get("opened")), "ts"
    )
    delay_quantiles = percentile_approx(
        seconds_between("anchor", "ts"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        opens.groupBy("campaign_id")
        .agg(count("*").alias("opens"), delay_quantiles.alias("at"))
        .selectExpr(
            "campaign_id",
            "opens",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )
