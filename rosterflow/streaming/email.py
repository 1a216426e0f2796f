"""Streaming tables built from the email platform's event pages and events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from rosterflow.functions.text import null_if_empty
from rosterflow.functions.times import calendar_date, time_bucket
from rosterflow.operators.days import build_date_pruning_filter
from rosterflow.operators.distinct import (
    StateExpiry,
    streaming_count_distinct,
    deduplicate_rows,
)
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.running import OrderedGroups, number_sessions
from rosterflow.plans.email.attribution import sum_events_by_kind
from rosterflow.plans.email.audiences import CampaignAudiences, RecipientResolver
from rosterflow.plans.email.engagement import build_latest_catalog, fill_missing_counts
from rosterflow.plans.email.events import (
    count_events_by_kind,
    collect_metric_ids,
    opens_and_clicks,
)
from rosterflow.plans.email.loading import quarantine_path
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH
from rosterflow.sinks.tables import DELETED_COLUMN, StoredTable
from rosterflow.sources.feeds import validate_event_entries, split_valid_and_rejected
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize
from rosterflow.streaming.base import LiveTable

# Fallback attribution is enabled or disabled per campaign and event kind.
_CAMPAIGN_KIND_KEY = ["campaign_id", "kind"]

_SESSION_COLUMNS = ["profile_id", "started_at", "ended_at"]

# Date columns stored alongside the session timestamps to enable data skipping.
_SESSION_DAY_COLUMNS = {"first_day": "started_at", "last_day": "ended_at"}


class EventIngest(LiveTable):
    """Ingest event pages as they arrive, deduplicating by event ID and keeping the first valid entry."""

    follows = "feed_pages"
    columns = (
        "event_id string, metric_id string, profile_id string, ts timestamp_ntz, props string, property_count int, "
        "arrival struct<resource_id:string,page_no:bigint,position:int>"
    )
    key = ("event_id",)

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        self.quarantine = StoredTable(
            spark, quarantine_path(output), ["resource_id", "page_no", "position"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate events in keyed state so that batches never read the table. Rejects are keyed by `arrival`."""
        entries_df = validate_event_entries(stream_df.filter("resource = 'events'"))
        dedup_keys = map(
            expr,
            (
                "IF(reason IS NULL, event_id, NULL) AS valid",
                "IF(reason IS NULL, NULL, arrival) AS bad",
            ),
        )
        first_entry = F.min(struct("arrival", *entries_df.drop("arrival").columns))
        return (
            entries_df.groupBy(*dedup_keys)
            .agg(first_entry.alias("first"))
            .select(*(f"first.{name}" for name in entries_df.columns))
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        valid_df, rejected_df = split_valid_and_rejected(self.settle(batch_df))
        self.quarantine.upsert(rejected_df)
        return valid_df


class DailyEmailActivity(LiveTable):
    """Maintain event, reader and anonymous event counts per day and metric, handling duplicate and late events."""

    follows = "email_events"
    columns = "event_day date, metric_id string, event_count bigint, readers bigint, anonymous bigint"
    key = ("event_day", "metric_id")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        max_late_days: int | None = None,
    ):
        super().__init__(spark, source, output)
        self._expiry = StateExpiry("event_day", max_late_days)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_id = col("event_id")
        profile_id = null_if_empty("profile_id")
        distinct_exprs = {
            "event_count": event_id,
            "readers": profile_id,
            "anonymous": when(profile_id.isNull(), event_id),
        }
        events_df = stream_df.withColumn("event_day", calendar_date("ts"))
        return streaming_count_distinct(
            events_df, self.key, distinct_exprs, self._expiry
        )


class ReadingSessions(LiveTable):
    """Sessionize each reader's opens and clicks. A late event can merge two existing sessions.

    Spark's session windows emit a session only after the watermark closes it. This class instead merges each batch
    with nearby stored sessions and deletes the superseded ones in the same commit. For a late event, only sessions
    around its event date are read, not all sessions since that date.
    """

    follows = "email_events"
    columns = "profile_id string, started_at timestamp_ntz, ended_at timestamp_ntz, opens bigint, clicks bigint"
    key = (*_SESSION_COLUMNS, *_SESSION_DAY_COLUMNS)
    sort_by = ("ended_at",)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        gap_minutes: int = 30,
        max_late_days: int | None = None,
    ):
        super().__init__(spark, source, output)
        self._gap = timedelta(minutes=gap_minutes)
        self._expiry = StateExpiry("ts", max_late_days)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = opens_and_clicks(
            stream_df,
            collect_metric_ids(read_table(self.spark, self.source, "catalog_pages")),
        )
        profile_events_df = events_df.filter("profile_id IS NOT NULL").select(
            "event_id", "profile_id", "kind", "ts"
        )
        return deduplicate_rows(profile_events_df, ["event_id"], self._expiry)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        events_df = self.settle(batch_df)
        # Events in the same gap-sized time bucket share a session, so pre-aggregate to limit the rows per reader.
        partial_sessions_df = (
            events_df.groupBy("profile_id", time_bucket("ts", self._gap).alias("slot"))
            .agg(
                expr("min(ts) AS started_at"),
                expr("max(ts) AS ended_at"),
                *count_events_by_kind("opens", "clicks"),
            )
            .selectExpr(*_SESSION_COLUMNS, "opens", "clicks", "false AS stored")
        )
        intervals_df = partial_sessions_df.unionByName(
            self._sessions_near(events_df).withColumn("stored", lit(True))
        )
        ordered_groups = OrderedGroups.unsliced(
            intervals_df, ["profile_id"], ["started_at", "stored"]
        )
        sessionized_df = materialize(
            number_sessions(ordered_groups, "ended_at", self._gap).drop("previous_end")
        )
        merged_df = sessionized_df.groupBy("profile_id", "session_no").agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(opens) AS opens"),
            expr("sum(clicks) AS clicks"),
            expr("bool_and(stored) AS stored"),
        )
        superseded_df = sessionized_df.filter("stored").join(
            merged_df, _SESSION_COLUMNS, "left_anti"
        )
        changes_df = merged_df.filter("NOT stored").unionByName(superseded_df)
        date_columns = {
            name: calendar_date(timestamp_col)
            for name, timestamp_col in _SESSION_DAY_COLUMNS.items()
        }
        return (
            changes_df.drop("session_no")
            .withColumns(date_columns)
            .withColumnRenamed("stored", DELETED_COLUMN)
        )

    def read(self) -> DataFrame:
        return super().read().drop(*_SESSION_DAY_COLUMNS)

    def _sessions_near(self, events_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return self.read()
        gap = lit(self._gap)
        time_bounds = [
            (F.min("ts") - gap).alias("earliest"),
            (F.max("ts") + gap).alias("latest"),
        ]
        time_ranges = SideTable.of(events_df.groupBy("profile_id").agg(*time_bounds))
        stored_sessions_df = self.table.read(
            only=time_ranges.derive(time_ranges.rows.select("profile_id"))
        )
        pruned_df = stored_sessions_df.filter(
            build_date_pruning_filter(events_df, "ts", self._gap, *_SESSION_DAY_COLUMNS)
        )
        overlapping_df = lookup_join(
            pruned_df, time_ranges.for_join, "profile_id"
        ).filter("ended_at >= earliest AND started_at <= latest")
        return overlapping_df.drop("earliest", "latest", *_SESSION_DAY_COLUMNS)


class LiveCampaignEngagement(LiveTable):
    """Maintain the recipient engagement report, retracting fallback counts once a matching event arrives.

    Both in-window and matched event counts are stored per campaign, event kind and profile. Each batch upserts only
    the affected email addresses. Only the batch with a campaign's first match recomputes totals for all its readers.
    """

    follows = "email_events"
    columns = "email string, opened bigint, clicked bigint"
    key = ("email",)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        count: int = CAMPAIGN_COUNT,
        search: str = CAMPAIGN_SEARCH,
        as_of: datetime = AS_OF,
    ):
        super().__init__(spark, source, output)
        self._catalog = build_latest_catalog(
            read_table(spark, source, "catalog_pages"), count, search, as_of
        )
        audiences = CampaignAudiences(
            self._catalog.campaigns, read_table(spark, source, "feed_pages")
        )
        self._recipients = RecipientResolver(audiences)
        self._emails = materialize(audiences.emails().select("email"))
        self._tallies = StoredTable(
            spark, f"{output}/tallies", ["email", "campaign_id", "kind", "profile_id"]
        )
        self._matched = StoredTable(spark, f"{output}/matched", _CAMPAIGN_KIND_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        campaign_events_df = self._catalog.in_windows(
            self._catalog.labelled_events(stream_df, "profile_id")
        ).filter("NOT events_failed")
        return campaign_events_df.groupBy(*_CAMPAIGN_KIND_KEY, "profile_id").agg(
            expr("count(*) AS in_window"), expr("count(matched_by) AS matched")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the intermediate tables, then commit the report. All steps before that commit are idempotent."""
        batch_df = self.settle(batch_df)
        recipient_counts_df = materialize(self._recipients.credit(batch_df))
        self._tallies.upsert(recipient_counts_df)
        first_matches_df = (
            batch_df.filter("matched > 0").select(*_CAMPAIGN_KIND_KEY).distinct()
        )
        first_matches_df = materialize(
            first_matches_df.join(
                self._matched_pairs(), _CAMPAIGN_KIND_KEY, "left_anti"
            )
        )
        if not first_matches_df.isEmpty():
            self._matched.upsert(
                first_matches_df.withColumn("since", lit(batch_id).cast("long")),
                progress=batch_id,
            )

        affected_emails_df = recipient_counts_df.select("email")
        if self._matched.has_reached(batch_id):
            newly_matched_df = self._matched_pairs().filter(col("since") == batch_id)
            affected_emails_df = affected_emails_df.union(
                self._tallies.read()
                .join(newly_matched_df, _CAMPAIGN_KIND_KEY, "left_semi")
                .select("email")
            )
        totals_df = self._totals(
            self._tallies.read(only=SideTable.of(affected_emails_df.distinct()))
        )
        if self.table.exists():
            self.table.upsert(totals_df, progress=batch_id)
        else:
            self.table.replace(
                fill_missing_counts(self._emails, totals_df), progress=batch_id
            )

    def read(self) -> DataFrame:
        """Read the report, or return all recipients with zero counts if no batch has been committed yet."""
        return (
            self.table.read()
            if self.table.exists()
            else fill_missing_counts(self._emails, super().read())
        )

    def _matched_pairs(self) -> DataFrame:
        """Return the (campaign, kind) pairs with fallback disabled. `since` is the batch ID of the first match."""
        matched_pairs_df = self._matched.read_or_empty(
            StructType.fromDDL("campaign_id string, kind string, since bigint")
        )
        return self._catalog.campaigns.derive(matched_pairs_df, growth=2).for_join

    def _totals(self, counts_df: DataFrame) -> DataFrame:
        joined_df = counts_df.join(self._matched_pairs(), _CAMPAIGN_KIND_KEY, "left")
        attributed_count = expr("IF(since IS NULL, in_window, matched)")
        return (
            joined_df.withColumn("events", attributed_count)
            .groupBy("email")
            .agg(*sum_events_by_kind())
        )
