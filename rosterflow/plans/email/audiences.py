"""Resolve audiences (segments or lists) and expand them into campaign recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    min_by,
    sort_array,
    when,
)

from rosterflow.functions.columns import ColumnOrName
from rosterflow.functions.text import normalize_email
from rosterflow.operators.joins import SideTable, attach_counts, lookup_join
from rosterflow.operators.overlap import count_shared_holders
from rosterflow.operators.ranking import with_global_row_number
from rosterflow.plans.email.campaigns import read_sent_campaigns
from rosterflow.settings import AS_OF
from rosterflow.sources.feeds import AUDIENCE_KINDS, parse_audience_members
from rosterflow.sources.pages import HTTP_NOT_FOUND, is_failed_request
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize

_CREDITED_CONDITION = "profile_id != '' AND coalesce(try_element_at(winners, campaign_id) = raw_email, true)"


def get_audience_fetch_outcomes(feed_pages: DataFrame) -> DataFrame:
    """Return the `kind` to read and its `outcome` (ok, failed or missing) per `audience_id`, using only page statuses.

    Falls back to the list only if the segment does not exist, not if it is empty or its fetch failed.
    """
    first_error = min_by("http_status", when(is_failed_request(), col("page_no")))
    outcome = (
        when(first_error.isNull(), "ok")
        .when(first_error == HTTP_NOT_FOUND, "missing")
        .otherwise("failed")
    )
    return (
        feed_pages.filter(col("resource").isin(*AUDIENCE_KINDS))
        .groupBy(col("resource_id").alias("audience_id"), col("resource").alias("kind"))
        .agg(outcome.alias("outcome"))
        .groupBy("audience_id")
        .agg(
            expr(
                "min_by(struct(kind, outcome), struct(outcome = 'missing', kind != 'segment')) AS taken"
            )
        )
        .selectExpr(
            "audience_id",
            "IF(taken.outcome = 'missing', NULL, taken.kind) AS kind",
            "taken.outcome",
        )
    )


def get_members_for_audiences(audiences: SideTable, feed_pages: DataFrame) -> DataFrame:
    """Return the members of the given `audience_id` and `kind` pairs without parsing other audiences' pages."""
    resource_keys = audiences.derive(
        audiences.rows.selectExpr("kind AS resource", "audience_id AS resource_id")
    )
    return parse_audience_members(
        feed_pages.join(
            resource_keys.for_join, ["resource", "resource_id"], "left_semi"
        )
    )


def count_by_audience_set(members: DataFrame) -> DataFrame:
    """Return the member `count` for each distinct set of `audiences`."""
    return members.groupBy(sort_array("audiences").alias("audiences")).count()


class CampaignAudiences:
    """Audience membership for a set of campaigns, each with a `campaign_id` and `audience_ids`.

    Many campaigns share a few audiences, so members are deduplicated once, each with its set of `audiences`,
    and expanded to one row per campaign only at the end, without a shuffle.
    """

    def __init__(self, campaigns: SideTable, feed_pages: DataFrame):
        self._included = SideTable.of(
            campaigns.rows.selectExpr(
                "campaign_id",
                "audience_ids",
                "posexplode(audience_ids) AS (place, audience_id)",
            )
            .join(get_audience_fetch_outcomes(feed_pages), "audience_id")
            .selectExpr(
                "campaign_id",
                "audience_id",
                "kind",
                "place",
                "array_compact(slice(audience_ids, 1, place)) AS earlier_audiences",
                "bool_or(outcome = 'failed') OVER (PARTITION BY campaign_id) AS skipped",
            )
        )
        self.audiences = self._included.derive(
            self._included.rows.filter("NOT skipped")
        )
        members = get_members_for_audiences(self.audiences, feed_pages).filter(
            "email != ''"
        )
        self.listings = materialize(
            members.selectExpr(
                "audience_id",
                "arrival",
                "coalesce(profile_id, '') AS profile_id",
                "email AS raw_email",
            )
        )

    def skipped_campaigns(self) -> DataFrame:
        """Return the campaigns that have no recipients because one of their audiences could not be fetched."""
        return self._included.rows.filter("skipped").select("campaign_id").distinct()

    def people(self, *key_columns: ColumnOrName) -> DataFrame:
        """Group `listings` by `key_columns` and collect the set of `audiences` for each key."""
        return self.listings.groupBy(*key_columns).agg(
            collect_set("audience_id").alias("audiences")
        )

    def emails(self) -> DataFrame:
        return self.people(normalize_email("raw_email").alias("email"))

    def per_campaign(self, members: DataFrame) -> DataFrame:
        """Emit each row once per `campaign_id` that includes any of its `audiences`, keeping only the first match."""
        return (
            members.withColumn("audience_id", explode("audiences"))
            .join(self.audiences.for_join, "audience_id")
            .filter("NOT arrays_overlap(audiences, earlier_audiences)")
            .select("campaign_id", *members.columns)
        )

    def reach(self, members: DataFrame, alias: str) -> DataFrame:
        """Count the members each `campaign_id` reaches, pre-aggregating by audience set."""
        return (
            self.per_campaign(count_by_audience_set(members))
            .groupBy("campaign_id")
            .agg(F.sum("count").alias(alias))
        )

    def where_reached(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `campaign_id` includes at least one of their `audiences`."""
        campaign_audiences = self.audiences.for_join.selectExpr(
            "campaign_id AS sender", "audience_id"
        )
        join_condition = expr(
            "campaign_id = sender AND array_contains(audiences, audience_id)"
        )
        return df.join(campaign_audiences, join_condition, "left_semi")


class RecipientResolver:
    """Resolve which email address a profile's events are attributed to in each campaign.

    If a profile has multiple emails, the one whose first occurrence comes last is used. Nothing else depends on
    ordering, so it is computed only for these few profiles.
    """

    def __init__(self, audiences: CampaignAudiences):
        self.mailing = audiences
        addresses = audiences.people("profile_id", "raw_email").withColumn(
            "email", normalize_email("raw_email")
        )
        self._addresses = materialize(
            lookup_join(addresses, self._winners(), "profile_id", "left")
        )

    def _winners(self) -> DataFrame:
        """Build a `winners` map from campaign ID to credited email for each profile with multiple emails."""
        memberships = self.mailing.listings.filter("profile_id != ''")
        conflict_flags = memberships.groupBy("profile_id").agg(
            expr("min(raw_email) != max(raw_email) AS several")
        )
        return (
            lookup_join(
                memberships, conflict_flags.filter("several"), "profile_id", "left_semi"
            )
            .join(self.mailing.audiences.for_join, "audience_id")
            .groupBy("campaign_id", "profile_id", "raw_email")
            .agg(expr("min(struct(place, arrival)) AS first_listed"))
            .groupBy("campaign_id", "profile_id")
            .agg(expr("max_by(raw_email, first_listed) AS winner"))
            .groupBy("profile_id")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(campaign_id, winner))) AS winners"
                )
            )
        )

    def per_campaign(self) -> DataFrame:
        """Return each campaign's distinct profile and raw email pairs, flagging the `credited` email."""
        return self.mailing.per_campaign(self._addresses).selectExpr(
            "campaign_id",
            "profile_id",
            "raw_email",
            "email",
            f"{_CREDITED_CONDITION} AS credited",
        )

    def counts(self) -> DataFrame:
        """Count each campaign's `recipients` as distinct profile and raw email pairs."""
        return self.mailing.reach(self._addresses, "recipients")

    def profiles(self) -> DataFrame:
        """Return every `profile_id` and `email` pair, whether or not the email is credited."""
        return self._addresses.filter("profile_id != ''").select("profile_id", "email")

    def credit(self, df: DataFrame) -> DataFrame:
        """Add the credited `email` for each row's `campaign_id` and `profile_id`, dropping non-recipients."""
        with_email = df.join(self._addresses, "profile_id").filter(_CREDITED_CONDITION)
        return self.mailing.where_reached(with_email).select(*df.columns, "email")


def read_campaign_audiences(spark: SparkSession, source: str) -> CampaignAudiences:
    """Read the audiences of all sent email campaigns."""
    return CampaignAudiences(
        read_sent_campaigns(spark, source, AS_OF),
        read_table(spark, source, "feed_pages"),
    )


def resolve_audiences(spark: SparkSession, source: str) -> DataFrame:
    """Classify each audience as a segment or a list, distinguishing missing, empty and failed audiences."""
    feed_pages = read_table(spark, source, "feed_pages")
    outcomes = SideTable.of(get_audience_fetch_outcomes(feed_pages))
    members = get_members_for_audiences(
        outcomes.derive(outcomes.rows.filter("outcome = 'ok'")), feed_pages
    )
    member_counts = members.groupBy("audience_id").agg(count("*").alias("members"))
    return attach_counts(outcomes.rows, member_counts, "audience_id")


def campaign_recipients(spark: SparkSession, source: str) -> DataFrame:
    """Expand every sent email campaign into its recipients, flagging the email credited with each profile's events."""
    return RecipientResolver(read_campaign_audiences(spark, source)).per_campaign()


def audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shared email count and Jaccard index for each pair of audiences."""
    feed_pages = read_table(spark, source, "feed_pages")
    valid_audiences = get_audience_fetch_outcomes(feed_pages).filter("outcome = 'ok'")
    audiences = SideTable.of(
        with_global_row_number(valid_audiences, ["audience_id"], "item", start=0)
    )
    members = (
        get_members_for_audiences(audiences, feed_pages)
        .filter("email != ''")
        .join(audiences.for_join, "audience_id")
    )
    overlaps = materialize(
        count_shared_holders(
            members.withColumn("email", normalize_email("email")), "email", "item"
        )
    )

    audience_sizes = overlaps.filter("item_a = item_b").selectExpr(
        "item_a AS item", "shared AS size"
    )
    with_size = attach_counts(audiences.rows, audience_sizes, "item")
    a, b = (
        with_size.selectExpr(
            f"item AS item_{s}", f"audience_id AS audience_{s}", f"size AS size_{s}"
        )
        for s in "ab"
    )
    pairs = (
        b.filter("item_b > 0")
        .withColumn("item_a", expr("explode(sequence(0, item_b - 1))"))
        .join(a, "item_a")
    )
    return (
        attach_counts(pairs, overlaps, ["item_a", "item_b"])
        .select("audience_a", "audience_b", "size_a", "size_b", "shared")
        .withColumn("jaccard", expr("try_divide(shared, size_a + size_b - shared)"))
    )
