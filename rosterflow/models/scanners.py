"""Email scanner detection for partner school mailboxes, trained on manual staff reviews.

These scanners generate no more events than people do, and the platform flags fewer than half of them. Detection relies
on timing: they open email on delivery, click links within seconds, or run at the same time every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    expr,
    hypot,
    lit,
    sin,
    when,
)

from rosterflow.functions.times import time_of_day_angle, seconds_between
from rosterflow.models.fitting import fit_and_score_random_forest
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.running import with_previous_row
from rosterflow.plans.email.attribution import CampaignCatalog
from rosterflow.plans.email.campaigns import get_sent_campaigns
from rosterflow.plans.email.events import with_tags
from rosterflow.settings import AS_OF
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

# Thresholds for send-to-delivery latency, a reaction too fast for a human, and the inactivity gap that ends a session.
DELIVERY_SECONDS = 600
FAST_REACTION_SECONDS = 5
SESSION_GAP_SECONDS = 1800


def scanner_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each profile that opens or clicks partner email is a scanner.

    The `scanner` label is the verdict of the profile's latest conclusive staff review, or null if there is none.
    `held_out` profiles are used only for evaluation. Events are deduplicated, and those without a profile are dropped.
    """
    catalog_pages, events, reviews = read_tables(
        spark, source, "catalog_pages", "partner_events", "profile_reviews"
    )
    profile_features = build_engagement_features(
        CampaignCatalog.of(get_sent_campaigns(catalog_pages), catalog_pages, AS_OF),
        events,
    )
    conclusive_reviews = reviews.filter("verdict IN ('person', 'scanner')")
    labels = conclusive_reviews.groupBy("profile_id").agg(
        expr("max_by(verdict = 'scanner', review_id) AS scanner")
    )
    features = list(map(col, profile_features.drop("profile_id").columns))
    examples = profile_features.join(labels, "profile_id", "left")
    scored = fit_and_score_random_forest(
        examples, features, "scanner", "scanner_score", split_by="profile_id"
    )
    return scored.select("profile_id", "events", "scanner_score", "scanner", "held_out")


def build_engagement_features(catalog: CampaignCatalog, events: DataFrame) -> DataFrame:
    """Aggregate opens and clicks per `profile_id` into event counts, session counts and signals of automated timing."""
    tagged_events = with_tags(
        events.filter("profile_id != ''"), "message_id", "campaign_name", "machine_open"
    )
    attributed_events = catalog.assigned_events(
        catalog.label(tagged_events, "profile_id", "ts", "machine_open")
    )
    send_times = catalog.campaigns.derive(
        catalog.campaigns.rows.select("campaign_id", "anchor")
    )
    enriched_events = lookup_join(
        attributed_events, send_times.for_join, "campaign_id", "left"
    ).select(
        *("event_id", "profile_id", "kind", "ts"),
        col("machine_open").try_cast("boolean").alias("marked"),
        seconds_between("anchor", "ts")
        .between(0, DELIVERY_SECONDS)
        .alias("on_delivery"),
    )
    gap_seconds = seconds_between("previous.ts", "ts")
    is_session_start = coalesce(gap_seconds > SESSION_GAP_SECONDS, lit(True))
    is_click = col("kind") == "clicked"

    def smoothed_rate(condition: Column, among: Column = lit(True)) -> Column:
        """Return the rate of `condition`, shrunk towards 0 so that profiles with few events give no strong signal."""
        return count_if(condition & among) / (count_if(among) + 1)

    def periodicity(cycles_per_day: int) -> Column:
        """Return the circular concentration of session starts: near 1 if many share a phase, near 0 if dispersed."""
        angle = when(is_session_start, time_of_day_angle("ts") * cycles_per_day)
        return hypot(F.sum(cos(angle)), F.sum(sin(angle))) / (count(angle) + 1)

    return (
        with_previous_row(
            materialize(enriched_events), ["profile_id"], ["ts", "event_id"]
        )
        .groupBy("profile_id")
        .agg(
            count("*").alias("events"),
            count_if(is_session_start).alias("visits"),
            smoothed_rate(is_click).alias("clicks"),
            smoothed_rate(col("marked")).alias("marked"),
            smoothed_rate(col("on_delivery"), among=is_session_start).alias(
                "on_delivery"
            ),
            smoothed_rate(is_click, among=is_session_start).alias("clicks_unopened"),
            smoothed_rate(gap_seconds <= FAST_REACTION_SECONDS).alias("reflexes"),
            smoothed_rate(gap_seconds <= FAST_REACTION_SECONDS, among=is_click).alias(
                "reflex_clicks"
            ),
            periodicity(1).alias("same_hour"),
            periodicity(24).alias("same_minute"),
        )
    )
