"""Last-touch revenue attribution: attribute purchases to the campaign the buyer last engaged with."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from rosterflow.concurrency import run_concurrently
from rosterflow.functions.text import parse_amount, parse_id
from rosterflow.functions.times import calendar_date
from rosterflow.operators.attributes import select_attribute, pivot_attributes
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.running import as_of_join
from rosterflow.plans.accounts import select_account_emails
from rosterflow.plans.email.attribution import CampaignCatalog, read_catalog_and_events
from rosterflow.plans.email.audiences import CampaignAudiences, RecipientResolver
from rosterflow.plans.email.events import opens_and_clicks
from rosterflow.plans.subscriptions.posts import (
    ORDER_TOTAL_KEY,
    OWNER_KEY,
    RENEWAL_KEY,
    filter_completed_orders,
)
from rosterflow.settings import AS_OF
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize

# Touch kinds in attribution priority order.
TOUCH_KINDS = ("clicked", "opened")


def get_purchases(
    posts: DataFrame, post_meta: DataFrame, users: DataFrame
) -> DataFrame:
    """Return completed, non-renewal orders that have a date, with `amount` and the buyer's `user_id` and `email`."""
    orders = (
        filter_completed_orders(posts)
        .filter("post_date IS NOT NULL")
        .join(
            select_attribute(post_meta, "post_id", RENEWAL_KEY, "renews"),
            "post_id",
            "left_anti",
        )
        .join(
            pivot_attributes(
                post_meta, "post_id", {OWNER_KEY: "owner", ORDER_TOTAL_KEY: "total"}
            ),
            "post_id",
            "left",
        )
        .withColumns(
            {
                "owner": parse_id("owner"),
                "amount": parse_amount("total").cast("decimal(28,2)"),
            }
        )
    )
    purchases = lookup_join(
        orders,
        select_account_emails(users).withColumn("owner", col("user_id")),
        "owner",
        "left",
    )
    return purchases.selectExpr(
        "post_id AS id", "user_id", "amount", "email", "post_date AS time"
    )


def prefilter_events_before_purchases(
    events: DataFrame, orders: DataFrame, profiles: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return a superset of the events that occur at most `lookback` before a purchase by any of their profile's emails.

    Time is split into buckets of that length, so each purchase's lookback window covers two buckets, each event
    joins to one time range per email regardless of its purchase count, and a skewed profile's events are spread
    across many tasks.
    """

    def time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(calendar_date(timestamp)) / max(lookback.days, 1))

    lookback_start = col("time") - lit(lookback)
    time_ranges = (
        orders.withColumn(
            "slot",
            explode(sequence(time_bucket(lookback_start), time_bucket(col("time")))),
        )
        .groupBy("email", "slot")
        .agg(F.min(lookback_start).alias("earliest"), F.max("time").alias("latest"))
        .join(profiles.withColumnRenamed("profile_id", "buyer"), "email")
    )
    in_range = expr("profile_id = buyer AND ts BETWEEN earliest AND latest")
    return events.join(
        time_ranges, in_range & (time_bucket(col("ts")) == col("slot")), "left_semi"
    )


def read_touches(
    catalog: CampaignCatalog,
    feed_pages: DataFrame,
    email_events: DataFrame,
    orders: DataFrame,
    lookback: timedelta,
) -> DataFrame:
    """Return the `touch` with the lowest event ID, and its assigned campaign, per credited `email`, `kind` and `time`.

    An event's campaign does not depend on other events, so events outside the `lookback` window of the `orders` are
    dropped before their properties are parsed. The history is scanned once; later steps read only the filtered events.
    """
    recipients = RecipientResolver(CampaignAudiences(catalog.campaigns, feed_pages))
    events = opens_and_clicks(
        catalog.windows.prune(email_events, "ts", "event_month"), catalog.metrics
    )
    candidates = materialize(
        prefilter_events_before_purchases(
            events.drop("kind"), orders, recipients.profiles(), lookback
        )
    )
    assigned = catalog.assigned_events(
        catalog.labelled_events(candidates, "profile_id", "ts")
    )
    return (
        recipients.credit(assigned.filter("campaign_id IS NOT NULL"))
        .groupBy("email", "kind", col("ts").alias("time"))
        .agg(F.min(struct("ts", "event_id", "campaign_id", "kind")).alias("touch"))
        .withColumn("id", array_position(lit(list(TOUCH_KINDS)), col("kind")))
    )


def campaign_conversions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 5,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Attribute each purchase to the campaign the buyer last clicked, or else opened, within the lookback window.

    Also publishes a table of each campaign's attributed `orders` count and total `amount`.
    """
    orders, (catalog, email_events) = run_concurrently(
        spark,
        lambda: materialize(
            get_purchases(*read_tables(spark, source, "posts", "post_meta", "users"))
        ),
        lambda: read_catalog_and_events(spark, source, as_of),
    )
    lookback = timedelta(days)
    touches = materialize(
        read_touches(
            catalog,
            read_table(spark, source, "feed_pages"),
            email_events,
            orders,
            lookback,
        )
    )
    touch_by_kind = {
        kind: when(col("kind") == kind, col("touch")) for kind in TOUCH_KINDS
    }
    eligible_touches = (
        when(col("time") - col(kind)["ts"] <= lit(lookback), col(kind))
        for kind in TOUCH_KINDS
    )
    attributed_orders = materialize(
        as_of_join(orders, touches, ["email"], "time", "id", touch_by_kind)
        .withColumn("best", coalesce(*eligible_touches))
        .selectExpr(
            "id AS order_id",
            "user_id",
            "amount",
            "best.campaign_id",
            "best.event_id",
            "best.kind",
        )
    )
    totals = [
        expr("count(*) AS orders"),
        expr("CAST(coalesce(sum(amount), 0) AS decimal(28, 2)) AS amount"),
    ]
    publish_table(
        attributed_orders.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(*totals),
        output,
    )
    return attributed_orders
