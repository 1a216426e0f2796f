"""Intermediate tables of the subscriber summary, for debugging an individual customer's row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterflow.operators.attributes import attach_meta
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.ranking import first_per_key
from rosterflow.plans.accounts import filter_existing_accounts, join_account_email
from rosterflow.plans.subscriptions.posts import (
    PERIOD_KEY,
    filter_started_subscriptions,
    extract_post_owners,
)
from rosterflow.plans.subscriptions.summary import (
    SUMMARY_TABLES,
    cancel_count,
    aggregate_customer_totals,
    get_min_full_names,
    get_owned_subscriptions,
)
from rosterflow.sources.tables import read_tables


def subscription_owners(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per started subscription and owner attribute that references an existing account."""
    users, posts, post_meta = read_tables(spark, source, "users", "posts", "post_meta")
    owned_df = filter_existing_accounts(
        filter_started_subscriptions(posts).join(
            extract_post_owners(post_meta), "post_id"
        ),
        users,
    )
    return owned_df.select("user_id", "post_id", "post_date", "post_status")


def subscription_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per started subscription and billing period attribute, with a null period if it has none."""
    posts, post_meta = read_tables(spark, source, "posts", "post_meta")
    return attach_meta(
        filter_started_subscriptions(posts).select("post_id"),
        post_meta,
        "post_id",
        {PERIOD_KEY: "period"},
    )


def first_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's earliest subscription, as reported in the summary, breaking ties by lowest ID."""
    return first_per_key(
        subscription_owners(spark, source), ["user_id"], ["post_date", "post_id"]
    )


def weighted_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's subscriptions, weighted by the join fan-out from duplicate attributes."""
    users, user_meta, posts, post_meta = read_tables(spark, source, *SUMMARY_TABLES)
    enriched_df = lookup_join(
        join_account_email(get_owned_subscriptions(posts, post_meta), users),
        get_min_full_names(user_meta),
        "user_id",
        "left",
    )
    return (
        enriched_df.fillna({"name": "", "period": "", "name_copies": 1})
        .groupBy(
            "user_id",
            "email",
            "name",
            "post_id",
            "post_date",
            "post_status",
            "period",
            "paid",
        )
        .agg(expr("sum(period_copies * name_copies) AS weight"))
    )


def paying_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the accounts with a started subscription whose initial order was completed."""
    users, posts, post_meta = read_tables(spark, source, "users", "posts", "post_meta")
    return filter_existing_accounts(
        get_owned_subscriptions(posts, post_meta)
        .filter("paid")
        .select("user_id")
        .distinct(),
        users,
    )


def cancel_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count cancellations using the summary's logic for every account that has any, including non-paying accounts."""
    users, user_meta, posts, post_meta = read_tables(spark, source, *SUMMARY_TABLES)
    cancel_totals = filter_existing_accounts(
        aggregate_customer_totals(get_owned_subscriptions(posts, post_meta)).filter(
            "cancelled > 0"
        ),
        users,
    )
    return cancel_totals.join(get_min_full_names(user_meta), "user_id", "left").select(
        "user_id", cancel_count()
    )
