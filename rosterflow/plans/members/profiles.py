"""Member profile tables, with one row per member."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rosterflow.functions.text import default_if_blank, first_nonblank, full_name
from rosterflow.operators.attributes import pivot_attributes
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.accounts import select_account_emails
from rosterflow.plans.email.engagement import read_latest_engagement
from rosterflow.plans.logins.attempts import aggregate_login_totals
from rosterflow.plans.points.transactions import aggregate_points_totals
from rosterflow.plans.subscriptions.terms import read_terms
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.tables import read_tables

PROFILE_KEYS = ("first_name", "last_name", "nickname", "billing_city")


def member_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Pivot key-value account attributes into one wide row per member, matching what the site displays."""
    users, user_meta = read_tables(spark, source, "users", "user_meta")
    attributes = pivot_attributes(
        user_meta, "user_id", {key: key for key in PROFILE_KEYS}
    )
    return (
        select_account_emails(users)
        .join(attributes, "user_id", "left")
        .withColumns({key: default_if_blank(key, None) for key in PROFILE_KEYS})
        .withColumn(
            "name", first_nonblank(full_name("first_name", "last_name"), lit("N/A"))
        )
    )


def member_overview(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish one row per member with subscription, login, points and email engagement metrics.

    Each source is aggregated to one row per member before joining, to avoid join fan-out.
    """
    users, login_log, user_points = read_tables(
        spark, source, "users", "login_log", "user_points"
    )
    terms = (
        read_terms(spark, source)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS term_count"),
            expr("bool_or(ended_at IS NULL) AS subscribed"),
        )
    )
    members = (
        select_account_emails(users)
        .join(terms, "user_id", "left")
        .join(aggregate_login_totals(login_log), "user_id", "left")
        .join(
            aggregate_points_totals(user_points).drop("points_added"), "user_id", "left"
        )
        .fillna(
            {
                "term_count": 0,
                "subscribed": False,
                "logins": 0,
                "points_balance": 0,
                "modules": 0,
            }
        )
    )
    engagement = read_latest_engagement(spark, source, count, search, as_of).per_email()
    return publish_table(lookup_join(members, engagement, "email", "left"), output)
