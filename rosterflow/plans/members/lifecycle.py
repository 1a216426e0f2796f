"""Member lifecycle reports that relate logins and module unlocks to subscriptions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from rosterflow.functions.times import (
    epoch_to_timestamp,
    month_start,
    timestamp_literal,
)
from rosterflow.operators.joins import attach_counts, skew_join
from rosterflow.operators.running import as_of_join
from rosterflow.plans.accounts import select_account_emails
from rosterflow.plans.logins.attempts import (
    filter_dated_successful_logins,
    aggregate_login_totals,
)
from rosterflow.plans.points.transactions import filter_redemptions
from rosterflow.plans.subscriptions.terms import read_terms, effective_end_time
from rosterflow.settings import AS_OF
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize


def member_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts in each monthly registration cohort that subscribe, then log in, then unlock a module."""
    users, login_log, user_points = read_tables(
        spark, source, "users", "login_log", "user_points"
    )
    stages = {
        "subscribed": read_terms(spark, source).selectExpr(
            "user_id", "started_at AS time"
        ),
        "logged_in": filter_dated_successful_logins(login_log).selectExpr(
            "user_id", "login_time AS time"
        ),
        "unlocked": filter_redemptions(user_points).select(
            "user_id", epoch_to_timestamp("transaction_date").alias("time")
        ),
    }
    members = users.filter("user_registered IS NOT NULL").select(
        col("id").alias("user_id"),
        month_start("user_registered").alias("cohort"),
        col("user_registered").alias("reached_at"),
    )
    funnel = members.groupBy("cohort").agg(count("*").alias("registered"))
    for stage, events in stages.items():
        qualifying_events = skew_join(events, members, "user_id").filter(
            "time >= reached_at"
        )
        members = materialize(
            qualifying_events.groupBy("user_id", "cohort").agg(
                F.min("time").alias("reached_at")
            )
        )
        funnel = attach_counts(
            funnel, members.groupBy("cohort").agg(count("*").alias(stage)), "cohort"
        )
    return funnel


def dormant_subscribers(
    spark: SparkSession, source: str, *, idle_days: int = 60, as_of: datetime = AS_OF
) -> DataFrame:
    """List live subscribers with no login in the `idle_days` before `as_of`, including those who never logged in."""
    users, login_log = read_tables(spark, source, "users", "login_log")
    now = timestamp_literal(as_of)
    idle_cutoff = timestamp_literal(as_of - timedelta(days=idle_days))
    return (
        read_terms(spark, source)
        .filter("ended_at IS NULL")
        .groupBy("user_id")
        .agg(F.min("started_at").alias("subscribed_since"))
        .join(select_account_emails(users), "user_id")
        .join(
            aggregate_login_totals(login_log.filter(col("login_time") < now)),
            "user_id",
            "left",
        )
        .filter(col("last_login").isNull() | (col("last_login") < idle_cutoff))
        .select(
            "user_id",
            "email",
            "subscribed_since",
            "last_login",
            datediff(now, "last_login").alias("idle_days"),
        )
    )


def login_subscription_state(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each login with the member's latest term as of login time, and whether any term was active then."""
    users, login_log = read_tables(spark, source, "users", "login_log")
    terms = materialize(
        read_terms(spark, source).select(
            "user_id",
            col("started_at").alias("time"),
            col("subscription_id").alias("id"),
            struct("started_at", "subscription_id", "plan").alias("term"),
            effective_end_time().alias("until"),
        )
    )
    # Add each account to the history as a null-timestamp first row, to avoid shuffling the logins for a separate join.
    history = terms.unionByName(
        users.selectExpr("id AS user_id", "true AS is_account"),
        allowMissingColumns=True,
    )
    logins = filter_dated_successful_logins(login_log).selectExpr(
        "id", "user_id", "login_time AS time"
    )
    as_of_columns = {
        "latest": col("term"),
        "covered_until": col("until"),
        "has_account": col("is_account"),
    }
    state_sql = "CASE WHEN latest IS NULL THEN 'never' WHEN covered_until > time THEN 'subscribed' ELSE 'lapsed' END"
    return (
        as_of_join(logins, history, ["user_id"], "time", "id", as_of_columns)
        .filter("has_account")
        .selectExpr(
            "id",
            "user_id",
            "latest.subscription_id",
            "latest.plan",
            f"{state_sql} AS state",
        )
    )
