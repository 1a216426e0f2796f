"""Subscriber summary: each paying customer's first subscription and cancellation count.

The report is defined over a join in which duplicate name or billing period attributes fan out a
subscription's rows before cancellations are counted. This module multiplies the duplicate counts
instead, which gives the same results without materializing the fan-out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from rosterflow.functions.labels import payment_plan_label, subscription_status_label
from rosterflow.functions.text import default_if_blank, full_name
from rosterflow.functions.times import calendar_date, timestamp_literal
from rosterflow.operators.attributes import select_attribute
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.accounts import select_account_emails
from rosterflow.plans.subscriptions.posts import (
    CANCELLED,
    PERIOD_KEY,
    filter_started_subscriptions,
    extract_post_owners,
    with_paid_flag,
)
from rosterflow.sinks.csv import CsvLayout, export_report
from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize, output_path

SUBSCRIBER_CSV = CsvLayout(
    {
        "date": "Date",
        "email": "Email",
        "name": "Name",
        "status": "Status",
        "payment_plan": "Payment Plan",
        "cancel_count": "Number of Cancels",
    },
    order=["date", "email", "user_id"],
)
SUMMARY_TABLES = ("users", "user_meta", "posts", "post_meta")


def get_owned_subscriptions(posts: DataFrame, post_meta: DataFrame) -> DataFrame:
    """Return one row per started subscription and owner attribute, with its minimum `period` and period count."""
    periods = (
        select_attribute(post_meta, "post_id", PERIOD_KEY, "period")
        .groupBy("post_id")
        .agg(
            expr("min(coalesce(period, '')) AS period"),
            expr("count(*) AS period_copies"),
        )
    )
    owned_df = lookup_join(
        filter_started_subscriptions(posts).join(
            extract_post_owners(post_meta), "post_id"
        ),
        periods,
        "post_id",
        "left",
    )
    return with_paid_flag(owned_df.fillna(1, ["period_copies"]), posts)


def aggregate_customer_totals(subscriptions: DataFrame) -> DataFrame:
    """Aggregate by `user_id`: the `first` subscription, whether any was `paid`, and the weighted `cancelled` count."""
    return subscriptions.groupBy("user_id").agg(
        expr("min(struct(post_date, post_id, post_status, period)) AS first"),
        expr("bool_or(paid) AS paid"),
        expr(f"sum(IF(post_status = '{CANCELLED}', period_copies, 0)) AS cancelled"),
    )


def get_min_full_names(user_meta: DataFrame) -> DataFrame:
    """Return each user's minimum full `name` across all first and last name combinations, and the combination count.

    For any first name, the minimum last name yields the minimum full name. Leading spaces in the last name
    affect the comparison unless the first name is blank.
    """
    name_parts = user_meta.filter("meta_key IN ('first_name', 'last_name')").selectExpr(
        "user_id",
        "meta_key = 'first_name' AS is_first",
        "coalesce(meta_value, '') AS part",
    )
    name_stats = name_parts.groupBy("user_id").agg(
        expr("count_if(is_first) AS firsts"),
        expr("count_if(NOT is_first) AS lasts"),
        expr("min(IF(is_first, NULL, trim(part))) AS last_alone"),
        expr("min(IF(is_first, NULL, rtrim(part))) AS last_after_first"),
    )
    name = full_name(
        "first", expr("IF(trim(first) = '', last_alone, last_after_first)")
    )
    return (
        lookup_join(name_parts, name_stats, "user_id")
        .filter("is_first OR firsts = 0")
        .withColumn("first", expr("IF(is_first, part, '')"))
        .groupBy("user_id")
        .agg(
            F.min(name).alias("name"),
            expr("max(greatest(firsts, 1) * greatest(lasts, 1)) AS name_copies"),
        )
    )


def cancel_count() -> Column:
    """Multiply `cancelled` from `aggregate_customer_totals` by `name_copies` from `get_min_full_names`."""
    return expr("cancelled * coalesce(name_copies, 1) AS cancel_count")


def summarize_subscribers(
    users: DataFrame, user_meta: DataFrame, posts: DataFrame, post_meta: DataFrame
) -> DataFrame:
    """Build the report rows, with `user_id`. Any paid subscription qualifies a customer, but the first is reported."""
    return (
        aggregate_customer_totals(get_owned_subscriptions(posts, post_meta))
        .filter("paid")
        .join(select_account_emails(users), "user_id")
        .join(get_min_full_names(user_meta), "user_id", "left")
        .select(
            "user_id",
            calendar_date("first.post_date").alias("date"),
            "email",
            default_if_blank("name", "N/A").alias("name"),
            subscription_status_label("first.post_status").alias("status"),
            payment_plan_label("first.period").alias("payment_plan"),
            cancel_count(),
        )
    )


def subscriber_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each paying customer with their first subscription's date, status and plan, and cancellation count."""
    return export_report(
        summarize_subscribers(*read_tables(spark, source, *SUMMARY_TABLES)),
        SUBSCRIBER_CSV,
        output,
    )


def upsert_summary(table: StoredTable, summary: DataFrame) -> DataFrame:
    """Upsert new and changed customers, and return the full table with each row's `change` type."""
    values = struct(*SUBSCRIBER_CSV.titles)
    stored = table.read_or_empty(summary.schema).select(
        "user_id", values.alias("stored")
    )
    change = when(col("stored").isNull(), "inserted").when(
        ~values.eqNullSafe(col("stored")), "updated"
    )
    changed_df = materialize(
        summary.join(stored, "user_id", "left")
        .withColumn("change", change)
        .filter("change IS NOT NULL")
        .drop("stored")
    )
    table.upsert(changed_df.drop("change"))
    return (
        table.read()
        .join(changed_df.select("user_id", "change"), "user_id", "left")
        .fillna("unchanged", ["change"])
    )


def merge_subscriber_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    baseline: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Merge the latest subscriber summary into the stored table, and flag new and changed customers.

    The first run has no existing table to compare against, so it seeds one from the posts before `baseline`.
    """
    users, user_meta, posts, post_meta = read_tables(spark, source, *SUMMARY_TABLES)
    table = StoredTable(spark, output_path(spark, output), key=["user_id"])
    if not table.exists():
        baseline_posts = posts.filter(
            col("post_date").isNull() | (col("post_date") < timestamp_literal(baseline))
        )
        table.replace(
            summarize_subscribers(users, user_meta, baseline_posts, post_meta)
        )
    return upsert_summary(
        table, summarize_subscribers(users, user_meta, posts, post_meta)
    )
