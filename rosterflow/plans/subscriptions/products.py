"""Subscription product mix, and revenue by product and by subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from rosterflow.functions.text import first_nonblank, parse_amount, parse_id
from rosterflow.functions.times import month_start
from rosterflow.operators.attributes import pivot_attributes
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.subscriptions.posts import (
    LINE_TOTAL_KEY,
    ORDER_TOTAL_KEY,
    PRODUCT_KEY,
    RENEWAL_KEY,
    filter_subscriptions,
    filter_completed_orders,
    filter_live_subscriptions,
    extract_post_owners,
    get_product_lines,
)
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize


def live_product_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count live subscriptions and their customers per product and status.

    `line_rows` counts every combination of an owner attribute and a product attribute, as the completion report
    does. Duplicates are pre-aggregated and their counts multiplied to avoid join fan-out.
    """
    posts, post_meta, users = read_tables(spark, source, "posts", "post_meta", "users")
    owners = filter_existing_accounts(
        filter_live_subscriptions(posts).join(
            extract_post_owners(post_meta), "post_id"
        ),
        users,
    )
    owners = owners.groupBy("post_id", "post_status", "user_id").agg(
        count("*").alias("owner_copies")
    )
    lines = get_product_lines(
        *read_tables(spark, source, "order_items", "order_item_meta")
    )
    lines = lines.groupBy("post_id", "product_id").agg(count("*").alias("line_copies"))
    return (
        lookup_join(owners, lines, "post_id")
        .groupBy("product_id", col("post_status").alias("status"))
        .agg(
            expr("sum(owner_copies * line_copies) AS line_rows"),
            expr("count(DISTINCT post_id) AS subscriptions"),
            expr("count(DISTINCT user_id) AS customers"),
        )
    )


def product_revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Sum the line totals of completed orders per month and product, and count missing or unparseable totals."""
    posts, order_items, order_item_meta = read_tables(
        spark, source, "posts", "order_items", "order_item_meta"
    )
    orders = filter_completed_orders(posts).filter("post_date IS NOT NULL")
    attributes = pivot_attributes(
        order_item_meta,
        "order_item_id",
        {PRODUCT_KEY: "product", LINE_TOTAL_KEY: "total"},
    )
    return (
        order_items.filter("order_item_type = 'line_item'")
        .join(orders.selectExpr("post_id AS order_id", "post_date"), "order_id")
        .withColumn("month_start", month_start("post_date"))
        .join(attributes, "order_item_id", "left")
        .withColumn("amount", parse_amount("total"))
        .groupBy(
            "month_start", first_nonblank("product", lit("unknown")).alias("product_id")
        )
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            *_revenue_aggregates(),
        )
    )


def subscription_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum each subscription's revenue from its completed initial and renewal orders."""
    posts, post_meta = read_tables(spark, source, "posts", "post_meta")
    attributes = pivot_attributes(
        post_meta, "post_id", {RENEWAL_KEY: "renews", ORDER_TOTAL_KEY: "amount"}
    )
    orders = materialize(
        filter_completed_orders(posts)
        .join(attributes, "post_id", "left")
        .withColumns({"renews": parse_id("renews"), "amount": parse_amount("amount")})
        .selectExpr("post_id AS order_id", "post_date", "renews", "amount")
    )
    subscriptions = filter_subscriptions(posts).selectExpr(
        "post_id AS subscription_id",
        "IF(post_parent > 0, post_parent, NULL) AS first_order",
    )
    first_orders = subscriptions.join(orders, expr("order_id = first_order"))
    renewals = subscriptions.join(
        orders, expr("renews = subscription_id AND NOT order_id <=> first_order")
    )
    return (
        first_orders.unionByName(renewals)
        .groupBy("subscription_id")
        .agg(
            expr("count(*) AS orders"),
            expr("max(post_date) AS last_paid_at"),
            *_revenue_aggregates(),
        )
    )


def _revenue_aggregates() -> list[Column]:
    return [
        expr("CAST(coalesce(sum(amount), 0) AS decimal(28, 2)) AS revenue"),
        expr("count_if(amount IS NULL) AS bad_totals"),
    ]
