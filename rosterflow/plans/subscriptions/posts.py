"""Subscriptions and orders, both stored in the `posts` table with additional attributes in `post_meta`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterflow.functions.text import parse_id
from rosterflow.operators.attributes import select_attribute
from rosterflow.operators.joins import lookup_join

# Statuses of a subscription that has started and not yet ended.
LIVE_STATUSES = ("wc-active", "wc-on-hold", "wc-pending-cancel")
CANCELLED = "wc-cancelled"

# Attribute keys for posts and order lines.
OWNER_KEY = "_customer_user"
PERIOD_KEY = "_billing_period"
PREDECESSOR_KEY = "_subscription_resubscribe"
RENEWAL_KEY = "_subscription_renewal"
ORDER_TOTAL_KEY = "_order_total"
PRODUCT_KEY = "_product_id"
LINE_TOTAL_KEY = "_line_total"


def filter_subscriptions(posts: DataFrame) -> DataFrame:
    return posts.filter("post_type = 'shop_subscription'").withColumnRenamed(
        "id", "post_id"
    )


def filter_started_subscriptions(posts: DataFrame) -> DataFrame:
    """Return the subscriptions whose status is neither null nor pending."""
    return filter_subscriptions(posts).filter("post_status != 'wc-pending'")


def filter_live_subscriptions(posts: DataFrame) -> DataFrame:
    return filter_subscriptions(posts).filter(col("post_status").isin(*LIVE_STATUSES))


def filter_completed_orders(posts: DataFrame) -> DataFrame:
    return posts.filter(
        "post_type = 'shop_order' AND post_status = 'wc-completed'"
    ).withColumnRenamed("id", "post_id")


def extract_post_owners(post_meta: DataFrame) -> DataFrame:
    """Return `post_id` and `user_id` for every owner attribute with a well-formed ID, including duplicates."""
    owners = select_attribute(post_meta, "post_id", OWNER_KEY, "user_id")
    return owners.withColumn("user_id", parse_id("user_id")).filter(
        "user_id IS NOT NULL"
    )


def with_paid_flag(subscriptions: DataFrame, posts: DataFrame) -> DataFrame:
    """Add a `paid` flag that is true when the subscription's parent is a completed order."""
    parents = (
        filter_completed_orders(posts)
        .filter("post_id > 0")
        .selectExpr("post_id AS post_parent", "true AS paid")
    )
    return lookup_join(subscriptions, parents, "post_parent", "left").fillna(
        False, ["paid"]
    )


def get_product_lines(order_items: DataFrame, order_item_meta: DataFrame) -> DataFrame:
    """Return `post_id` and `product_id` for each order line's non-null product attributes, including duplicates."""
    products = select_attribute(
        order_item_meta, "order_item_id", PRODUCT_KEY, "product_id"
    ).dropna(subset="product_id")
    return order_items.join(products, "order_item_id").selectExpr(
        "order_id AS post_id", "order_item_id", "product_id"
    )
