"""Subscription terms (one cleaned row per subscription) and analyses of each customer's term history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, when

from rosterflow.functions.text import default_if_blank, parse_id
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.attributes import pivot_attributes
from rosterflow.operators.graphs import find_roots
from rosterflow.operators.joins import lookup_join, with_share
from rosterflow.operators.running import (
    OrderedGroups,
    number_sessions,
    with_previous_row,
)
from rosterflow.plans.published import input_fingerprint, read_published
from rosterflow.plans.subscriptions.posts import (
    CANCELLED,
    LIVE_STATUSES,
    OWNER_KEY,
    PERIOD_KEY,
    PREDECESSOR_KEY,
    filter_subscriptions,
    filter_started_subscriptions,
    with_paid_flag,
)
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize


def build_terms(posts: DataFrame, post_meta: DataFrame) -> DataFrame:
    """Build one row per dated, started subscription. `ended_at` is null while active; `user_id` is not validated."""
    attributes = pivot_attributes(
        post_meta, "post_id", {OWNER_KEY: "owner", PERIOD_KEY: "period"}
    )
    ended_at = when(
        ~col("post_status").isin(*LIVE_STATUSES), greatest("post_modified", "post_date")
    )
    return (
        filter_started_subscriptions(posts)
        .filter("post_date IS NOT NULL")
        .join(attributes, "post_id", "left")
        .select(
            col("post_id").alias("subscription_id"),
            parse_id("owner").alias("user_id"),
            default_if_blank("period", "unknown").alias("plan"),
            col("post_status").alias("status"),
            col("post_date").alias("started_at"),
            ended_at.alias("ended_at"),
            "post_parent",
        )
    )


def read_terms(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's published terms, or build them from its posts if they are missing or stale."""
    published = read_published(spark, source, "subscription_terms")
    return (
        build_terms(*read_tables(spark, source, "posts", "post_meta"))
        if published is None
        else published
    )


def read_owned_terms(spark: SparkSession, source: str) -> DataFrame:
    """Read the terms whose `user_id` matches an existing account."""
    return lookup_join(
        read_terms(spark, source),
        read_table(spark, source, "users").selectExpr("id AS user_id"),
        "user_id",
    )


def effective_end_time() -> Column:
    """Return `ended_at`, using the maximum timestamp as a sentinel for active terms."""
    return coalesce("ended_at", timestamp_literal(datetime.max))


def subscription_terms(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish one cleaned row per subscription, with its owner, plan, start and end times, and paid flag."""
    fingerprint = input_fingerprint(spark, source, "subscription_terms")
    posts, post_meta, users = read_tables(spark, source, "posts", "post_meta", "users")
    accounts = users.selectExpr("id AS user_id", "id AS account_id")
    terms = lookup_join(
        with_paid_flag(build_terms(posts, post_meta), posts),
        accounts,
        "user_id",
        "left",
    )
    columns = [
        "subscription_id",
        "account_id AS user_id",
        "plan",
        "status",
        "started_at",
        "ended_at",
        "paid",
    ]
    return publish_table(terms.selectExpr(*columns), output, progress=fingerprint)


def current_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's latest term, preferring active ones, with counts unaffected by duplicate attributes."""
    return (
        read_owned_terms(spark, source)
        .groupBy("user_id")
        .agg(
            expr(
                "max(struct(ended_at IS NULL, started_at, subscription_id, status, plan)) AS term"
            ),
            expr("min(started_at) AS first_started_at"),
            expr("count(*) AS term_count"),
            count_if(col("status") == CANCELLED).alias("cancel_count"),
        )
        .withColumns(
            {name: col("term")[name] for name in ("subscription_id", "status", "plan")}
        )
        .select(
            "user_id",
            "subscription_id",
            "status",
            "plan",
            "first_started_at",
            "term_count",
            "cancel_count",
        )
    )


def membership_spells(spark: SparkSession, source: str) -> DataFrame:
    """Merge each customer's overlapping or adjacent terms into continuous spells, and compute the gaps between them."""
    terms = materialize(
        read_owned_terms(spark, source).select(
            "user_id", "subscription_id", "started_at", "ended_at"
        )
    ).withColumn("until", effective_end_time())
    return (
        number_sessions(
            OrderedGroups.of(terms, ["user_id"], ["started_at", "subscription_id"]),
            "until",
        )
        .groupBy("user_id", expr("int(session_no) AS spell_no"))
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max_by(ended_at, until) AS ended_at"),
            expr("count(*) AS term_count"),
            expr("min(previous_end) AS previous_end"),
        )
        .withColumn(
            "gap_days",
            expr("IF(spell_no > 1, datediff(started_at, previous_end), NULL)"),
        )
        .drop("previous_end")
    )


def plan_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count payment plan transitions between each customer's consecutive terms."""
    terms = materialize(
        read_owned_terms(spark, source).select(
            "user_id", "started_at", "subscription_id", "plan"
        )
    )
    transitions = (
        with_previous_row(
            terms, ["user_id"], ["started_at", "subscription_id"], ["plan"]
        )
        .filter("previous IS NOT NULL")
        .groupBy(col("previous.plan").alias("from_plan"), col("plan").alias("to_plan"))
        .agg(expr("count(*) AS moves"), expr("count(DISTINCT user_id) AS customers"))
    )
    return with_share(transitions, "from_plan", "moves")


def resubscription_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each subscription to the root of its resubscription chain. Chains with a cycle have no root."""
    posts, post_meta = read_tables(spark, source, "posts", "post_meta")
    nodes = filter_subscriptions(posts).selectExpr("post_id AS node")
    edges = materialize(
        pivot_attributes(post_meta, "post_id", {PREDECESSOR_KEY: "parent"})
        .select(col("post_id").alias("node"), parse_id("parent").alias("parent"))
        .join(nodes, "node", "left_semi")
        .join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    )
    roots = find_roots(edges)
    chain_sizes = roots.groupBy("root").agg(expr("count(*) + 1 AS chain_size"))
    child_nodes = edges.select("node").join(
        lookup_join(roots, chain_sizes, "root"), "node", "left"
    )
    root_nodes = nodes.join(edges, "node", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    root_nodes = root_nodes.join(chain_sizes, "root", "left").fillna(1, ["chain_size"])
    return root_nodes.unionByName(child_nodes).selectExpr(
        "node AS subscription_id",
        "root AS root_id",
        "int(depth) AS depth",
        "chain_size",
    )
