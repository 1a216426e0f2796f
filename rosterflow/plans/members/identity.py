"""Identity resolution across accounts and mailing profiles. Email is the only join key between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit

from rosterflow.functions.text import comparable_email, null_if_empty
from rosterflow.operators.graphs import build_star_edges, with_components
from rosterflow.operators.joins import attach_counts, skew_join, lookup_join
from rosterflow.operators.partitioning import spread
from rosterflow.operators.similarity import find_one_edit_pairs
from rosterflow.plans.subscriptions.terms import read_terms
from rosterflow.sources.feeds import parse_audience_members
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize

# Approximate block size for pairing accounts that share an email, so that no single task generates all their pairs.
ACCOUNTS_PER_BLOCK = 500


def _read_account_emails(spark: SparkSession, source: str) -> DataFrame:
    users = read_table(spark, source, "users")
    accounts = users.select(
        col("id").alias("user_id"), comparable_email("user_email").alias("email")
    )
    return accounts.filter("email IS NOT NULL")


def _read_audience_members(spark: SparkSession, source: str) -> DataFrame:
    members = parse_audience_members(read_table(spark, source, "feed_pages"))
    return members.withColumn("email", comparable_email("email")).filter(
        "email IS NOT NULL"
    )


def duplicate_accounts(spark: SparkSession, source: str) -> DataFrame:
    """List account pairs whose emails are equal or one edit apart.

    Matching runs on distinct emails, so only the output is quadratic in the number of accounts per email.
    `duplicate_account_groups` returns the same information with one row per account.
    """
    accounts = _read_account_emails(spark, source)
    size_aggregates = [
        count("*").alias("accounts"),
        ceil(count("*") / ACCOUNTS_PER_BLOCK).alias("blocks"),
    ]
    emails = materialize(accounts.groupBy("email").agg(*size_aggregates))
    fuzzy_matches = find_one_edit_pairs(emails.selectExpr("email AS text")).withColumn(
        "distance", lit(1)
    )
    exact_matches = emails.filter("accounts > 1").selectExpr(
        "email AS text_a", "email AS text_b", "0 AS distance"
    )
    blocks = materialize(
        skew_join(accounts, emails, "email")
        .groupBy("email", expr("pmod(xxhash64(user_id), blocks) AS block"))
        .agg(collect_list("user_id").alias("ids"))
    )
    # Join on block number one side at a time, so that no single task generates all block pairs for an email.
    pairs = fuzzy_matches.unionByName(exact_matches)
    for side in "ab":
        pairs = pairs.join(
            emails.selectExpr(f"email AS text_{side}", f"blocks AS blocks_{side}"),
            f"text_{side}",
        )
    for side, first_block in (("a", "0"), ("b", "IF(distance = 0, block_a, 0)")):
        join_keys = [f"text_{side}", f"block_{side}"]
        exploded = pairs.withColumn(
            f"block_{side}",
            expr(f"explode(sequence({first_block}, blocks_{side} - 1))"),
        )
        pairs = spread(exploded, *join_keys).join(
            blocks.toDF(*join_keys, f"ids_{side}"), join_keys
        )
    return (
        pairs.selectExpr(
            "explode(ids_a) AS a",
            "ids_b",
            "distance",
            "distance = 1 OR block_a < block_b AS apart",
        )
        .selectExpr("a", "explode(ids_b) AS b", "distance", "apart")
        .filter("apart OR a < b")
        .selectExpr("least(a, b) AS user_a", "greatest(a, b) AS user_b", "distance")
    )


def duplicate_account_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts whose emails are equal or connected by single edits, using the lowest ID as the canonical one."""
    accounts = _read_account_emails(spark, source)
    fuzzy_matches = find_one_edit_pairs(
        materialize(accounts.selectExpr("email AS text").distinct())
    )
    clustered = materialize(
        with_components(
            accounts, "email", fuzzy_matches.selectExpr("text_a AS a", "text_b AS b")
        )
    )
    groups = clustered.groupBy("component").agg(
        expr("min(user_id) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(clustered, groups.filter("group_size > 1"), "component").drop(
        "component"
    )


def mailing_list_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile accounts with audiences to find subscribers on no mailing list and recipients without an account."""
    live_users = (
        read_terms(spark, source)
        .filter("ended_at IS NULL")
        .selectExpr("user_id", "true AS live")
        .distinct()
    )
    accounts = (
        _read_account_emails(spark, source)
        .join(live_users, "user_id", "left")
        .groupBy("email")
        .agg(expr("count(*) AS accounts"), expr("count(live) AS live_accounts"))
    )
    recipients = (
        _read_audience_members(spark, source)
        .groupBy("email")
        .agg(expr("count(DISTINCT audience_id) AS audiences"))
    )
    finding_sql = """CASE WHEN accounts = 0 THEN 'no_account'
                      WHEN audiences > 0 THEN 'mailed'
                      WHEN live_accounts > 0 THEN 'subscriber_not_mailed'
                      ELSE 'account_not_mailed' END"""
    return (
        accounts.join(recipients, "email", "full")
        .fillna(0)
        .withColumn("finding", expr(finding_sql))
    )


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each person's emails by shared mailing profiles, following address changes transitively."""
    email_profiles = _read_audience_members(spark, source).select(
        "email", null_if_empty("profile_id").alias("profile_id")
    )
    distinct_pairs = materialize(email_profiles.distinct())
    profiles = distinct_pairs.filter("profile_id IS NOT NULL")
    accounts = (
        _read_account_emails(spark, source)
        .unionByName(distinct_pairs.select("email"), allowMissingColumns=True)
        .groupBy("email")
        .agg(expr("count(user_id) AS accounts"))
    )
    # A profile's emails all belong to one cluster, so count it only under its minimum email to avoid double counting.
    canonical_emails = profiles.groupBy("profile_id").agg(F.min("email").alias("email"))
    emails = attach_counts(
        accounts,
        canonical_emails.groupBy("email").agg(count("*").alias("profiles")),
        "email",
    )
    clustered = materialize(
        with_components(
            emails, "email", build_star_edges(profiles, "profile_id", "email")
        )
    )
    clusters = clustered.groupBy("component").agg(
        expr("min(email) AS cluster_email"),
        expr("count(*) AS cluster_size"),
        expr("sum(profiles) AS profiles"),
        expr("sum(accounts) AS accounts"),
    )
    return lookup_join(
        clustered.select("email", "component"), clusters, "component"
    ).drop("component")
