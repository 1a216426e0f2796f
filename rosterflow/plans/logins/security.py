"""Detect brute-force attacks, locked-out members and shared IP addresses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from rosterflow.functions.labels import login_succeeded
from rosterflow.functions.text import empty_if_null, normalize_text
from rosterflow.functions.times import time_bucket
from rosterflow.operators.graphs import build_star_edges, with_components
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.running import OrderedGroups, number_sessions
from rosterflow.operators.similarity import find_one_edit_pairs
from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.logins.attempts import filter_dated_successful_logins, failures
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize


def failed_login_bursts(
    spark: SparkSession, source: str, *, gap_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Sessionize failed logins per login name by `gap_seconds`, and return bursts of at least `min_failures`."""
    failed_logins = failures(read_table(spark, source, "login_log")).filter(
        "login_time IS NOT NULL"
    )
    normalized = failed_logins.select(
        "id",
        empty_if_null(normalize_text("user_login")).alias("login_name"),
        "login_time",
        "ip",
    )
    ordered_groups = OrderedGroups.of(normalized, ["login_name"], ["login_time", "id"])
    return (
        number_sessions(ordered_groups, "login_time", timedelta(seconds=gap_seconds))
        .groupBy("login_name", "session_no")
        .agg(
            expr("min(login_time) AS started_at"),
            expr("max(login_time) AS ended_at"),
            expr("count(*) AS failures"),
            expr("count(DISTINCT nullif(ip, '')) AS ip_count"),
        )
        .filter(col("failures") >= min_failures)
        .drop("session_no")
    )


def success_after_failures(
    spark: SparkSession,
    source: str,
    *,
    within_seconds: int = 600,
    min_failures: int = 3,
) -> DataFrame:
    """Flag successful logins that follow several recent failures from the same IP address.

    Uses a sweep line to avoid a range join of successes to failures. Each failure is added to its IP's timeline
    once when it occurs and once when it expires. At each success, the difference between the two running counts
    is the number of failures in the window, and the earliest of them is the first that has not expired.
    """
    attempts = read_table(spark, source, "login_log").filter(
        "login_time IS NOT NULL AND ip != ''"
    )
    lookback = timedelta(seconds=within_seconds)
    candidates, failed_logins = _prefilter_by_time_bucket(
        attempts, lookback, min_failures
    )
    expirations = failed_logins.withColumn(
        "login_time", col("login_time") + lit(lookback)
    )
    # Successes sort first on timestamp ties, so a simultaneous failure is excluded and an expiring one is included.
    timeline = materialize(
        candidates.selectExpr("id", "uid", "ip", "login_time", "0 AS step")
        .unionByName(failed_logins.withColumn("step", lit(1)), allowMissingColumns=True)
        .unionByName(expirations.withColumn("step", lit(2)), allowMissingColumns=True)
    )
    running_counts = materialize(
        OrderedGroups.of(timeline, ["ip"], ["login_time", "step", "id"])
        .preceding(
            sums={"happened": expr("int(step = 1)"), "expired": expr("int(step = 2)")}
        )
        .rows.filter("step < 2")
    )
    flagged = running_counts.withColumn(
        "recent_failures", expr("happened - expired")
    ).filter((col("step") == 0) & (col("recent_failures") >= min_failures))
    indexed_failures = running_counts.filter("step = 1").selectExpr(
        "ip", "happened AS expired", "login_time AS first_failure_at"
    )
    return lookup_join(flagged, indexed_failures, ["ip", "expired"]).select(
        "id", "uid", "ip", "login_time", "recent_failures", "first_failure_at"
    )


def _prefilter_by_time_bucket(
    attempts: DataFrame, lookback: timedelta, min_failures: int
) -> tuple[DataFrame, DataFrame]:
    """Return successes whose IP has enough failures in the same and previous time buckets, and those failures."""
    bucketed = attempts.withColumn("slot", time_bucket("login_time", lookback))
    high_failure_buckets = SideTable.of(
        failures(bucketed)
        .selectExpr("ip", "explode(array(slot, slot + 1)) AS slot")
        .groupBy("ip", "slot")
        .count()
        .filter(col("count") >= min_failures)
    )
    candidates = SideTable.of(
        bucketed.filter(login_succeeded())
        .drop("user_login")
        .join(high_failure_buckets.for_join, ["ip", "slot"], "left_semi")
    )
    lookback_buckets = candidates.rows.selectExpr(
        "ip", "explode(array(slot - 1, slot)) AS slot"
    ).distinct()
    failed_logins = failures(bucketed).join(
        candidates.derive(lookback_buckets, growth=2).for_join,
        ["ip", "slot"],
        "left_semi",
    )
    return candidates.rows, failed_logins.select("id", "ip", "login_time")


def failed_name_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match names from failed logins to account usernames and emails exactly, falling back to edit distance 1."""
    login_log, users = read_tables(spark, source, "login_log", "users")
    failed_names = materialize(
        failures(login_log)
        .groupBy(normalize_text("user_login").alias("text"))
        .agg(count("*").alias("failures"))
        .filter("text != ''")
    )
    identifiers = array_distinct(
        array(normalize_text("user_login"), normalize_text("user_email"))
    )
    account_names = users.select(
        col("id").alias("user_id"), explode(identifiers).alias("text")
    )
    account_names = materialize(account_names.filter("text != ''"))

    exact_matches = failed_names.join(account_names, "text").withColumn(
        "distance", lit(0)
    )
    unmatched_names = materialize(
        failed_names.join(account_names.select("text").distinct(), "text", "left_anti")
    )
    fuzzy_matches = (
        find_one_edit_pairs(unmatched_names, account_names.select("text").distinct())
        .join(account_names.withColumnRenamed("text", "text_b"), "text_b")
        .selectExpr("text_a AS text", "user_id", "1 AS distance")
        .distinct()
        .join(unmatched_names, "text")
    )
    return exact_matches.unionByName(fuzzy_matches).selectExpr(
        "text AS typed_name", "user_id", "distance", "failures"
    )


def shared_address_groups(
    spark: SparkSession, source: str, *, max_members_per_address: int = 20
) -> DataFrame:
    """Group members into connected components linked by shared login IP addresses.

    An IP with more than `max_members_per_address` members is treated as a public proxy and creates no edges.
    """
    login_log, users = read_tables(spark, source, "login_log", "users")
    login_ips = (
        filter_dated_successful_logins(login_log)
        .filter("ip != ''")
        .select("user_id", "ip")
        .distinct()
    )
    member_ips = materialize(filter_existing_accounts(login_ips, users))
    edges = build_star_edges(
        member_ips, "ip", "user_id", max_size=max_members_per_address
    )
    members = materialize(
        with_components(member_ips.select("user_id").distinct(), "user_id", edges)
    )
    groups = members.groupBy("component").agg(
        expr("min(user_id) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(members, groups, "component").select(
        "user_id", "group_id", "group_size"
    )


def approx_heavy_failure_sources(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the login names and IP addresses that each account for at least `min_share` of all failed logins.

    A fixed-size frequent-items sketch finds heavy-hitter candidates with no false negatives. A second scan counts
    only those candidates, so the counts are exact and the long tail of sources is never shuffled.
    """
    failure_sources = failures(read_table(spark, source, "login_log")).select(
        empty_if_null(normalize_text("user_login")).alias("name"),
        empty_if_null("ip").alias("ip"),
    )
    candidate_names, candidate_ips = failure_sources.freqItems(
        ["name", "ip"], support=min_share / 2
    ).first()
    is_name = col("source_kind") == "name"
    is_candidate = when(is_name, col("source").isin(candidate_names)).otherwise(
        col("source").isin(candidate_ips)
    )
    return (
        failure_sources.unpivot([], ["name", "ip"], "source_kind", "source")
        .filter(is_candidate & (col("source") != ""))
        .groupBy("source_kind", "source")
        .agg(count("*").alias("failures"))
        .filter(
            col("failures") / failure_sources.selectExpr("count(*)").scalar()
            >= min_share
        )
    )
