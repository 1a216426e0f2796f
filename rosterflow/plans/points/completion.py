"""Module completion reports.

Completion is count-based: a member is complete when their number of unlocked modules equals the number of unlock
rules, regardless of which modules they are. `unlock_progress` shows where this differs from a set-based check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, count_distinct, expr

from rosterflow.operators.joins import lookup_join
from rosterflow.plans.accounts import select_account_emails, filter_existing_accounts
from rosterflow.plans.points.transactions import filter_redemptions
from rosterflow.plans.subscriptions.posts import (
    filter_live_subscriptions,
    extract_post_owners,
    get_product_lines,
)
from rosterflow.settings import EXCLUDED_MODULE_IDS, PRODUCT_IDS
from rosterflow.sinks.csv import CsvLayout, export_report
from rosterflow.sources.tables import read_tables

COMPLETION_CSV = CsvLayout({"email": "Email"})
UNLOCK_RULE = "wlm_add_to_membership"


def get_required_modules(
    point_rules: DataFrame, excluded_ids: Sequence[int]
) -> DataFrame:
    """Return the `module_id` of every unlock rule that has a points cost and is not excluded."""
    unlock_rules = point_rules.filter(
        (col("trigger_slug") == UNLOCK_RULE) & col("trigger_points").isNotNull()
    )
    return exclude_modules(unlock_rules.selectExpr("id AS module_id"), excluded_ids)


def exclude_modules(df: DataFrame, excluded_ids: Sequence[int]) -> DataFrame:
    return df.filter(
        col("module_id").isNotNull() & ~col("module_id").isin(*excluded_ids)
    )


def count_unlocks(user_points: DataFrame, excluded_ids: Sequence[int]) -> DataFrame:
    """Count the distinct unlocked modules per `user_id`, as `unlocked`."""
    redemptions = exclude_modules(filter_redemptions(user_points), excluded_ids)
    return redemptions.groupBy("user_id").agg(
        count_distinct("module_id").alias("unlocked")
    )


def find_members_with_all_modules(
    user_points: DataFrame, point_rules: DataFrame, excluded_ids: Sequence[int]
) -> DataFrame:
    required_count = (
        get_required_modules(point_rules, excluded_ids).selectExpr("count(*)").scalar()
    )
    return count_unlocks(user_points, excluded_ids).filter(
        col("unlocked") == required_count
    )


def get_live_product_lines(
    posts: DataFrame,
    post_meta: DataFrame,
    order_items: DataFrame,
    order_item_meta: DataFrame,
    product_ids: Sequence[str],
) -> DataFrame:
    """Return one row per live subscription, owner attribute and line matching `product_ids`; duplicates fan out."""
    lines = get_product_lines(order_items, order_item_meta).filter(
        col("product_id").isin(*map(str, product_ids))
    )
    return lookup_join(
        filter_live_subscriptions(posts).join(
            extract_post_owners(post_meta), "post_id"
        ),
        lines,
        "post_id",
    )


def completion_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    product_ids: Sequence[str] = PRODUCT_IDS,
    excluded_ids: Sequence[int] = EXCLUDED_MODULE_IDS,
) -> DataFrame:
    """Export the emails of members who reached completion, once per qualifying line of their live subscriptions."""
    users, user_points, point_rules = read_tables(
        spark, source, "users", "user_points", "point_rules"
    )
    shop_tables = read_tables(
        spark, source, "posts", "post_meta", "order_items", "order_item_meta"
    )
    completed_members = find_members_with_all_modules(
        user_points, point_rules, excluded_ids
    ).join(select_account_emails(users), "user_id")
    lines = lookup_join(
        get_live_product_lines(*shop_tables, product_ids), completed_members, "user_id"
    )
    return export_report(lines, COMPLETION_CSV, output)


def unlock_progress(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Sequence[int] = EXCLUDED_MODULE_IDS,
) -> DataFrame:
    """List each member's missing required modules, and compare count-based with set-based completion."""
    users, user_points, point_rules = read_tables(
        spark, source, "users", "user_points", "point_rules"
    )
    required_modules = get_required_modules(point_rules, excluded_ids)
    # Collect only required modules, so that each member's array is bounded by the size of the rule table.
    per_member = (
        exclude_modules(filter_redemptions(user_points), excluded_ids)
        .select("user_id", "module_id")
        .distinct()
        .join(
            required_modules.selectExpr("module_id", "module_id AS required_id"),
            "module_id",
            "left",
        )
        .groupBy("user_id")
        .agg(expr("count(*) AS unlocked"), expr("collect_list(required_id) AS held"))
    )
    return (
        filter_existing_accounts(per_member, users)
        .withColumn(
            "needed",
            required_modules.selectExpr("sort_array(collect_list(module_id))").scalar(),
        )
        .withColumn("missing_modules", array_except("needed", "held"))
        .selectExpr(
            "user_id", "unlocked", "bigint(size(needed)) AS required", "missing_modules"
        )
        .selectExpr(
            "*",
            "unlocked = required AS complete_by_count",
            "size(missing_modules) = 0 AS complete_by_modules",
        )
    )
