"""Intermediate tables of the points reports, for debugging why a member is included or excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.points.completion import (
    find_members_with_all_modules,
    count_unlocks,
    get_live_product_lines,
)
from rosterflow.plans.points.ledger import build_ledger_entries
from rosterflow.settings import EXCLUDED_MODULE_IDS, PRODUCT_IDS
from rosterflow.sources.tables import read_table, read_tables


def full_ledger(spark: SparkSession, source: str, *, zone: str = "UTC") -> DataFrame:
    """Return ledger entries for all transactions with a matching account, without the row limit."""
    return build_ledger_entries(
        *read_tables(spark, source, "user_points", "users"), zone
    )


def unlock_counts(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Sequence[int] = EXCLUDED_MODULE_IDS,
) -> DataFrame:
    """Count the distinct modules that each member has unlocked towards completion."""
    return count_unlocks(read_table(spark, source, "user_points"), excluded_ids)


def completed_counts(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Sequence[int] = EXCLUDED_MODULE_IDS,
) -> DataFrame:
    """List the members whose unlock count equals the number of unlock rules, regardless of subscription status."""
    return find_members_with_all_modules(
        *read_tables(spark, source, "user_points", "point_rules"), excluded_ids
    )


def qualifying_lines(
    spark: SparkSession, source: str, *, product_ids: Sequence[str] = PRODUCT_IDS
) -> DataFrame:
    """List the live subscription lines that each yield one completion report row if their owner reaches completion."""
    users, *shop_tables = read_tables(
        spark, source, "users", "posts", "post_meta", "order_items", "order_item_meta"
    )
    lines = filter_existing_accounts(
        get_live_product_lines(*shop_tables, product_ids), users
    )
    return lines.select("post_id", "user_id", "order_item_id", "product_id")
