"""Expressions and transforms for `user_points`. The sign comes from the status, as the stored sign is unreliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when


def absolute_points() -> Column:
    return expr("abs(coalesce(user_points, 0))")


def points_granted() -> Column:
    return when(col("points_status") == "added", absolute_points()).otherwise(0)


def points_spent() -> Column:
    return when(
        col("points_status").isin("deducted", "expired"), absolute_points()
    ).otherwise(0)


def balance_change() -> Column:
    return points_granted() - points_spent()


def is_module_unlock() -> Column:
    return expr(
        "points_flag = 'redeemed' AND user_id IS NOT NULL AND module_id IS NOT NULL"
    )


def filter_redemptions(user_points: DataFrame) -> DataFrame:
    """Return the transactions that unlock a module. A member can redeem the same module more than once."""
    return user_points.filter(is_module_unlock())


def get_first_unlocks(user_points: DataFrame) -> DataFrame:
    """Return the earliest dated redemption per `user_id` and `module_id`, as `unlocked_at` in epoch seconds."""
    dated_redemptions = filter_redemptions(user_points).filter("transaction_date > 0")
    return dated_redemptions.groupBy("user_id", "module_id").agg(
        F.min("transaction_date").alias("unlocked_at")
    )


def aggregate_points_totals(user_points: DataFrame) -> DataFrame:
    """Compute `points_added`, `points_balance` and the number of distinct unlocked `modules` per `user_id`."""
    return user_points.groupBy("user_id").agg(
        F.sum(points_granted()).alias("points_added"),
        F.sum(balance_change()).alias("points_balance"),
        count_distinct(when(is_module_unlock(), col("module_id"))).alias("modules"),
    )
