"""Points balances, monthly totals and aging of unspent points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, least, lit

from rosterflow.functions.labels import points_status_label
from rosterflow.functions.times import (
    epoch_day,
    epoch_to_timestamp,
    format_month,
    month_start,
    timestamp_literal,
)
from rosterflow.operators.running import with_running_sum
from rosterflow.plans.points.transactions import (
    absolute_points,
    balance_change,
    points_granted,
    points_spent,
)
from rosterflow.settings import AS_OF
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize


def points_running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each member's running balance, ordered by transaction date rather than insertion order."""
    transactions = read_table(spark, source, "user_points").filter(
        "user_id IS NOT NULL"
    )
    changes = transactions.select(
        "id", "user_id", "transaction_date", balance_change().alias("delta")
    )
    return with_running_sum(
        changes, ["user_id"], ["transaction_date", "id"], "delta", "balance"
    ).drop("transaction_date")


def points_monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions, members and points by month and status, with subtotals and a grand total."""
    per_member = materialize(
        read_table(spark, source, "user_points")
        .groupBy(
            month_start(epoch_to_timestamp("transaction_date")).alias("month"),
            "points_status",
            "user_id",
        )
        .agg(count("*").alias("transactions"), F.sum(absolute_points()).alias("points"))
        .withColumn("period", coalesce(format_month("month"), lit("unknown")))
        .withColumn("status", points_status_label("points_status"))
        .drop("month", "points_status")
    )
    aggregates = [
        expr("coalesce(sum(transactions), 0) AS transactions"),
        expr("count(DISTINCT user_id) AS members"),
        expr("coalesce(sum(points), 0) AS points"),
    ]
    level = expr("array('detail', 'period', 'status')[int(grouping_id())] AS level")
    groups = per_member.groupingSets(
        [("period", "status"), ("period",), ("status",)], "period", "status"
    )
    # Compute the grand total separately: unlike a grouping set, a global aggregate returns a row for empty input.
    grand_total = per_member.agg(lit("total").alias("level"), *aggregates)
    return (
        groups.agg(level, *aggregates)
        .unionByName(grand_total, allowMissingColumns=True)
        .fillna("all", ["period", "status"])
        .select("level", "period", "status", "transactions", "members", "points")
    )


def unspent_points_aging(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the grants with unspent points and their ages, assuming first-in, first-out (FIFO) spending.

    Each member's total spending is sorted before their first grant, so the running balance turns positive at the
    first grant with points remaining.
    """
    transactions = read_table(spark, source, "user_points").filter(
        "user_id IS NOT NULL"
    )
    grants = transactions.select(
        "id", "user_id", "transaction_date", points_granted().alias("change")
    ).filter("change > 0")
    spending = materialize(
        transactions.filter(points_spent() > 0)
        .groupBy("user_id")
        .agg((-F.sum(absolute_points())).alias("change"))
    )
    changes = grants.unionByName(spending, allowMissingColumns=True)
    return (
        with_running_sum(
            changes, ["user_id"], ["transaction_date", "id"], "change", "balance"
        )
        .filter("balance > 0")
        .select(
            "id",
            "user_id",
            col("change").alias("granted"),
            least("change", "balance").alias("remaining"),
            datediff(timestamp_literal(as_of), epoch_day("transaction_date")).alias(
                "age_days"
            ),
        )
    )
