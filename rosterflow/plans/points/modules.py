"""Module co-occurrence and unlock sequence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterflow.operators.joins import with_share
from rosterflow.operators.overlap import count_shared_holders
from rosterflow.operators.ranking import exact_medians
from rosterflow.operators.running import with_previous_row
from rosterflow.plans.points.transactions import get_first_unlocks, filter_redemptions
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize


def module_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of modules unlocked by the same members."""
    redemptions = filter_redemptions(read_table(spark, source, "user_points"))
    cooccurrences = materialize(
        count_shared_holders(redemptions, "user_id", "module_id")
    )
    module_totals = cooccurrences.filter("item_a = item_b")
    member_count = redemptions.selectExpr("count(DISTINCT user_id)").scalar()
    return (
        cooccurrences.filter("item_a < item_b")
        .join(module_totals.selectExpr("item_a", "shared AS members_a"), "item_a")
        .join(module_totals.selectExpr("item_b", "shared AS members_b"), "item_b")
        .selectExpr(
            "item_a AS module_a",
            "item_b AS module_b",
            "shared AS members_both",
            "members_a",
            "members_b",
        )
        .withColumn(
            "lift",
            expr("double(members_both)")
            * member_count
            / expr("double(members_a) * members_b"),
        )
    )


def pair_consecutive_unlocks(unlocks: DataFrame) -> DataFrame:
    """Pair each member's consecutive unlocks and compute the `seconds` between them.

    `unlocks` is the materialized output of `get_first_unlocks`.
    """
    return (
        with_previous_row(unlocks, ["user_id"], ["unlocked_at", "module_id"])
        .filter("previous IS NOT NULL")
        .withColumn("seconds", expr("unlocked_at - previous.unlocked_at"))
        .selectExpr(
            "previous.module_id AS from_module", "module_id AS to_module", "seconds"
        )
    )


def module_paths(spark: SparkSession, source: str) -> DataFrame:
    """Count the transitions between consecutively unlocked modules, with their share and median duration."""
    transitions = pair_consecutive_unlocks(
        materialize(get_first_unlocks(read_table(spark, source, "user_points")))
    )
    paths = with_share(
        exact_medians(transitions, ["from_module", "to_module"], "seconds"),
        "from_module",
        "count",
    )
    return paths.selectExpr(
        "from_module",
        "to_module",
        "count AS members",
        "share",
        "median AS median_seconds",
    )
