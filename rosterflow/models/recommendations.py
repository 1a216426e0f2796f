"""Next-module recommendations for members."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence

from rosterflow.functions.times import epoch_seconds
from rosterflow.operators.joins import SideTable, with_share
from rosterflow.operators.ranking import (
    first_per_key,
    with_global_row_number,
    top_n_per_key,
)
from rosterflow.plans.points.modules import pair_consecutive_unlocks
from rosterflow.plans.points.transactions import get_first_unlocks
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# Each of a member's unlocks adds to the scores of its usual successors, with a weight that decays by recency rank.
DECAY = 0.7
POPULARITY_WEIGHT = 0.05

# Scores are summed in fixed point with this unit, so that ties and rankings do not depend on partitioning.
_VOTE_UNIT = 2.0**-56


def recommend_modules(unlocks: DataFrame, count: int) -> DataFrame:
    """Return the top `count` modules that each member has not unlocked yet.

    `unlocks` is the materialized output of `get_first_unlocks`. Scores come from observed transition probabilities
    between modules, with popularity as a tiebreaker and fallback. A member with n unlocks gets the n + `count` most
    popular modules as candidates, so enough remain after excluding those already unlocked.
    """
    transition_counts = (
        pair_consecutive_unlocks(unlocks).groupBy("from_module", "to_module").count()
    )
    transitions = SideTable.of(with_share(transition_counts, "from_module", "count"))
    # There is one row per member and module, so the catalogue size bounds each window partition.
    recency_window = Window.partitionBy("user_id").orderBy(
        desc("unlocked_at"), desc("module_id")
    )
    ranked_unlocks = unlocks.withColumn("age", row_number().over(recency_window))
    transition_scores = ranked_unlocks.join(
        transitions.for_join, col("module_id") == col("from_module")
    ).selectExpr(
        "user_id", "to_module AS module_id", f"share * pow({DECAY}, age - 1) AS score"
    )

    popularity_ranks = SideTable.of(
        with_global_row_number(
            unlocks.groupBy("module_id").count(), [desc("count"), "module_id"], "rank"
        )
    )
    popularity_scores = (
        unlocks.groupBy("user_id")
        .agg(explode(sequence(lit(1), F.count("*") + count)).alias("rank"))
        .join(popularity_ranks.for_join, "rank")
        .select(
            "user_id", "module_id", (POPULARITY_WEIGHT / col("rank")).alias("score")
        )
    )

    contributions = transition_scores.unionByName(popularity_scores).unionByName(
        unlocks, allowMissingColumns=True
    )
    candidates = contributions.groupBy("user_id", "module_id").agg(
        (F.sum((col("score") / _VOTE_UNIT).cast("long")) * _VOTE_UNIT).alias("score"),
        F.count("unlocked_at").alias("held"),
    )
    top_candidates = top_n_per_key(
        candidates.filter("held = 0"), ["user_id"], [desc("score"), "module_id"], count
    )
    return top_candidates.select("user_id", "place", "module_id", "score")


def hit_rate(recommendations: DataFrame, holdout_unlocks: DataFrame) -> float | None:
    """Return the fraction of members in both inputs whose next unlock was recommended, or None if none is in both."""
    next_unlocks = first_per_key(
        holdout_unlocks, ["user_id"], ["unlocked_at", "module_id"]
    )
    outcomes = recommendations.join(
        next_unlocks.selectExpr("user_id", "module_id AS next_module"), "user_id"
    )
    return outcomes.selectExpr(
        "try_divide(count_if(module_id = next_module), count_if(place = 1))"
    ).first()[0]


def module_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(2025, 1, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend the next modules for each member, based on all members' unlocks before `cutoff`."""
    unlocks = materialize(get_first_unlocks(read_table(spark, source, "user_points")))
    is_before_cutoff = col("unlocked_at") < epoch_seconds(cutoff)
    recommendations = materialize(
        recommend_modules(unlocks.filter(is_before_cutoff), count)
    )
    log.info(
        "hit rate on the held-out next unlocks: %s",
        hit_rate(recommendations, unlocks.filter(~is_before_cutoff)),
    )
    return recommendations
