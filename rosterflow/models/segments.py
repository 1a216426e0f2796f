"""Member segmentation by logins, points earned and modules unlocked."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr, lit, log1p, stddev_pop, struct

from rosterflow.concurrency import run_concurrently
from rosterflow.models.fitting import feature_vector
from rosterflow.plans.logins.attempts import aggregate_login_totals
from rosterflow.plans.points.transactions import aggregate_points_totals
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

MEASURES = ("logins", "points_added", "modules")


def member_segments(
    spark: SparkSession, source: str, *, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster members with k-means on standardized log measures, numbering segments from least to most active.

    Members with identical measures are fitted as one weighted point. The lowest-cost model of `restarts` runs is used.
    """
    users, login_log, user_points = read_tables(
        spark, source, "users", "login_log", "user_points"
    )
    members = materialize(
        users.selectExpr("id AS user_id")
        .join(aggregate_login_totals(login_log), "user_id", "left")
        .join(aggregate_points_totals(user_points), "user_id", "left")
        .select("user_id", *MEASURES)
        .fillna(0)
    )
    if members.isEmpty():
        return members.withColumn("segment", lit(0))
    features = _standardize(members, [log1p(measure) for measure in MEASURES])

    train_df = materialize(
        members.groupBy(*MEASURES)
        .count()
        .select(feature_vector(features).alias("features"), "count")
    )
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = partial(
        KMeans, k=segments, weightCol="count", maxIter=100, tol=0.003, solver="row"
    )
    models = run_concurrently(
        spark, *(partial(k_means(seed=seed).fit, train_df) for seed in range(restarts))
    )
    centroids = sorted(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        key=sum,
    )

    distances = [
        sum(
            (feature - float(coord)) ** 2
            for feature, coord in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    ]
    nearest_cluster = expr("int(array_position(distances, array_min(distances))) - 1")
    return (
        members.withColumn("distances", array(*distances))
        .withColumn("segment", nearest_cluster)
        .drop("distances")
    )


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
