"""Training and evaluation helpers for binary classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, exp, lit

from rosterflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# About one in this many split keys is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def linear_score(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Express a fitted linear model as a native column expression, so scoring stays in whole-stage codegen."""
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, coefficients, strict=True)
    )
    return sum(terms, lit(float(intercept)))


def fit_logistic_probability(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 0.01,
) -> Column:
    """Fit an L2-regularized logistic regression and return its predicted probability as a column expression.

    `label_col` must be boolean and the features non-null. Falls back to the smoothed base rate if a class is missing.
    """
    train_df = examples.select(
        feature_vector(features).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    total_count, positive_count = examples.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(train_df)
    return 1 / (
        1 + exp(-linear_score(features, model.coefficients.toArray(), model.intercept))
    )


def fit_and_score_random_forest(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    score_col: str,
    *,
    split_by: str,
) -> DataFrame:
    """Fit a random forest on rows with a non-null boolean `label_col`, and add each row's probability as `score_col`.

    A forest suits outcomes that arise from several distinct patterns. Also adds `held_out`, from a hash of `split_by`.
    Falls back to the smoothed base rate if a class is missing from the training set. Bootstrap samples are drawn per
    task, so scores vary slightly with the partitioning.
    """
    df = materialize(
        df.withColumn(
            "held_out", crc32(col(split_by).cast("string")) % HOLDOUT_MODULUS == 0
        )
    )
    assembled_df = df.withColumns(
        {"features": feature_vector(features), "label": col(label_col).cast("double")}
    )
    train_df = assembled_df.filter("label IS NOT NULL AND NOT held_out")
    total_count, positive_count = train_df.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(score_col, lit((positive_count + 1) / (total_count + 2)))
    model = RandomForestClassifier(
        numTrees=50, maxDepth=7, minInstancesPerNode=3, seed=0
    ).fit(train_df)
    scored = model.transform(assembled_df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(score_col)
    )
    log_holdout_metrics(
        scored.filter(f"held_out AND {label_col} IS NOT NULL"), score_col, label_col
    )
    return scored


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    total_count, positive_count = scored.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, total_count):
        return None
    predictions = scored.selectExpr(
        f"{score_col} AS rawPrediction", f"double({label_col}) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def log_holdout_metrics(holdout_df: DataFrame, score_col: str, label_col: str) -> None:
    """Log the ROC AUC on the holdout set."""
    auc = area_under_roc(holdout_df, score_col, label_col)
    log.info(
        "area under the ROC curve of %s against held-out %s: %s",
        score_col,
        label_col,
        auc,
    )
