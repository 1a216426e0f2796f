"""Subscriber churn prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    expr,
    lit,
    log1p,
    lower,
    when,
)

from rosterflow.functions.times import epoch_to_timestamp
from rosterflow.models.fitting import fit_logistic_probability, log_holdout_metrics
from rosterflow.models.history import Snapshots
from rosterflow.plans.logins.attempts import filter_successful_logins
from rosterflow.plans.points.transactions import filter_redemptions
from rosterflow.plans.subscriptions.terms import read_owned_terms, effective_end_time
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

ACTIVITY_WINDOW_DAYS = (14, 45, 180)
_DAYS_PER_YEAR = 365


def _is_active_at(timestamp: Column) -> Column:
    return (col("started_at") < timestamp) & (effective_end_time() >= timestamp)


def subscriber_snapshots(terms: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Build point-in-time subscription features and the `churned` label per snapshot and active subscriber.

    To avoid label leakage, features use a term's end time only to check whether it precedes the snapshot.
    """
    snapshot_time = col("now")
    is_active = _is_active_at(snapshot_time)
    term_age_days = datediff(snapshot_time, "started_at")
    is_yearly = lower("plan") == "year"
    # Yearly terms rarely end between renewal dates.
    is_locked_in = is_yearly & (
        term_age_days % _DAYS_PER_YEAR + snapshots.step_days < _DAYS_PER_YEAR
    )
    return (
        snapshots.repeat(terms)
        .groupBy("user_id", "snapshot")
        .agg(
            count_if(is_active).alias("running_terms"),
            count_if(col("ended_at") < snapshot_time).alias("ended_terms"),
            F.max(when(is_active, term_age_days)).alias("term_days"),
            bool_or(is_active & is_yearly).alias("yearly"),
            bool_or(is_active & is_locked_in).alias("bound"),
            (
                ~bool_or(
                    _is_active_at(snapshot_time + lit(timedelta(snapshots.step_days)))
                )
            ).alias("churned"),
        )
        .filter("running_terms > 0")
    )


def churn_risk(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(2025, 4, 1),
    days: int = 90,
    training_periods: int = 8,
) -> DataFrame:
    """Predict the probability that each subscriber active at `cutoff` has churned `days` days later.

    `training_periods` limits the training set to that many periods of `days` days before the cutoff, with one example
    per subscriber and period. Features use the full history, and every subscriber is scored.
    """
    login_log, user_points = read_tables(spark, source, "login_log", "user_points")
    snapshots = Snapshots(cutoff, days, training_periods)
    logins = filter_successful_logins(login_log).selectExpr(
        "user_id", "login_time AS time", "true AS is_login"
    )
    unlocks = filter_redemptions(user_points).select(
        "user_id",
        epoch_to_timestamp("transaction_date").alias("time"),
        lit(False).alias("is_login"),
    )
    event_filters = {"logins": col("is_login"), "unlocks": ~col("is_login")}
    activity = snapshots.activity(
        logins.unionByName(unlocks),
        "user_id",
        "time",
        event_filters,
        ACTIVITY_WINDOW_DAYS,
    )
    examples = materialize(
        subscriber_snapshots(read_owned_terms(spark, source), snapshots).join(
            activity, ["user_id", "snapshot"], "left"
        )
    )
    features = [
        *(
            expr(f"log1p(coalesce({kind}_{window}, 0))")
            for kind in event_filters
            for window in ACTIVITY_WINDOW_DAYS
        ),
        expr(f"log1p(least(idle_days, term_days, {_DAYS_PER_YEAR}))"),
        *map(log1p, ("term_days", "running_terms", "ended_terms")),
        *map(col, ("yearly", "bound")),
    ]
    risk = fit_logistic_probability(
        examples.filter("snapshot > 0"), features, "churned"
    )
    scored = examples.filter("snapshot = 0").select(
        "user_id", risk.alias("risk"), "churned"
    )
    log_holdout_metrics(scored, "risk", "churned")
    return scored
