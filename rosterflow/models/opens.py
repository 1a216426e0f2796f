"""Email open propensity and detection of automated opens and clicks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log1p

from rosterflow.functions.times import calendar_date, timestamp_literal
from rosterflow.models.fitting import fit_logistic_probability, log_holdout_metrics
from rosterflow.models.history import Snapshots
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.email.events import deduplicate_events, read_opens_and_clicks
from rosterflow.storage.scratch import materialize

ACTIVITY_WINDOW_DAYS = (7, 30, 90, 180)


def open_propensity(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(2025, 6, 1),
    days: int = 30,
    training_periods: int = 4,
) -> DataFrame:
    """Predict the probability that each known profile opens an email within `days` days after `cutoff`.

    `training_periods` limits the training set to that many periods of `days` days before the cutoff, with one example
    per profile and period. Features use the full history, and every profile is scored.
    """
    snapshots = Snapshots(cutoff, days, training_periods)
    events = read_opens_and_clicks(spark, source).filter("profile_id IS NOT NULL")
    event_filters = {
        "opens": col("kind") == "opened",
        "clicks": col("kind") == "clicked",
    }
    unique_events = deduplicate_events(events, "profile_id", "kind", "ts")
    activity = snapshots.activity(
        unique_events, "profile_id", "ts", event_filters, ACTIVITY_WINDOW_DAYS
    )
    positive_labels = (
        snapshots.repeat(events.filter(event_filters["opens"]))
        .filter(
            (col("ts") >= col("now")) & (col("ts") < col("now") + lit(timedelta(days)))
        )
        .selectExpr("profile_id", "snapshot", "true AS opened_next")
        .distinct()
    )
    examples = materialize(
        activity.join(positive_labels, ["profile_id", "snapshot"], "left").fillna(
            False, ["opened_next"]
        )
    )
    count_cols = [
        f"{kind}_{window}" for kind in event_filters for window in ACTIVITY_WINDOW_DAYS
    ]
    features = [log1p(name) for name in (*count_cols, "idle_days", "known_days")]
    propensity = fit_logistic_probability(
        examples.filter("snapshot > 0"), features, "opened_next"
    )
    scored = examples.filter("snapshot = 0").select(
        "profile_id", propensity.alias("propensity"), "opened_next"
    )
    log_holdout_metrics(scored, "propensity", "opened_next")
    return scored


def automated_open_detection(
    spark: SparkSession,
    source: str,
    *,
    holdout_from: datetime = datetime(2025, 6, 1),
    threshold: float = 0.5,
) -> DataFrame:
    """Score each open and click by how closely its profile's activity that day resembles an email scanner.

    The platform sets `machine_open` (true or false) on only some events. Flags before `holdout_from` are the training
    labels, and the rest form the holdout set. The model uses only behavioural features, so it also scores unlabelled
    events. Events without a profile have no features and get a null score.
    """
    tagged_events = read_opens_and_clicks(spark, source, "message_id", "machine_open")
    platform_flag = col("machine_open").try_cast("boolean").alias("platform_flag")
    day = calendar_date("ts").alias("day")
    hour = F.hour("ts").alias("hour")
    events = materialize(
        deduplicate_events(
            tagged_events, "profile_id", "kind", day, hour, "message_id", platform_flag
        )
    )
    daily_activity = materialize(
        events.filter("profile_id IS NOT NULL")
        .groupBy("profile_id", "day")
        .agg(
            expr("count(*) AS events"),
            expr("count(DISTINCT message_id) AS messages"),
            expr("bit_count(bit_or(shiftleft(1, hour))) AS active_hours"),
            expr("avg(int(kind = 'clicked')) AS click_share"),
            expr("avg(int(platform_flag)) > 0.5 AS marked_machine"),
        )
    )
    features = [
        *map(log1p, ("events", "messages", "active_hours")),
        expr("ln(events / greatest(messages, 1))"),
        col("click_share"),
    ]
    examples = daily_activity.filter("marked_machine IS NOT NULL")
    is_held_out = col("day") >= calendar_date(timestamp_literal(holdout_from))
    score = fit_logistic_probability(
        examples.filter(~is_held_out), features, "marked_machine"
    ).alias("machine_score")
    log_holdout_metrics(
        examples.filter(is_held_out).select(score, "marked_machine"),
        "machine_score",
        "marked_machine",
    )

    is_automated = coalesce(
        "platform_flag", col("machine_score") >= threshold, lit(False)
    )
    return lookup_join(
        events,
        daily_activity.select("profile_id", "day", score),
        ["profile_id", "day"],
        "left",
    ).select(
        "event_id",
        "profile_id",
        "kind",
        "day",
        "platform_flag",
        "machine_score",
        is_automated.alias("automated"),
    )
