"""Engagement metrics for mailing list recipients across all campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rosterflow.functions.text import normalize_email
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.email.events import (
    METRIC_NAMES,
    deduplicate_events,
    read_opens_and_clicks,
)
from rosterflow.settings import AS_OF, HORIZONS
from rosterflow.sinks.csv import CsvLayout, export_report
from rosterflow.sources.feeds import parse_audience_members
from rosterflow.sources.tables import read_table

UNENGAGED_CSV = CsvLayout(
    {name: name for name in ("email", "last_activity", "audiences")}, order=["email"]
)


def _read_audience_members(spark: SparkSession, source: str) -> DataFrame:
    members = parse_audience_members(read_table(spark, source, "feed_pages"))
    return members.filter("email != ''").withColumn("email", normalize_email("email"))


def _read_activity_before(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    return (
        read_opens_and_clicks(spark, source)
        .filter("profile_id IS NOT NULL")
        .filter(col("ts") < timestamp_literal(as_of))
    )


def engagement_by_weeks(
    spark: SparkSession,
    source: str,
    *,
    weeks: Sequence[int] = HORIZONS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count each recipient's opens and clicks across all their profiles, for each lookback window in `weeks`."""
    window_starts = {
        num_weeks: timestamp_literal(as_of - timedelta(weeks=num_weeks))
        for num_weeks in weeks
    }
    count_exprs = {
        f"{kind}_{num_weeks}": count_if((col("kind") == kind) & (col("ts") >= start))
        for num_weeks, start in window_starts.items()
        for kind in METRIC_NAMES
    }
    recent_events = _read_activity_before(spark, source, as_of).filter(
        col("ts") >= window_starts[max(window_starts)]
    )
    per_profile = (
        deduplicate_events(recent_events, "profile_id", "kind", "ts")
        .groupBy("profile_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    profiles = (
        _read_audience_members(spark, source).select("email", "profile_id").distinct()
    )
    per_email = (
        lookup_join(profiles, per_profile, "profile_id", "left")
        .groupBy("email")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs))
    )
    stack_args = ", ".join(
        f"{num_weeks:d}, opened_{num_weeks}, clicked_{num_weeks}"
        for num_weeks in window_starts
    )
    unpivoted = per_email.selectExpr(
        "email",
        f"stack({len(window_starts)}, {stack_args}) AS (weeks, opened, clicked)",
    )
    return unpivoted.select("weeks", "email", "opened", "clicked")


def unengaged_recipients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    idle_days: int = 90,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export recipients with no opens or clicks on any profile in the last `idle_days` days, as removal candidates."""
    last_activity = (
        _read_activity_before(spark, source, as_of)
        .groupBy("profile_id")
        .agg(F.max("ts").alias("ts"))
    )
    unengaged = (
        lookup_join(
            _read_audience_members(spark, source), last_activity, "profile_id", "left"
        )
        .groupBy("email")
        .agg(
            F.expr("max(ts) AS last_activity"),
            F.expr("count(DISTINCT audience_id) AS audiences"),
        )
        .filter(
            col("last_activity").isNull()
            | (col("last_activity") < timestamp_literal(as_of - timedelta(idle_days)))
        )
    )
    return export_report(unengaged, UNENGAGED_CSV, output)
