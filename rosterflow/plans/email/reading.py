"""Analyze open and click behavior using only the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, hll_sketch_agg, lit

from rosterflow.functions.times import (
    calendar_date,
    format_day,
    format_month,
    month_start,
    seconds_between,
)
from rosterflow.operators.documents import with_flat_object
from rosterflow.operators.joins import attach_counts, lookup_join
from rosterflow.operators.ranking import top_n_per_key
from rosterflow.operators.running import as_of_join
from rosterflow.plans.email.events import (
    deduplicate_events,
    count_events_by_kind,
    read_opens_and_clicks,
)
from rosterflow.sinks.tables import publish_table
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error below 1%.
REACH_SKETCH_BITS = 14


def click_open_lag(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each click to the latest open for the same profile and message, and compute the lag in seconds."""
    tagged = read_opens_and_clicks(spark, source, "message_id").filter(
        "profile_id IS NOT NULL"
    )
    events = materialize(
        deduplicate_events(
            tagged.filter("message_id IS NOT NULL"),
            "profile_id",
            "message_id",
            "kind",
            "ts",
        )
    )
    clicks = events.filter("kind = 'clicked'")
    opens = events.filter("kind = 'opened'")
    joined = as_of_join(
        clicks,
        opens,
        ["profile_id", "message_id"],
        "ts",
        "event_id",
        {"opened_at": col("ts")},
    )
    return joined.select(
        "event_id",
        "profile_id",
        "message_id",
        "opened_at",
        seconds_between("opened_at", "ts").alias("lag_seconds"),
    )


def engagement_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Count opens, clicks and distinct readers for each of the 168 hours of the week (UTC), to choose send times."""
    hour_of_week = expr("weekday(ts) * 24 + hour(ts) AS hour_of_week")
    counts = (
        deduplicate_events(
            read_opens_and_clicks(spark, source), "kind", "profile_id", hour_of_week
        )
        .groupBy("hour_of_week")
        .agg(
            *count_events_by_kind("opens", "clicks"),
            expr("count(DISTINCT profile_id) AS readers"),
        )
    )
    hour_spine = spark.range(7 * 24, numPartitions=1).selectExpr(
        "int(id) AS hour_of_week"
    )
    return attach_counts(hour_spine, counts, "hour_of_week").selectExpr(
        "int(hour_of_week div 24) + 1 AS weekday",
        "hour_of_week % 24 AS hour_of_day",
        "opens",
        "clicks",
        "readers",
    )


def top_links(spark: SparkSession, source: str, *, count: int = 3) -> DataFrame:
    """Return the top `count` links per message, ranked by distinct clickers and then by total clicks."""
    clicks = read_opens_and_clicks(spark, source, "message_id", "url").filter(
        "kind = 'clicked'"
    )
    link_counts = (
        deduplicate_events(
            clicks.filter("message_id IS NOT NULL AND url IS NOT NULL"),
            "message_id",
            "url",
            "profile_id",
        )
        .groupBy("message_id", "url")
        .agg(expr("count(DISTINCT profile_id) AS clickers"), expr("count(*) AS clicks"))
    )
    ranked = top_n_per_key(
        link_counts, ["message_id"], [desc("clickers"), desc("clicks"), "url"], count
    )
    return ranked.select("message_id", "place", "url", "clickers", "clicks")


def event_property_drift(spark: SparkSession, source: str) -> DataFrame:
    """Track monthly coverage of event property keys, to detect a renamed key before it breaks attribution.

    There are few distinct key sets, so events are pre-aggregated by key set before the keys are exploded.
    """
    parsed = with_flat_object(
        read_table(spark, source, "email_events"),
        "props",
        "map<string,string>",
        "properties",
    )
    keys = expr("array_distinct(map_keys(properties)) AS keys")
    blank_keys = expr(
        "filter(map_entries(properties), entry -> coalesce(entry.value, '') = '').key AS blank_keys"
    )
    key_set_counts = materialize(
        deduplicate_events(
            parsed,
            month_start("ts").alias("month_start"),
            "metric_id",
            keys,
            blank_keys,
        )
        .groupBy("month_start", "metric_id", "keys", "blank_keys")
        .agg(F.count("*").alias("events"))
    )
    totals = key_set_counts.groupBy("month_start", "metric_id").agg(
        expr("sum(events) AS total")
    )
    property_counts = (
        key_set_counts.withColumn("property", explode("keys"))
        .groupBy("month_start", "metric_id", "property")
        .agg(
            expr("sum(events) AS present"),
            expr("sum(IF(array_contains(blank_keys, property), events, 0)) AS blank"),
        )
    )
    with_totals = lookup_join(property_counts, totals, ["month_start", "metric_id"])
    return with_totals.withColumn("coverage", expr("present / total")).drop("total")


def build_daily_reach_sketches(email_events: DataFrame) -> DataFrame:
    """Compute min and max timestamps and an HLL sketch of profiles per metric and day. Duplicates have no effect."""
    return (
        email_events.filter("profile_id != ''")
        .groupBy("metric_id", calendar_date("ts").alias("day"))
        .agg(
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            hll_sketch_agg("profile_id", REACH_SKETCH_BITS).alias("profiles"),
        )
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time reach using only the output of `build_daily_reach_sketches`."""
    return (
        sketches.withColumn(
            "period", explode(array(format_day("day"), format_month("day"), lit("all")))
        )
        .groupBy("metric_id", "period")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("hll_sketch_estimate(hll_union_agg(profiles)) AS reach"),
        )
    )


def approx_email_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish an HLL sketch of profiles per metric and day, and merge them to estimate reach for longer periods."""
    return estimate_reach_from_sketches(
        publish_table(
            build_daily_reach_sketches(read_table(spark, source, "email_events")),
            output,
        )
    )
