"""Subscription churn, cohort retention and survival analysis.

Terms are pre-aggregated by month or duration before any window function runs, so the size of each plan or
customer partition is bounded by the date range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    least,
    product,
    try_divide,
)

from rosterflow.functions.times import (
    month_from_number,
    month_number,
    timestamp_literal,
)
from rosterflow.operators.joins import attach_counts
from rosterflow.plans.subscriptions.terms import (
    read_owned_terms,
    read_terms,
    effective_end_time,
)
from rosterflow.settings import AS_OF
from rosterflow.storage.scratch import materialize


def monthly_subscription_flow(spark: SparkSession, source: str) -> DataFrame:
    """Compute active, started and ended term counts and the churn rate per plan and month."""
    counts = materialize(
        read_terms(spark, source)
        .groupBy(
            "plan",
            month_number("started_at").alias("start"),
            month_number("ended_at").alias("stop"),
        )
        .agg(count("*").alias("terms"))
    )
    months = counts.selectExpr(
        "sequence(min(start), max(greatest(start, stop)))"
    ).scalar()
    spine = (
        counts.select("plan")
        .distinct()
        .withColumn("months", months)
        .selectExpr("plan", "explode(months) AS month")
    )
    starts = counts.groupBy("plan", col("start").alias("month")).agg(
        expr("sum(terms) AS started")
    )
    ends = counts.groupBy("plan", col("stop").alias("month")).agg(
        expr("sum(terms) AS ended"), expr("sum(IF(start < stop, terms, 0)) AS churned")
    )
    flow = attach_counts(
        attach_counts(spine, starts, ["plan", "month"]), ends, ["plan", "month"]
    )
    return (
        flow.withColumn(
            "closing",
            expr("sum(started - ended)").over(
                Window.partitionBy("plan").orderBy("month")
            ),
        )
        .withColumn("opening", expr("closing - started + ended"))
        .select(
            "plan",
            month_from_number("month").alias("month_start"),
            "opening",
            "started",
            "ended",
            "closing",
            try_divide("churned", "opening").alias("churn_rate"),
        )
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each monthly customer cohort with an active term at each subsequent month end."""
    intervals = (
        read_owned_terms(spark, source)
        .groupBy("user_id", month_number("started_at").alias("start"))
        .agg(F.max(month_number(effective_end_time())).alias("stop"))
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    prev_stop = F.max("stop").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Exclude months covered by the customer's earlier intervals to avoid double counting.
    counts = materialize(
        intervals.withColumns(
            {
                "cohort": F.min("start").over(user_window),
                "adds_from": greatest("start", prev_stop),
            }
        )
        .groupBy("cohort", "adds_from", "stop")
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(start = cohort) AS new"),
            expr("max(start) AS start"),
        )
    )
    last_month = counts.selectExpr("max(start)").scalar()
    counts = counts.withColumn("last_month", last_month)
    spine = (
        counts.groupBy("cohort", "last_month")
        .agg(expr("sum(new) AS cohort_size"))
        .selectExpr(
            "cohort", "cohort_size", "explode(sequence(cohort, last_month)) AS month"
        )
    )
    retained = (
        counts.filter("adds_from <= least(stop - 1, last_month)")
        .selectExpr(
            "cohort",
            "customers",
            "explode(sequence(adds_from, least(stop - 1, last_month))) AS month",
        )
        .groupBy("cohort", "month")
        .agg(expr("sum(customers) AS retained"))
    )
    return (
        attach_counts(spine, retained, ["cohort", "month"])
        .withColumn("months_after", expr("month - cohort"))
        .withColumn("cohort", month_from_number("cohort"))
        .selectExpr(
            "cohort",
            "months_after",
            "cohort_size",
            "retained",
            "retained / cohort_size AS retention",
        )
    )


def subscription_survival(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per plan, treating terms still active at `as_of` as right-censored."""
    cutoff = timestamp_literal(as_of)
    durations = (
        read_terms(spark, source)
        .filter(col("started_at") < cutoff)
        .groupBy(
            "plan",
            datediff(least("ended_at", cutoff), "started_at").alias("duration_days"),
        )
        .agg(
            count("*").alias("terms"), count_if(col("ended_at") < cutoff).alias("ended")
        )
    )
    plan_window = Window.partitionBy("plan")
    return (
        durations.withColumn(
            "at_risk", F.sum("terms").over(plan_window.orderBy(desc("duration_days")))
        )
        .filter("ended > 0")
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(
                plan_window.orderBy("duration_days")
            ),
        )
        .select("plan", "duration_days", "at_risk", "ended", "survival")
    )
