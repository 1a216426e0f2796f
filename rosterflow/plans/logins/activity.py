"""Login activity metrics: active member counts and login streaks.

Each job first deduplicates the log to one row per member and day or week. Rows per member are then bounded by the
date range regardless of login volume, so windows partitioned by member are safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    least,
    lit,
    row_number,
    trunc,
    try_divide,
)

from rosterflow.functions.labels import login_succeeded
from rosterflow.functions.times import calendar_date
from rosterflow.operators.joins import attach_counts
from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.logins.attempts import filter_dated_successful_logins
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

TRAILING_DAYS = (1, 7, 28)


def _get_active_periods(
    login_log: DataFrame, users: DataFrame, period: Column
) -> DataFrame:
    return filter_existing_accounts(
        filter_dated_successful_logins(login_log).select("user_id", period).distinct(),
        users,
    )


def daily_logins(spark: SparkSession, source: str) -> DataFrame:
    """Count attempts, failures, active members and first-time members per day."""
    login_log, users = read_tables(spark, source, "login_log", "users")
    login_day = calendar_date("login_time").alias("login_day")
    attempt_counts = (
        login_log.filter("login_time IS NOT NULL")
        .groupBy(login_day)
        .agg(
            count("*").alias("attempts"), count_if(login_succeeded()).alias("successes")
        )
        .withColumn("failures", expr("attempts - successes"))
    )
    member_counts = (
        _get_active_periods(login_log, users, login_day)
        .withColumn("first_day", F.min("login_day").over(Window.partitionBy("user_id")))
        .groupBy("login_day")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(login_day = first_day) AS first_time_members"),
        )
    )
    return attach_counts(attempt_counts, member_counts, "login_day")


def rolling_active_members(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active member counts for every date.

    Each member is counted once per date, using their latest login on or before it. Login days are pre-aggregated
    by the number of days until the next login (capped at the longest window), so only the aggregates are exploded.
    """
    login_log, users = read_tables(spark, source, "login_log", "users")
    next_login_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = materialize(
        _get_active_periods(login_log, users, calendar_date("login_time").alias("day"))
        .withColumn(
            "latest_for",
            least(datediff(next_login_day, "day"), lit(max(TRAILING_DAYS))),
        )
        .groupBy("day", "latest_for")
        .agg(count("*").alias("members"))
    )
    active_counts = (
        interval_counts.selectExpr(
            "day", "members", "explode(sequence(0, latest_for - 1)) AS age"
        )
        .groupBy(date_add("day", "age").alias("login_day"))
        .agg(
            *(
                expr(f"sum(IF(age < {days}, members, 0)) AS active_{days}d")
                for days in TRAILING_DAYS
            )
        )
    )
    date_spine = interval_counts.selectExpr(
        "explode(sequence(min(day), max(day))) AS login_day"
    )
    stickiness = try_divide("active_1d", "active_28d")
    return attach_counts(date_spine, active_counts, "login_day").withColumn(
        "stickiness", stickiness
    )


def login_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each member's longest and latest streak of consecutive weeks (Monday to Sunday) with a login."""
    login_log, users = read_tables(spark, source, "login_log", "users")
    active_weeks = _get_active_periods(
        login_log, users, trunc(calendar_date("login_time"), "week").alias("monday")
    )
    # Gaps and islands: subtracting row_number weeks maps every week in a streak to the same date.
    streak_key = date_sub(
        "monday", 7 * row_number().over(Window.partitionBy("user_id").orderBy("monday"))
    )
    streaks = (
        active_weeks.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(expr("int(count(*)) AS weeks"), expr("min(monday) AS start"))
    )
    return streaks.groupBy("user_id").agg(
        expr("int(sum(weeks)) AS active_weeks"),
        expr("max(weeks) AS longest_weeks"),
        expr("min_by(start, struct(-weeks, start)) AS longest_start"),
        expr("max_by(weeks, start) AS latest_weeks"),
    )
