"""Login volume forecasting and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    log2,
    pmod,
    when,
)

from rosterflow.functions.text import null_if_empty
from rosterflow.functions.times import calendar_date, timestamp_literal
from rosterflow.models.fitting import feature_vector, linear_score
from rosterflow.operators.joins import attach_counts
from rosterflow.operators.running import OrderedGroups
from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.logins.attempts import filter_dated_successful_logins
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize

# Half-life of the forecast's exponentially decaying sample weights.
HALF_LIFE_DAYS = 42

# Shorter histories are padded with zero-login days so that every weekday is represented.
MIN_HISTORY_DAYS = 14

# Weekdays and weekends are bucketed separately into time slots of this many hours.
HOURS_PER_SLOT = 3
_SLOTS = 2 * 24 // HOURS_PER_SLOT

# Smoothing prior: a pseudocount of logins per member, spread uniformly across the time slots.
PRIOR_LOGINS = 4

# The number of unseen IPs is assumed to be the member's number of known IPs plus this constant.
UNSEEN_ADDRESSES = 16


def login_forecast(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(2025, 6, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily successful logins from the cutoff date using trend and weekly seasonality, alongside actuals."""
    start_date = calendar_date(timestamp_literal(cutoff))
    daily_counts = materialize(
        filter_dated_successful_logins(read_table(spark, source, "login_log"))
        .groupBy(datediff("login_time", start_date).alias("day"))
        .agg(count("*").alias("actual"))
    )
    calendar = daily_counts.selectExpr(
        f"explode(sequence(least(min(day), -{MIN_HISTORY_DAYS}), {days - 1:d})) AS day"
    )
    series = attach_counts(calendar, daily_counts, "day")

    features = [
        col("day"),
        *(pmod("day", lit(7)) == weekday for weekday in range(1, 7)),
    ]
    train_df = series.filter("day < 0").select(
        feature_vector(features).alias("features"),
        log1p("actual").alias("label"),
        F.pow(2.0, col("day") / HALF_LIFE_DAYS).alias("weight"),
    )
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(
        train_df
    )
    forecast = greatest(
        expm1(linear_score(features, model.coefficients.toArray(), model.intercept)),
        lit(0.0),
    )
    login_day = date_add(start_date, "day")
    return series.filter("day >= 0").select(
        login_day.alias("login_day"), forecast.alias("forecast"), "actual"
    )


def login_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each successful login by the surprisal, in bits, of its IP address and time slot for that member."""
    return score_logins(*read_tables(spark, source, "login_log", "users"))


def score_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute `address_bits`, `time_bits` and their sum, `score`, for dated successful logins of existing accounts.

    Each login is scored only against the member's prior logins, so later activity cannot mask an anomaly.
    `address_bits` is 0 if the IP is missing or the member has no prior IP.
    """
    slot = expr(
        f"int(hour(login_time) div {HOURS_PER_SLOT}) + IF(weekday(login_time) < 5, 0, 24) AS slot"
    )
    logins = filter_dated_successful_logins(attempts).select(
        "id", "user_id", "login_time", null_if_empty("ip").alias("ip"), slot
    )

    def with_prior_counts(
        df: DataFrame, keys: list[str], **conditions: str
    ) -> DataFrame:
        indicators = {
            name: expr(f"int({condition})") for name, condition in conditions.items()
        }
        return (
            OrderedGroups.of(materialize(df), keys, ["login_time", "id"])
            .preceding(sums=indicators)
            .rows
        )

    history = with_prior_counts(
        filter_existing_accounts(logins, users), ["user_id", "ip"], from_address="true"
    )
    history = with_prior_counts(history, ["user_id", "slot"], in_slot="true")
    history = with_prior_counts(
        history,
        ["user_id"],
        logins="true",
        addressed="ip IS NOT NULL",
        addresses="ip IS NOT NULL AND from_address = 0",
    )
    slot_probability = (col("in_slot") + PRIOR_LOGINS / _SLOTS) / (
        col("logins") + PRIOR_LOGINS
    )
    return history.select(
        "id",
        "user_id",
        "login_time",
        "ip",
        when(expr("ip IS NULL OR addresses = 0"), 0.0)
        .otherwise(_surprisal_bits(_address_probability()))
        .alias("address_bits"),
        _surprisal_bits(slot_probability).alias("time_bits"),
    ).withColumn("score", col("address_bits") + col("time_bits"))


def _address_probability() -> Column:
    """Estimate the probability of the login's IP address with Witten-Bell smoothing.

    The probability mass for unseen IPs reflects how often the member has used a new IP so far. It is split across
    more IPs than the member has used, so an unseen IP is always less likely than a known one.
    """
    unseen_pseudocount = col("addresses") / (col("addresses") + UNSEEN_ADDRESSES)
    return greatest("from_address", unseen_pseudocount) / (
        col("addressed") + col("addresses")
    )


def _surprisal_bits(probability: Column) -> Column:
    return log2(1 / probability)
