"""Account takeover detection for app logins, trained on closed help desk cases.

Each case identifies a member and an IP address, so scoring is per (user, IP) pair. All features derive from counts and
sums, so login attempts are partially aggregated before the shuffle, even when an account or IP is a hot key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, expr, lit, sin

from rosterflow.functions.times import time_of_day_angle, seconds_between, time_bucket
from rosterflow.models.fitting import fit_and_score_random_forest
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.accounts import filter_existing_accounts
from rosterflow.plans.logins.attempts import filter_dated_successful_logins, failures
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

# Failures from an IP in the time bucket of a first login, or in the previous bucket, may be brute-force attempts.
BRUTE_FORCE_WINDOW = timedelta(minutes=30)
NIGHT_END_HOUR = 6

_USER_IP_KEYS = ["user_id", "ip"]


def takeover_risk(spark: SparkSession, source: str) -> DataFrame:
    """Predict the account takeover probability of each (user, IP) pair, using closed security cases as labels.

    Returns one row per pair with a dated, successful app login. `takeover` is the outcome of the pair's latest closed
    case, null if all its cases are unresolved, and false if it has none. `held_out` members are used only for
    evaluation. A high `risk` without a case indicates an unreported takeover. Scoring is retrospective over all
    logins; see `login_anomaly_scores` for point-in-time scores.
    """
    app_logins, site_logins, users, cases = read_tables(
        spark, source, "app_logins", "login_log", "users", "security_cases"
    )
    latest_outcome = expr(
        "max_by(outcome = 'takeover', IF(outcome IN ('takeover', 'false_alarm'), case_id, NULL))"
    )
    labels = cases.groupBy(*_USER_IP_KEYS).agg(
        latest_outcome.alias("takeover"), lit(True).alias("reported")
    )
    examples = build_ip_usage_features(app_logins, site_logins, users).join(
        labels, _USER_IP_KEYS, "left"
    )
    examples = examples.withColumn("takeover", expr("IF(reported, takeover, false)"))

    span_days = (
        seconds_between("first_login", "last_login") / timedelta(days=1).total_seconds()
    )
    features = [
        *map(
            col,
            (
                "logins",
                "site_logins",
                "night_share",
                "members",
                "failures",
                "guesses",
                "addresses",
            ),
        ),
        span_days,
        col("logins") / (span_days + 1),
        expr("logins / member_logins"),
        expr("failures / address_logins"),
        # Time-of-day similarity to logins from the member's other IPs, from -1 to 1.
        expr(
            "(x * (member_x - x) + y * (member_y - y)) / logins / greatest(member_logins - logins, 1)"
        ),
    ]
    scored = fit_and_score_random_forest(
        examples, features, "takeover", "risk", split_by="user_id"
    )
    return scored.select(
        *_USER_IP_KEYS,
        "first_login",
        "last_login",
        "logins",
        "risk",
        "takeover",
        "held_out",
    )


def build_ip_usage_features(
    app_logins: DataFrame, login_log: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate app and site logins for each (user, IP) pair seen in the app, and join per-user and per-IP totals."""
    attempts = app_logins.withColumn("in_app", lit(True)).unionByName(
        login_log.withColumn("in_app", lit(False))
    )
    attempts = attempts.filter("ip != ''")
    user_ip_stats = materialize(
        filter_dated_successful_logins(attempts)
        .groupBy(*_USER_IP_KEYS)
        .agg(
            expr("min(login_time) AS first_login"),
            expr("max(login_time) AS last_login"),
            expr("count(*) AS logins"),
            expr("count_if(NOT in_app) AS site_logins"),
            expr(f"avg(int(hour(login_time) < {NIGHT_END_HOUR})) AS night_share"),
            F.sum(cos(time_of_day_angle("login_time"))).alias("x"),
            F.sum(sin(time_of_day_angle("login_time"))).alias("y"),
        )
    )
    user_aggs = (F.sum(name).alias(f"member_{name}") for name in ("logins", "x", "y"))
    user_stats = user_ip_stats.groupBy("user_id").agg(
        expr("count(*) AS addresses"), *user_aggs
    )
    ip_stats = user_ip_stats.groupBy("ip").agg(
        expr("count(*) AS members"), expr("sum(logins) AS address_logins")
    )
    failure_counts = materialize(
        failures(attempts)
        .groupBy("ip", time_bucket("login_time", BRUTE_FORCE_WINDOW).alias("slot"))
        .count()
    )
    ip_stats = ip_stats.join(
        failure_counts.groupBy("ip").agg(expr("sum(count) AS failures")), "ip", "left"
    )
    exploded_failures = failure_counts.withColumn(
        "slot", expr("explode(array(slot, slot + 1))")
    )
    recent_failures = exploded_failures.groupBy("ip", "slot").agg(
        expr("sum(count) AS guesses")
    )

    usage = filter_existing_accounts(
        user_ip_stats.filter("logins > site_logins"), users
    )
    usage = lookup_join(lookup_join(usage, user_stats, "user_id"), ip_stats, "ip")
    usage = lookup_join(
        usage.withColumn("slot", time_bucket("first_login", BRUTE_FORCE_WINDOW)),
        recent_failures,
        ["ip", "slot"],
        "left",
    )
    return usage.fillna(0, ["failures", "guesses"]).drop("slot")
