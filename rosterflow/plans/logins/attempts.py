"""Filters and aggregations over `login_log` shared by the login jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rosterflow.functions.labels import login_succeeded


def failures(login_log: DataFrame) -> DataFrame:
    return login_log.filter(~login_succeeded())


def filter_successful_logins(login_log: DataFrame) -> DataFrame:
    """Return successful attempts with `uid` as `user_id`. The account may be deleted and `login_time` may be null."""
    return login_log.filter(login_succeeded()).withColumnRenamed("uid", "user_id")


def filter_dated_successful_logins(login_log: DataFrame) -> DataFrame:
    return filter_successful_logins(login_log).filter("login_time IS NOT NULL")


def aggregate_login_totals(login_log: DataFrame) -> DataFrame:
    """Return the count (`logins`) and latest timestamp (`last_login`) of successful logins per `user_id`."""
    agg_exprs = [count("*").alias("logins"), F.max("login_time").alias("last_login")]
    return filter_successful_logins(login_log).groupBy("user_id").agg(*agg_exprs)
