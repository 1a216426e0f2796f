"""Account joins. Deleted accounts leave orphaned rows in other tables, so most jobs must decide whether to keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterflow.functions.text import normalize_email


def select_account_emails(users_df: DataFrame) -> DataFrame:
    """Select each account's `user_id` and its `email`, normalized for reporting."""
    return users_df.select(
        col("id").alias("user_id"), normalize_email("user_email").alias("email")
    )


def join_account_email(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add the account `email` by joining on `user_id`. Rows without a matching account are dropped."""
    return df.join(select_account_emails(users_df), "user_id")


def filter_existing_accounts(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep only rows whose `user_id` matches an existing account."""
    return df.join(users_df.selectExpr("id AS user_id"), "user_id", "left_semi")
