"""Login attempt report and resumable export of the login history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rosterflow.functions.labels import (
    login_identity,
    login_result_label,
    login_succeeded,
)
from rosterflow.functions.times import calendar_date, timestamp_literal
from rosterflow.settings import BATCH_ROWS, LOGINS_SINCE
from rosterflow.sinks.batches import BatchedExport
from rosterflow.sinks.csv import CsvLayout, export_report
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import output_path

LOGIN_CSV = CsvLayout(
    {"date": "Date", "email": "Email", "logged_in": "Logged In"},
    order=["login_time", "email", "logged_in", "id"],
)


def filter_attempts_since(login_log: DataFrame, since: datetime) -> DataFrame:
    return login_log.filter(col("login_time") >= timestamp_literal(since))


def with_account_email(login_log: DataFrame, users: DataFrame) -> DataFrame:
    """Left join attempts to `users`, adding `user_email` to successful logins whose account exists."""
    accounts = users.selectExpr("id AS account_id", "user_email")
    # Failed attempts need no account and nearly all have uid 0, so use their own ID as the join key to avoid skew.
    join_key = when(login_succeeded(), col("uid")).otherwise(col("id"))
    return login_log.join(
        accounts, (join_key == col("account_id")) & login_succeeded(), "left"
    ).drop("account_id")


def build_login_report_rows(
    login_log: DataFrame, users: DataFrame, since: datetime = LOGINS_SINCE
) -> DataFrame:
    """Build the report rows, with each attempt's `id` and `login_time`. `login_log` may be a streaming DataFrame."""
    return with_account_email(filter_attempts_since(login_log, since), users).select(
        "id",
        "login_time",
        calendar_date("login_time").alias("date"),
        login_identity("login_result", "user_email", "user_login").alias("email"),
        login_result_label("login_result").alias("logged_in"),
    )


def login_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: datetime = LOGINS_SINCE,
) -> DataFrame:
    """Export every login attempt since a cutoff, oldest first, with its login identity and result."""
    return export_report(
        build_login_report_rows(
            *read_tables(spark, source, "login_log", "users"), since
        ),
        LOGIN_CSV,
        output,
    )


def resume_batched_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Export the full login history in time-ordered batches, or resume an interrupted export.

    A new export initially writes only its first batch, to fail fast on an unwritable destination. The remaining
    batches are always written by resuming from the checkpoint, which is saved after every `batches_per_step`
    batches (by default, one batch per core).
    """
    path = output_path(spark, output)
    start_login_export(read_table(spark, source, "login_log"), path, batch_rows)
    export = BatchedExport(spark, path)
    export.finish(batches_per_step)
    return export.read().select("id", "login_time", "row_no", "batch_no")


def start_login_export(
    login_log: DataFrame, path: str, batch_rows: int = BATCH_ROWS
) -> None:
    """Assign row numbers and write the first batch, unless an export under `path` still has pending batches."""
    export = BatchedExport(login_log.sparkSession, path)
    if not export.pending_batches():
        export.begin(login_log, ["login_time", "id"], batch_rows)
        export.write_next(1)
