"""The latest points transactions, as a CSV export and as an incrementally loaded table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rosterflow.concurrency import run_concurrently
from rosterflow.functions.labels import points_status_label
from rosterflow.functions.times import epoch_day, is_valid_epoch
from rosterflow.operators.joins import skew_join
from rosterflow.operators.ranking import get_latest_rows
from rosterflow.plans.accounts import select_account_emails, join_account_email
from rosterflow.settings import LEDGER_LIMIT
from rosterflow.sinks.csv import CsvLayout, export_report
from rosterflow.sinks.tables import StoredTable
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import output_path, scratch_scope

log = logging.getLogger(__name__)

LEDGER_CSV = CsvLayout(
    {"date": "Date", "email": "Email", "points": "Points", "status": "Status"},
    order=["transaction_date", "email", "points", "status", "id"],
)
_TIEBREAK_COLUMNS = ["email", "points", "status", "id"]


def build_ledger_entries(
    user_points: DataFrame, users: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Format transactions with a matching account as ledger entries, keeping `id` and `transaction_date`."""
    return _format_ledger_entries(join_account_email(user_points, users), zone)


def _format_ledger_entries(
    transactions_with_email: DataFrame, zone: str = "UTC"
) -> DataFrame:
    return transactions_with_email.select(
        "id",
        "transaction_date",
        epoch_day("transaction_date", zone).alias("date"),
        "email",
        expr("coalesce(user_points, 0) AS points"),
        points_status_label("points_status").alias("status"),
    )


def get_latest_entries(
    user_points: DataFrame, users: DataFrame, limit: int, zone: str = "UTC"
) -> DataFrame:
    """Return the latest `limit` ledger entries. Transactions of deleted accounts do not count towards the limit."""
    return get_latest_rows(
        build_ledger_entries(user_points, users, zone),
        "transaction_date",
        _TIEBREAK_COLUMNS,
        limit,
        superset=user_points,
    )


def points_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    limit: int = LEDGER_LIMIT,
    zone: str = "UTC",
) -> DataFrame:
    """Export the latest points transactions in chronological order, with dates in the time zone `zone`."""
    user_points, users = read_tables(spark, source, "user_points", "users")
    ledger, invalid_date_count = run_concurrently(
        spark,
        lambda: export_report(
            get_latest_entries(user_points, users, limit, zone), LEDGER_CSV, output
        ),
        user_points.filter(~is_valid_epoch("transaction_date")).count,
    )
    if invalid_date_count:
        log.warning(
            "%d transactions show no date, as they lie outside the years 1 to 9999",
            invalid_date_count,
        )
    return ledger


class RollingLedger:
    """A stored table of the latest `limit` entries loaded so far, with the last loaded ID as its high-water mark."""

    def __init__(self, spark: SparkSession, path: str, limit: int):
        self.table = StoredTable(spark, path)
        self._limit = limit

    def pending(self, user_points: DataFrame) -> DataFrame:
        """Return the transactions above the high-water mark. Predicate pushdown avoids rereading completed loads."""
        last_loaded_id = self.table.progress()
        return (
            user_points
            if last_loaded_id is None
            else user_points.filter(col("id") > last_loaded_id)
        )

    def load(self, user_points: DataFrame, users: DataFrame, through_id: int) -> None:
        """Load the pending transactions up to and including `through_id`. Loads are idempotent."""
        if self.table.has_reached(through_id):
            return
        batch = self.pending(user_points).filter(col("id") <= through_id)
        with scratch_scope(users.sparkSession):
            entries = _format_ledger_entries(
                skew_join(batch, select_account_emails(users), "user_id")
            )
            existing = self.table.read_or_empty(entries.schema)
            dates = batch.select("transaction_date").unionByName(
                existing.select("transaction_date")
            )
            latest = get_latest_rows(
                existing.unionByName(entries),
                "transaction_date",
                _TIEBREAK_COLUMNS,
                self._limit,
                superset=dates,
            )
            self.table.replace(latest, progress=through_id)


def roll_points_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    limit: int = 500,
    loads: int = 3,
) -> DataFrame:
    """Incrementally update a stored ledger of the latest transactions, committing after each of `loads` ID ranges."""
    if loads < 1:
        raise ValueError(f"at least one load is needed, got {loads}")
    user_points, users = read_tables(spark, source, "user_points", "users")
    ledger = RollingLedger(spark, output_path(spark, output), limit)
    min_id, max_id = (
        ledger.pending(user_points).selectExpr("min(id)", "max(id)").first()
    )
    if min_id is not None:
        for load_number in range(1, loads + 1):
            ledger.load(
                user_points,
                users,
                through_id=min_id + (max_id - min_id) * load_number // loads,
            )
    return ledger.table.read_or_empty(
        build_ledger_entries(user_points, users).schema
    ).drop("transaction_date")
