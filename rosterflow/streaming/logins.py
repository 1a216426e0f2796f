"""Streaming tables built from login attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.operators.distinct import StateExpiry, streaming_count_distinct
from rosterflow.plans.logins.attempts import failures
from rosterflow.plans.logins.report import build_login_report_rows
from rosterflow.settings import LOGINS_SINCE
from rosterflow.sources.tables import read_table
from rosterflow.storage.files import HadoopPath
from rosterflow.streaming.base import LiveTable


class LiveLoginReport(LiveTable):
    """Append each attempt to the login report as it arrives."""

    follows = "login_log"
    columns = "id bigint, date date, email string, logged_in string"
    key = ("id",)

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        since: datetime = LOGINS_SINCE,
    ):
        super().__init__(spark, source, output)
        self._since = since

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_login_report_rows(
            stream_df, read_table(self.spark, self.source, "users"), self._since
        ).drop("login_time")

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Use Spark's file sink, which logs each micro-batch's files and is sufficient for append-only output."""
        return writer.format("parquet").option("path", f"{self.output}/table")

    def read(self) -> DataFrame:
        table_dir = HadoopPath(self.spark, f"{self.output}/table")
        return (
            self.spark.read.schema(self.columns).parquet(table_dir.path)
            if table_dir.exists()
            else super().read()
        )


class FailedLoginAlerts(LiveTable):
    """Emit an alert when failed logins from one IP address reach a threshold within a sliding window."""

    follows = "login_log"
    columns = "ip string, window_start timestamp_ntz, failures bigint, names bigint"
    key = ("ip", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        *,
        min_failures: int = 10,
        minutes: int = 10,
        slide_minutes: int = 5,
        max_late_days: int | None = None,
    ):
        super().__init__(spark, source, output)
        self._min_failures = min_failures
        self._expiry = StateExpiry("window_start", max_late_days)
        self._window = window(
            "login_time", f"{minutes} minutes", f"{slide_minutes} minutes"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        windowed_df = (
            failures(stream_df)
            .filter("ip != ''")
            .withColumn("window_start", self._window["start"])
        )
        counts_df = streaming_count_distinct(
            windowed_df,
            self.key,
            {"names": col("user_login")},
            self._expiry,
            "failures",
        )
        return counts_df.filter(col("failures") >= self._min_failures)
