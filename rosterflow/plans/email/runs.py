"""Publish the engagement report together with its run summary."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterflow.concurrency import run_concurrently
from rosterflow.plans.email.engagement import (
    ENGAGEMENT_CSV,
    log_run_summary,
    read_latest_engagement,
)
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH
from rosterflow.sinks.csv import CsvLayout, write_csv
from rosterflow.sinks.tabs import Workbook
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import materialize, output_path, scratch_path


def engagement_run_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
    report_target: str | None = None,
    report_tab: str = "engagement",
    summary_target: str | None = None,
    summary_tab: str = "engagement run",
) -> DataFrame:
    """Publish the engagement report and a run summary of recipients, failures and fallbacks per selected campaign.

    Each is written to its own tab in its own target, which defaults to `output`. On failure, both are rolled back.
    """
    output = output_path(spark, output)
    report_target = report_target or output
    summary_target = summary_target or output
    if (report_target, report_tab) == (summary_target, summary_tab):
        raise ValueError("the report and its summary need different tabs")
    engagement = read_latest_engagement(
        spark, source, count, search, as_of, checked=True
    )
    tables = engagement.per_email(), engagement.run_summary()
    report, summary = run_concurrently(
        spark, *(partial(materialize, df) for df in tables)
    )
    log_run_summary(summary)

    staging_dir = HadoopPath(spark, scratch_path(spark, "run"))
    write_csv(report, ENGAGEMENT_CSV, staging_dir / "report")
    write_csv(
        summary,
        CsvLayout({name: name for name in summary.columns}, ["recency"]),
        staging_dir / "summary",
    )
    report_workbook = Workbook(spark, report_target)
    summary_workbook = Workbook(spark, summary_target)
    with report_workbook.undone_on_failure(
        report_tab
    ), summary_workbook.undone_on_failure(summary_tab):
        report_workbook.publish_csv(report_tab, (staging_dir / "report").path)
        summary_workbook.publish_csv(summary_tab, (staging_dir / "summary").path)
    return summary
