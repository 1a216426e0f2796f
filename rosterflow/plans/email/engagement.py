"""Open and click metrics by recipient, campaign and email domain."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from rosterflow.concurrency import run_concurrently
from rosterflow.errors import InputError
from rosterflow.functions.text import mail_domain
from rosterflow.operators.intervals import TimeWindows
from rosterflow.operators.joins import attach_counts, lookup_join
from rosterflow.plans.accounts import select_account_emails
from rosterflow.plans.email.attribution import (
    Attribution,
    CampaignCatalog,
    sum_events_by_kind,
    read_catalog_and_events,
)
from rosterflow.plans.email.audiences import (
    CampaignAudiences,
    RecipientResolver,
    count_by_audience_set,
)
from rosterflow.plans.email.campaigns import (
    read_sent_campaigns,
    get_sent_campaigns,
    select_latest_campaigns,
)
from rosterflow.plans.email.events import METRIC_NAMES, read_events
from rosterflow.plans.logins.attempts import filter_successful_logins
from rosterflow.settings import AS_OF, CAMPAIGN_COUNT, CAMPAIGN_SEARCH, HORIZONS
from rosterflow.sinks.csv import CsvLayout, export_csv, write_csv
from rosterflow.sources.pages import is_failed_request
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import materialize, output_path
from rosterflow.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

ENGAGEMENT_CSV = CsvLayout(
    {name: name for name in ("email", "opened", "clicked")},
    order=["email"],
    line_end="\r\n",
)

# Maps each event kind to its fallback count column.
_FALLBACK_COLUMNS = {"opened": "fallback_opens", "clicked": "fallback_clicks"}


@dataclass(frozen=True)
class Engagement:
    """Recipients and attributed events for a set of campaigns."""

    catalog: CampaignCatalog
    recipients: RecipientResolver
    attribution: Attribution

    @classmethod
    def of(
        cls, catalog: CampaignCatalog, feed_pages: DataFrame, email_events: DataFrame
    ) -> Engagement:
        recipients, attribution = run_concurrently(
            feed_pages.sparkSession,
            lambda: RecipientResolver(CampaignAudiences(catalog.campaigns, feed_pages)),
            lambda: Attribution(catalog, email_events),
        )
        return cls(catalog, recipients, attribution)

    @property
    def mailing(self) -> CampaignAudiences:
        return self.recipients.mailing

    def credited(self) -> DataFrame:
        """Return `opened` and `clicked` counts per campaign and active recipient profile, with the credited `email`."""
        return self.recipients.credit(self.attribution.per_profile())

    def per_email(self) -> DataFrame:
        """Sum `opened` and `clicked` per recipient across all campaigns, with zeros for inactive recipients."""
        return fill_missing_counts(
            self.mailing.emails(), sum_per_email(self.credited())
        )

    def per_horizon(self, horizons: Sequence[int]) -> DataFrame:
        """Compute `per_email` over the latest `n` campaigns for each `n` in `horizons`, in a single aggregation."""
        campaigns = self.catalog.campaigns
        recency = campaigns.derive(
            campaigns.rows.select("campaign_id", "recency")
        ).for_join
        recipients = self.mailing.per_campaign(self.mailing.emails()).drop("audiences")

        def sum_for_horizon(n: int) -> Column:
            sums = (
                expr(f"sum(IF(recency <= {n}, coalesce({kind}, 0), 0)) AS {kind}")
                for kind in METRIC_NAMES
            )
            return struct(lit(n).alias("n"), *sums)

        return (
            recipients.unionByName(self.credited(), allowMissingColumns=True)
            .join(recency, "campaign_id")
            .groupBy("email")
            .agg(
                F.min("recency").alias("reached_from"),
                array(*map(sum_for_horizon, horizons)).alias("totals"),
            )
            .selectExpr("email", "reached_from", "inline(totals)")
            .filter("n >= reached_from")
            .select("n", "email", "opened", "clicked")
        )

    def fetch_states(self, *columns: str) -> DataFrame:
        """Return each campaign's requested `columns` and `fetch_state`: recipients_failed, engagement_failed or ok."""
        skipped = self.mailing.skipped_campaigns().withColumn("skipped", lit(True))
        state = "CASE WHEN skipped THEN 'recipients_failed' WHEN events_failed THEN 'engagement_failed' ELSE 'ok' END"
        return self.catalog.campaigns.rows.join(
            skipped, "campaign_id", "left"
        ).selectExpr("campaign_id", *columns, f"{state} AS fetch_state")

    def caveats(self) -> DataFrame:
        """Return the `fetch_state` and fallback event counts for each of the few selected campaigns."""
        states = self.fetch_states("recency", "name")
        fallbacks = self.attribution.fallback_tallies().groupBy(
            "campaign_id", lit("ok").alias("fetch_state")
        )
        fallback_counts = fallbacks.agg(*sum_events_by_kind(**_FALLBACK_COLUMNS))
        diagnostics = attach_counts(
            states, fallback_counts, ["campaign_id", "fetch_state"]
        )
        return diagnostics.select(*states.columns, *_FALLBACK_COLUMNS.values())

    def run_summary(self) -> DataFrame:
        """Extend `caveats` with each campaign's `recipients`, `new_emails` and cumulative `report_rows` counts."""
        campaigns = self.catalog.campaigns
        new_emails = (
            self.mailing.per_campaign(count_by_audience_set(self.mailing.emails()))
            .join(
                campaigns.derive(
                    campaigns.rows.select("campaign_id", "recency")
                ).for_join,
                "campaign_id",
            )
            .groupBy("audiences", "count")
            .agg(F.min("recency").alias("recency"))
            .groupBy("recency")
            .agg(F.sum("count").alias("new_emails"))
        )
        with_recipients = attach_counts(
            self.caveats(), self.recipients.counts(), "campaign_id"
        )
        return attach_counts(with_recipients, new_emails, "recency").selectExpr(
            *("campaign_id", "recency", "name", "fetch_state"),
            "IF(fetch_state = 'recipients_failed', NULL, recipients) AS recipients",
            "new_emails",
            "sum(new_emails) OVER (ORDER BY recency) AS report_rows",
            *_FALLBACK_COLUMNS.values(),
        )


def log_run_summary(summary: DataFrame) -> None:
    """Warn about campaigns with missing or inflated metrics. Given a `run_summary`, also log its counts."""
    failure_messages = {
        "recipients_failed": "skipped, because an audience could not be fetched",
        "engagement_failed": "counted as zero, because its event request failed",
    }
    for row in sorted(summary.collect(), key=lambda row: row.recency):
        prefix = f"campaign {row.campaign_id} ({row.name})"
        if "recipients" in row:
            log.info(
                "%s: %d recipients bring the report to %d rows",
                prefix,
                row.recipients or 0,
                row.report_rows,
            )
        if row.fetch_state in failure_messages:
            log.warning("%s: %s", prefix, failure_messages[row.fetch_state])
        for kind, column in _FALLBACK_COLUMNS.items():
            if row[column]:
                message = f"no {kind} event matches, so the fallback counts all {row[column]} in its window"
                log.warning("%s: %s", prefix, message)


def sum_per_email(credited_counts: DataFrame) -> DataFrame:
    return credited_counts.groupBy("email").agg(
        expr("sum(opened) AS opened"), expr("sum(clicked) AS clicked")
    )


def fill_missing_counts(emails: DataFrame, totals: DataFrame) -> DataFrame:
    return attach_counts(emails.select("email"), totals, "email")


def build_latest_catalog(
    catalog_pages: DataFrame, count: int, search: str, as_of: datetime
) -> CampaignCatalog:
    return CampaignCatalog.of(
        select_latest_campaigns(get_sent_campaigns(catalog_pages, search), count),
        catalog_pages,
        as_of,
    )


def validate_catalog(
    catalog: CampaignCatalog, catalog_pages: DataFrame, search: str
) -> None:
    """Raise `InputError` if the campaign selection is unreliable, to avoid overwriting a valid report with bad data."""
    if (
        not catalog_pages.filter("resource = 'campaigns' AND resource_id = 'email'")
        .filter(is_failed_request())
        .isEmpty()
    ):
        raise InputError("a page of the campaign list has an error status")
    num_selected, failed_id = catalog.campaigns.rows.selectExpr(
        "count(*)", "min(IF(detail_failed, campaign_id, NULL))"
    ).first()
    if failed_id is not None:
        raise InputError(f"the detail of campaign {failed_id} has an error status")
    if not num_selected and get_sent_campaigns(catalog_pages, search).isEmpty():
        raise InputError(f"no sent campaign matches {search!r}")


def read_all_engagement(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> Engagement:
    """Read engagement for all sent email campaigns."""
    catalog, email_events = read_catalog_and_events(spark, source, as_of)
    return Engagement.of(catalog, read_table(spark, source, "feed_pages"), email_events)


def read_latest_engagement(
    spark: SparkSession,
    source: str,
    count: int,
    search: str,
    as_of: datetime,
    checked: bool = False,
) -> Engagement:
    """Read engagement for the latest matching campaigns, validating the catalog first if `checked` is set."""
    catalog_pages = read_table(spark, source, "catalog_pages")
    catalog = build_latest_catalog(catalog_pages, count, search, as_of)
    if checked:
        validate_catalog(catalog, catalog_pages, search)
    return Engagement.of(
        catalog, read_table(spark, source, "feed_pages"), read_events(spark, source)
    )


def _compute_and_log(
    build_report: Callable[[], DataFrame], engagement: Engagement
) -> DataFrame:
    spark = engagement.mailing.listings.sparkSession
    build_summary = (
        engagement.run_summary if log.isEnabledFor(logging.INFO) else engagement.caveats
    )
    return run_concurrently(
        spark,
        lambda: materialize(build_report()),
        lambda: log_run_summary(build_summary()),
    )[0]


def campaign_engagement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export each recipient's opens and clicks over the latest sent campaigns whose name contains the search string."""
    engagement = read_latest_engagement(
        spark, source, count, search, as_of, checked=True
    )
    report = _compute_and_log(engagement.per_email, engagement)
    export_csv(report, ENGAGEMENT_CSV, output_path(spark, output))
    return report


def horizon_name(n: int) -> str:
    return f"engagement_{n}"


def engagement_horizons(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    horizons: Sequence[int] = HORIZONS,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export the recipient report for multiple horizons (campaign counts) at once, with one CSV folder per horizon."""
    horizons = sorted(set(horizons))
    if not horizons or horizons[0] < 0:
        raise ValueError(
            f"horizons must be one or more numbers that are not negative, got {horizons}"
        )
    engagement = read_latest_engagement(
        spark, source, horizons[-1], search, as_of, checked=True
    )
    report = _compute_and_log(partial(engagement.per_horizon, horizons), engagement)
    with VersionedFolder(spark, output_path(spark, output)).replacing() as folder:
        horizon_reports = {
            horizon_name(n): report.filter(col("n") == n) for n in horizons
        }
        write_tasks = [
            partial(write_csv, df, ENGAGEMENT_CSV, folder / name)
            for name, df in horizon_reports.items()
        ]
        run_concurrently(spark, *write_tasks)
    log.info("exported %s", folder.path)
    return report


def domain_engagement(
    spark: SparkSession,
    source: str,
    *,
    count: int = CAMPAIGN_COUNT,
    search: str = CAMPAIGN_SEARCH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate the recipient report by email domain to identify deliverability problems."""
    return (
        read_latest_engagement(spark, source, count, search, as_of)
        .per_email()
        .groupBy(mail_domain("email").alias("mail_domain"))
        .agg(
            expr("count(*) AS recipients"),
            expr("count_if(opened > 0) AS openers"),
            expr("count_if(clicked > 0) AS clickers"),
            expr("sum(opened) AS opens"),
            expr("sum(clicked) AS clicks"),
        )
        .withColumn("open_rate", expr("openers / recipients"))
    )


def campaign_performance(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report every sent email campaign's reach, opens and clicks; rates are null where a fetch failed."""
    engagement = read_all_engagement(spark, source, as_of)
    reach = engagement.mailing.reach(engagement.mailing.emails(), "recipients")
    metrics = (
        engagement.credited()
        .groupBy("campaign_id", "email")
        .agg(expr("sum(opened) AS opened"), expr("sum(clicked) AS clicked"))
        .groupBy("campaign_id")
        .agg(
            expr("sum(opened) AS opens"),
            expr("sum(clicked) AS clicks"),
            expr("count_if(opened > 0) AS openers"),
            expr("count_if(clicked > 0) AS clickers"),
        )
    )
    campaigns = engagement.fetch_states()
    return attach_counts(
        attach_counts(campaigns, reach, "campaign_id"), metrics, "campaign_id"
    ).selectExpr(
        "*",
        "IF(fetch_state = 'ok', try_divide(openers, recipients), NULL) AS open_rate",
        "IF(fetch_state = 'ok', try_divide(clickers, recipients), NULL) AS click_rate",
    )


def campaign_login_response(
    spark: SparkSession, source: str, *, hours: int = 72, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare how many of a campaign's recipient accounts logged in just before and just after it was sent."""
    feed_pages, users, login_log = read_tables(
        spark, source, "feed_pages", "users", "login_log"
    )
    campaigns = read_sent_campaigns(spark, source, as_of)
    audiences = CampaignAudiences(campaigns, feed_pages)
    accounts = materialize(
        lookup_join(select_account_emails(users), audiences.emails(), "email").drop(
            "email"
        )
    )
    reach = audiences.reach(accounts, "accounts")

    margin = timedelta(hours=hours)
    bounds = {
        "window_start": col("anchor") - lit(margin),
        "window_end": col("anchor") + lit(margin),
    }
    login_windows = TimeWindows(
        campaigns.derive(campaigns.rows.withColumns(bounds)), 2 * margin
    )
    activity = (
        login_windows.join(
            login_windows.prune(filter_successful_logins(login_log), "login_time"),
            "login_time",
        )
        .groupBy("campaign_id", "user_id")
        .agg(
            expr("bool_or(login_time < anchor) AS before"),
            expr("bool_or(login_time >= anchor) AS after"),
        )
    )
    active_account_counts = (
        audiences.where_reached(activity.join(accounts, "user_id"))
        .groupBy("campaign_id")
        .agg(
            expr("count_if(before) AS active_before"),
            expr("count_if(after) AS active_after"),
            expr("count_if(after AND NOT before) AS activated"),
        )
    )
    with_reach = attach_counts(
        campaigns.rows.select("campaign_id"), reach, "campaign_id"
    )
    return attach_counts(with_reach, active_account_counts, "campaign_id")
