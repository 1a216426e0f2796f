"""Dashboard refresh: run the reports, export them as CSV, and publish each to its tab."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rosterflow import settings
from rosterflow.concurrency import run_concurrently
from rosterflow.plans.email.engagement import engagement_horizons, horizon_name
from rosterflow.plans.logins.report import login_report
from rosterflow.plans.points.completion import completion_report
from rosterflow.plans.points.ledger import points_ledger
from rosterflow.plans.subscriptions.summary import subscriber_summary
from rosterflow.sinks.csv import current_export
from rosterflow.sinks.tabs import Workbook
from rosterflow.storage.scratch import output_path, scratch_scope

log = logging.getLogger(__name__)

Failures = dict[str, Exception]


class RefreshError(RuntimeError):
    """Raised when some tabs fail to refresh. Failed tabs keep their previous contents; the others are up to date."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(
                f"{tab} was not refreshed: {error}"
                for tab, error in sorted(failures.items())
            )
        )
        self.failures = dict(failures)


def get_dashboard_workbook(spark: SparkSession, output: str) -> Workbook:
    return Workbook(spark, f"{output}/tabs")


class TabRoute(NamedTuple):
    """A tab's source report, the relative path of its CSV within the export (`place`), and its destination."""

    report: str
    place: str
    workbook: Workbook
    name: str


def _build_routes(
    spark: SparkSession,
    output: str,
    horizons: Sequence[int],
    destinations: Sequence[str],
) -> dict[str, TabRoute]:
    sources = {
        report: (report, "")
        for report in ("logins", "subscribers", "points", "completion")
    }
    sources |= {tab: ("engagement", tab) for tab in map(horizon_name, horizons)}
    routes = {
        tab: TabRoute(*source, get_dashboard_workbook(spark, output), tab)
        for tab, source in sources.items()
    }
    for destination in destinations:
        tab, _, path = destination.partition("=")
        target, _, name = path.rpartition("/")
        if tab not in routes or not target:
            raise ValueError(
                f"a destination must be <tab>=<folder>/<name> for one of {', '.join(routes)}"
            )
        routes[tab] = TabRoute(*sources[tab], Workbook(spark, target), name)
    return routes


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tabs: Sequence[str] = (),
    destinations: Sequence[str] = (),
    horizons: Sequence[int] = settings.HORIZONS,
    since: datetime = settings.LOGINS_SINCE,
    limit: int = settings.LEDGER_LIMIT,
    zone: str = "UTC",
    product_ids: Sequence[str] = settings.PRODUCT_IDS,
    excluded_ids: Sequence[int] = settings.EXCLUDED_MODULE_IDS,
    search: str = settings.CAMPAIGN_SEARCH,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Refresh the selected tabs (all by default) from the raw tables and return a summary of the published data.

    The tabs are logins, subscribers, points, completion and engagement_<horizon>, all under `<output>/tabs`. A
    destination such as "logins=/sheets/access/Logged In" overrides a tab's directory and name.

    Reports run concurrently, and a failure in one does not block the others.
    """
    output = output_path(spark, output)
    routes = _build_routes(spark, output, horizons, destinations)
    if set(tabs) - set(routes):
        raise ValueError(f"tabs must be some of {', '.join(routes)}")
    routes = {tab: routes[tab] for tab in tabs or routes}
    exporters = {
        "logins": partial(login_report, spark, source, since=since),
        "subscribers": partial(subscriber_summary, spark, source),
        "points": partial(points_ledger, spark, source, limit=limit, zone=zone),
        "completion": partial(
            completion_report,
            spark,
            source,
            product_ids=product_ids,
            excluded_ids=excluded_ids,
        ),
        "engagement": partial(
            engagement_horizons,
            spark,
            source,
            horizons=horizons,
            search=search,
            as_of=as_of,
        ),
    }
    refresh_tasks = [
        partial(_refresh_report, spark, output, report, export, routes)
        for report, export in exporters.items()
    ]
    failures = ChainMap(*run_concurrently(spark, *refresh_tasks))
    if failures:
        raise RefreshError(failures)
    return describe_tabs(routes)


def _refresh_report(
    spark: SparkSession,
    output: str,
    report: str,
    export: Callable[[str], DataFrame],
    routes: Mapping[str, TabRoute],
) -> Failures:
    """Export one report, publish its selected tabs, and return any failures by tab."""
    tabs = {tab: route for tab, route in routes.items() if route.report == report}
    if not tabs:
        return {}
    export_root = f"{output}/exports/{report}"
    if failures := _try_step(spark, list(tabs), partial(export, export_root)):
        return failures
    export_dir = current_export(spark, export_root)
    publish_tasks = [
        partial(
            _try_step,
            spark,
            [tab],
            partial(
                route.workbook.publish_csv, route.name, f"{export_dir}/{route.place}"
            ),
        )
        for tab, route in tabs.items()
    ]
    return dict(ChainMap(*run_concurrently(spark, *publish_tasks)))


def _try_step(
    spark: SparkSession, tabs: Sequence[str], step: Callable[[], object]
) -> Failures:
    """Run a step that `tabs` depend on. On failure, return the exception for each tab instead of raising it."""
    try:
        with scratch_scope(spark):
            step()
    except Exception as error:
        log.exception("could not refresh %s", ", ".join(tabs))
        return dict.fromkeys(tabs, error)
    return {}


def describe_tabs(routes: Mapping[str, TabRoute]) -> DataFrame:
    """Return each published tab's `header` line and its column, data row and batch counts."""
    tabs = (
        route.workbook.read(route.name).withColumn("tab", lit(tab))
        for tab, route in routes.items()
    )
    union_df = reduce(DataFrame.unionByName, tabs)
    headers_df = union_df.filter("batch_no = 0 AND row_no = 1").selectExpr(
        "tab", "array_join(cells, ',') AS header", "size(cells) AS column_count"
    )
    counts_df = union_df.groupBy("tab").agg(
        expr("count(*) - 1 AS data_rows"), expr("max(batch_no) + 1 AS batches")
    )
    return headers_df.join(counts_df, "tab")


def publish_csv(
    spark: SparkSession,
    file: str,
    target: str,
    tab: str,
    *,
    batch_rows: int = settings.BATCH_ROWS,
    min_rows: int = 1,
) -> DataFrame:
    """Publish a CSV file or directory as a tab under `target`, then read back and return its contents.

    Input with fewer than `min_rows` records is rejected. Set it to 2 so a header-only file cannot overwrite the tab.
    """
    workbook = Workbook(spark, target, batch_rows, min_rows)
    workbook.publish_csv(tab, file)
    return workbook.read(tab)
