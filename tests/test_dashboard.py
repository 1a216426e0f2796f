from __future__ import annotations

import pytest

from rosterflow.definitions import LIBRARY_DIR, SqlDefinitions
from rosterflow.plans.dashboard import (
    RefreshError,
    dashboard_refresh,
    get_dashboard_workbook,
)
from tests.comparing import connect_duckdb, collect_sorted


def test_failed_report_preserves_its_tab_and_does_not_block_others(
    spark, messy_source, empty_source, output
):
    tabs = ["subscribers", "engagement_2"]
    workbook = get_dashboard_workbook(spark, output)
    dashboard_refresh(spark, messy_source, output, tabs=tabs)
    expected_rows = (
        connect_duckdb(messy_source)
        .execute(SqlDefinitions(LIBRARY_DIR).sql("subscriber_summary"))
        .fetchall()
    )
    expected_cells = sorted(
        (["" if value is None else str(value) for value in row],)
        for row in expected_rows
    )
    assert (
        collect_sorted(workbook.read("subscribers").filter("row_no > 1"), "cells")
        == expected_cells
    )
    assert not workbook.has("logins") and not workbook.has("engagement_1")
    engagement_before = collect_sorted(workbook.read("engagement_2"))

    with pytest.raises(RefreshError, match="no sent campaign") as exc_info:
        dashboard_refresh(spark, empty_source, output, tabs=tabs)

    assert list(exc_info.value.failures) == ["engagement_2"]
    assert collect_sorted(workbook.read("engagement_2")) == engagement_before
    assert workbook.read("subscribers").count() == 1


def test_unknown_tabs_are_rejected(spark, empty_source):
    with pytest.raises(ValueError, match="tabs must be"):
        dashboard_refresh(spark, empty_source, tabs=["login"])
