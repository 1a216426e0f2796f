"""Validate every batch job against its SQL definition on the sample, messy and empty datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rosterflow.definitions import LIBRARY_DIR, SqlDefinitions
from rosterflow.jobs import BATCH_JOBS
from tests.comparing import assert_matches_sql, data_folder, get_physical_plan

DEFINITIONS = SqlDefinitions(LIBRARY_DIR)

# These jobs raise an error when no campaign matches.
JOBS_REQUIRING_CAMPAIGNS = (
    "campaign_engagement",
    "engagement_horizons",
    "engagement_run_summary",
    "dashboard_refresh",
)

CASES = [
    (tables, name)
    for tables in ("sample", "messy", "empty")
    for name in BATCH_JOBS
    if (name in DEFINITIONS or tables != "sample")
    and not (tables == "empty" and name in JOBS_REQUIRING_CAMPAIGNS)
]

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def checks(
    request, spark, messy_source, empty_source, tiny_slices
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    sources = {"messy": messy_source, "empty": empty_source}
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        """Check the physical plan on every write, so materialized intermediate steps are also covered."""
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(df))
        original_init(writer, df)

    def validate_job(tables: str, name: str) -> None:
        source = sources.get(tables) or data_folder("sf0.001")
        result_df = BATCH_JOBS[name](spark, source)
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
        rows = (
            assert_matches_sql(result_df, DEFINITIONS.sql(name), source)
            if name in DEFINITIONS
            else result_df.collect()
        )
        assert rows or tables != "messy", "the messy site gives this job nothing to do"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        pool = ThreadPoolExecutor(8)
        yield {
            (case["tables"], case["name"]): pool.submit(validate_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_sql_definition(checks, tables, name):
    checks[tables, name].result()
