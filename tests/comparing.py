"""Test helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from rosterflow.jobs import BATCH_JOBS
from rosterflow.sources.tables import SCHEMAS, table_path


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(source, table)}')"
        )
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_jobs_concurrently(
    spark: SparkSession, source: str, job_names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Yield futures of the jobs' rows, for use in a fixture. Jobs run concurrently, as each leaves most cores idle."""
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted(job(spark, source)), BATCH_JOBS[name]
            )
            for name in job_names
        }


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> list[tuple]:
    """Assert that the DataFrame's columns and rows match the DuckDB query result, and return the sorted rows."""
    with connect_duckdb(source) as connection:
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        expected = sort_rows(result.fetchall())
    assert df.columns == columns
    actual = collect_sorted(df)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not all(map(_values_match, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])
    return actual


def pairwise_roc_auc(rows: Sequence[tuple]) -> float:
    """Compute the ROC AUC of (name, score, label) rows by comparing every positive with every negative."""
    positive, negative = (
        np.array([score for _, score, label in rows if label is target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
