from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql.functions import desc

from rosterflow.operators import ranking
from rosterflow.operators.ranking import (
    exact_medians,
    first_per_key,
    get_latest_rows,
    with_global_row_number,
)
from tests.comparing import sort_rows, get_physical_plan, collect_sorted


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    result = first_per_key(
        spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], [desc("id")]
    )
    assert collect_sorted(result) == [(0, 99), (1, 97), (2, 98)]
    assert "1, Partial" in get_physical_plan(result)


def test_rows_are_numbered_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), id_) for id_ in range(500)]
    numbered_df = with_global_row_number(
        spark.createDataFrame(rows, "time int, id int"), ["time", "id"], start=2
    )
    assert collect_sorted(numbered_df) == [
        (*row, number) for number, row in enumerate(sort_rows(rows), 2)
    ]
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize(
    ("limit", "hours"),
    [(0, 99), (1, 99), (20, 99), (20, 2), (95, 99), (250, 99), (400, 99)],
)
def test_get_latest_rows_widens_time_range_when_newest_rows_are_filtered_out(
    spark, monkeypatch, limit, hours
):
    monkeypatch.setattr(ranking, "_HISTOGRAM_HOURS", hours)
    rng = random.Random(2)
    all_rows = [
        (rng.choice([None, -5, *range(0, 400_000, 5000)]), id_) for id_ in range(300)
    ]
    filtered_rows = [
        (time, id_) for time, id_ in all_rows if time is None or time < 130_000
    ]
    superset_df = spark.createDataFrame(all_rows, "time bigint, id int")
    result = get_latest_rows(
        superset_df.filter("time IS NULL OR time < 130000"),
        "time",
        ["id"],
        limit,
        superset_df,
    )
    newest_first = sorted(
        filtered_rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )
    assert collect_sorted(result) == sort_rows(newest_first[:limit])


def test_get_latest_rows_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        get_latest_rows(spark.range(3), "id", [], -1)


@pytest.mark.usefixtures("tiny_slices")
def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(40) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 150, 151])
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value int"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted(exact_medians(df, ["key"], "value")) == expected
