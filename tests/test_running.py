"""Compare ordered scans with plain Python on skewed data, with a hot key and a hot null key split into many slices."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from rosterflow.operators import running
from rosterflow.operators.running import (
    OrderedGroups,
    as_of_join,
    number_sessions,
    with_running_sum,
    with_previous_row,
)
from rosterflow.storage.scratch import materialize
from tests.building import at
from tests.comparing import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("tiny_slices")

SCHEMA = "key string, time int, id int, value int"


def random_rows(seed, count=300):
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefgh")
    return [
        (rng.choice(keys), rng.choice([None, *range(12)]), id_, rng.randint(-9, 9))
        for id_ in range(count)
    ]


def test_running_sum(spark):
    rows, totals, expected = random_rows(1), {}, []
    for key, _, id_, value in sort_rows(rows):
        totals[key] = totals.get(key, 0) + value
        expected.append((id_, totals[key]))
    result = with_running_sum(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"], "value", "total"
    )
    assert collect_sorted(result, "id", "total") == sort_rows(expected)


def test_with_previous_row(spark):
    rows = random_rows(2)
    previous_by_key = {}
    expected = []
    for key, _, id_, value in sort_rows(rows):
        expected.append((id_, *previous_by_key.get(key, (None, None))))
        previous_by_key[key] = id_, value
    result = with_previous_row(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"], ["value"]
    )
    assert collect_sorted(result, "id", "previous.id", "previous.value") == sort_rows(
        expected
    )


def test_as_of_join_includes_history_with_equal_timestamp(spark):
    probes, history = (
        [row for row in random_rows(seed, n) if row[1] is not None]
        for seed, n in ((3, 300), (4, 40))
    )

    def get_latest_value(key, time):
        return max(
            (row[1:] for row in history if row[0] == key and row[1] <= time),
            default=[None],
        )[-1]

    dfs = (
        spark.createDataFrame(probes, SCHEMA).drop("value"),
        spark.createDataFrame(history, SCHEMA),
    )
    result = as_of_join(
        *dfs, ["key"], "time", "id", {"latest": struct("time", "id", "value")}
    )
    assert collect_sorted(result, "id", "latest.value") == [
        (id_, get_latest_value(key, time)) for key, time, id_, _ in probes
    ]


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=3)])
def test_long_intervals_extend_sessions(spark, gap):
    rng, rows = random.Random(5), []
    for id_ in range(250):
        start = at("2025-03-09") + timedelta(minutes=rng.randrange(900))
        rows.append(
            (
                rng.choice("aaaabc"),
                start,
                id_,
                start + timedelta(minutes=rng.choice([0] * 9 + [1, 2, 40])),
            )
        )
    state, expected = {}, []
    for key, start, id_, end in sorted(rows):
        session_no, max_end = state.get(key, (0, None))
        session_no += max_end is None or start > max_end + gap
        state[key] = session_no, max(max_end or end, end)
        expected.append((id_, session_no))
    df = spark.createDataFrame(
        rows, "key string, start timestamp_ntz, id int, end timestamp_ntz"
    )
    sessions = number_sessions(
        OrderedGroups.of(df, ["key"], ["start", "id"]), "end", gap
    )
    assert collect_sorted(sessions, "id", "session_no") == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, monkeypatch):
    monkeypatch.setattr(running, "SAMPLES_PER_SLICE", 16)
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, 0, id) AS key", "7 AS time", "id"
    )
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    max_size_df = slice_sizes.agg(F.max("count"))
    assert max_size_df.first()[0] < 90_000 / 8


def test_sessions_with_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(running, "SLICES_PER_TASK", running.MAX_SLICES)
    df = spark.range(60_000).selectExpr(
        "0 AS key", "id", "timestamp_ntz'2025-01-01' + id div 3 * INTERVAL 1 HOUR AS at"
    )
    sessions = number_sessions(
        OrderedGroups.of(materialize(df), ["key"], ["at", "id"]), "at"
    )
    assert (
        sessions.selectExpr("count_if(session_no = id div 3 + 1)").first()[0] == 60_000
    )


def test_running_sums_are_unchanged_after_shuffle_output_loss(spark):
    result = with_running_sum(
        spark.createDataFrame(random_rows(6), SCHEMA),
        ["key"],
        ["time", "id"],
        "value",
        "total",
    )
    expected = collect_sorted(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(result) == expected
