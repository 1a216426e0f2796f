from __future__ import annotations

from collections import Counter
import random
from datetime import timedelta

import pytest

from rosterflow.operators import joins
from rosterflow.operators.attributes import attach_meta, pivot_attributes
from rosterflow.operators.intervals import TimeWindows
from rosterflow.operators.joins import SideTable, attach_counts, skew_join, lookup_join
from tests.building import at
from tests.comparing import get_physical_plan, collect_sorted


def test_side_table_is_broadcast_only_below_size_threshold(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    small, large_compressible = (
        SideTable.of(spark.range(n).selectExpr("1L AS id", "'same' AS text"))
        for n in (9, 50_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(small.for_join, "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(9).join(small.derive(small.rows, growth=999).for_join, "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(9).join(large_compressible.for_join, "id")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_against_aggregate_splits_skewed_partition(
    spark, set_conf, hot_key
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        f"IF(id < 30000, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = lookup_join(
        facts_df, facts_df.groupBy("key").count(), "key"
    ).selectExpr("count(*)", "max(count)", "max(payload)")
    assert joined_df.collect()[0][:2] == (90_000, 30_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_attach_counts_fills_nulls_only_in_count_columns(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "key int, other int")
    counts_df = spark.createDataFrame([(2, 7), (3, 9)], "key int, n int")
    assert collect_sorted(attach_counts(df, counts_df, "key")) == [
        (1, None, 0),
        (2, 5, 7),
    ]


def test_duplicate_attributes_fan_out_in_join_but_pivot_keeps_first(spark):
    meta_df = spark.createDataFrame(
        [
            (2, 1, "a", "later"),
            (1, 1, "a", None),
            (3, 1, "b", "x"),
            (4, 1, "B", "other key"),
        ],
        "meta_id int, id bigint, meta_key string, meta_value string",
    )
    column_mapping = {"a": "a", "b": "b"}
    joined_df = attach_meta(spark.range(2), meta_df, "id", column_mapping)
    assert collect_sorted(joined_df) == [
        (0, None, None),
        (1, None, "x"),
        (1, "later", "x"),
    ]
    assert collect_sorted(pivot_attributes(meta_df, "id", column_mapping)) == [
        (1, None, "x")
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_exact_and_coarsened_timestamps_join_to_same_windows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    base_times = [at("2025-03-07") + timedelta(hours=3 * step) for step in range(50)]
    intervals = [
        (n, start, start + timedelta(hours=rng.choice([0, 3, 48])))
        for n, start in enumerate(base_times[:30])
    ]
    intervals += [(99, *intervals[5][1:])]
    points = [
        (base_time + timedelta(microseconds=offset),)
        for base_time in base_times
        for offset in (-1, 0, 1)
    ]
    expected = sorted(
        (time, window_id)
        for (time,) in points
        for window_id, start, end in intervals
        if start <= time < end
    )

    windows_df = spark.createDataFrame(
        intervals, "number int, window_start timestamp_ntz, window_end timestamp_ntz"
    )
    windows = TimeWindows(SideTable.of(windows_df), timedelta(hours=48))
    pruned_df = windows.prune(
        spark.createDataFrame([*points, (None,)], "time timestamp_ntz"), "time"
    )
    assert collect_sorted(windows.join(pruned_df, "time"), "time", "number") == expected
    assert (
        collect_sorted(
            windows.join(windows.coarsen(pruned_df, "time", "coarse"), "coarse"),
            "time",
            "number",
        )
        == expected
    )


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 12)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = spark.range(0, 9000, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = skew_join(
        facts_df, spark.range(9000).selectExpr("id AS key", "-id AS value"), "key"
    )
    rows = joined_df.selectExpr("key", "value", "spark_partition_id()").collect()
    assert Counter(row[:2] for row in rows) == {(0, 0): 3000} | {
        (key, -key): 1 for key in range(1, 9000, 3)
    }
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) <= 500
