"""Repartitioning helpers for stages whose cost Spark cannot estimate from input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows into the configured number of shuffle partitions, preventing AQE from coalescing them."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition `count` rows before a high-cardinality aggregation to limit tasks to about `ROWS_PER_TASK` rows.

    AQE can coalesce an aggregation's partitions but never adds more. The grouping columns must include `keys`.
    """
    num_partitions = -(-count // ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )
