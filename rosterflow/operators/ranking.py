"""Distributed ranking: top-N per key, global row numbers, large top-k selections and exact medians."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from rosterflow.functions.columns import ColumnOrName
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.running import with_running_sum
from rosterflow.storage.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33

_SECONDS_PER_HOUR = 3600
_HISTOGRAM_HOURS = 100_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `count` rows for each key, ranked from 1 in `rank_col`.

    Spark limits each task to `count` rows per key before the shuffle, so hot keys add no extra cost.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= count)


@dataclass(frozen=True)
class SortedRows:
    """A materialized range-partitioned sort. `firsts` has each partition's first row number, then the exclusive end."""

    placed: DataFrame
    firsts: list[int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        start: int,
        path: str | None = None,
    ) -> SortedRows:
        sorted_df = materialize(
            rows.orderBy(*order).withColumn("_id", monotonically_increasing_id()), path
        )
        partition_sizes = dict(
            sorted_df.groupBy(shiftright("_id", _ROW_BITS)).count().collect()
        )
        ordered_sizes = (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0) + 1)
        )
        return cls(sorted_df, list(accumulate(ordered_sizes, initial=start)))

    def __len__(self) -> int:
        return self.firsts[-1] - self.firsts[0]

    def numbered(self, name: str, only: range | None = None) -> DataFrame:
        """Add row numbers as column `name`. If given, the range `only` is pushed down to the scan as a filter."""
        rows, row_id = self.placed, col("_id")
        if only is not None:
            rows = rows.filter(
                (row_id >= self._place(only.start)) & (row_id < self._place(only.stop))
            )
        offsets = from_json(lit(json.dumps(self.firsts)), "array<bigint>")
        row_number = get(
            offsets, shiftright(row_id, _ROW_BITS).cast("int")
        ) + row_id.bitwiseAND((1 << _ROW_BITS) - 1)
        return rows.withColumn(name, row_number).drop("_id")

    def _place(self, row_number: int) -> int:
        partition_id = max(bisect_right(self.firsts, row_number) - 1, 0)
        return (partition_id << _ROW_BITS) + row_number - self.firsts[partition_id]


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str = "row_no", start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers using a range-partitioned sort and per-partition offsets."""
    return SortedRows.of(rows, order, start).numbered(name)


def get_latest_rows(
    rows: DataFrame,
    seconds: str,
    tie_breakers: Sequence[str],
    limit: int,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Return the latest `limit` rows by the epoch column `seconds` (nulls last), then by ascending `tie_breakers`.

    `orderBy().limit()` would send `limit` rows from every partition through a single task. Instead, an hourly
    histogram locates the cutoff hour. Later rows are kept unsorted, and only that hour is ranked. If `rows` is a
    join, pass the table it filters as `superset` so that only its latest rows are joined.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    superset = rows if superset is None else superset
    if superset.count() <= limit:
        return rows
    timestamp = col(seconds)
    for is_recent in _widening_filters(superset, timestamp, limit):
        candidates_df = materialize(rows.filter(is_recent))
        buckets = _get_latest_hour_buckets(candidates_df, timestamp)
        cutoff_bucket = next(
            (bucket for bucket in buckets if bucket.rows_since > limit), None
        )
        if cutoff_bucket:
            candidates_df = candidates_df.filter(timestamp >= cutoff_bucket.start)
            break
    included_buckets = [bucket for bucket in buckets if bucket.rows_since <= limit]
    in_included_bucket = (
        coalesce(timestamp >= included_buckets[-1].start, lit(False))
        if included_buckets
        else lit(False)
    )
    remaining_limit = limit - (
        included_buckets[-1].rows_since if included_buckets else 0
    )
    ranked_df = with_global_row_number(
        candidates_df.filter(~in_included_bucket),
        [timestamp.desc_nulls_last(), *tie_breakers],
        "_rank",
    )
    return candidates_df.filter(in_included_bucket).unionByName(
        ranked_df.filter(col("_rank") <= remaining_limit).drop("_rank")
    )


class _HourBucket(NamedTuple):
    start: int
    rows_since: int


def _get_latest_hour_buckets(rows: DataFrame, seconds: Column) -> list[_HourBucket]:
    """Return the latest non-empty hourly buckets, newest first. Rows with null or older timestamps are not counted."""
    histogram_df = (
        rows.filter(seconds >= 0)
        .groupBy((seconds - seconds % _SECONDS_PER_HOUR).alias("start"))
        .count()
    )
    hourly_counts = histogram_df.orderBy(desc("start")).take(_HISTOGRAM_HOURS)
    cumulative_counts = accumulate(count for _, count in hourly_counts)
    return [
        _HourBucket(start, total)
        for (start, _), total in zip(hourly_counts, cumulative_counts, strict=True)
    ]


def _widening_filters(rows: DataFrame, seconds: Column, limit: int) -> Iterator[Column]:
    """Yield time filters matching over 1.25 * `limit` rows, then four times as many per step, and finally all rows."""
    target_count = limit + limit // 4
    for bucket in _get_latest_hour_buckets(rows, seconds):
        if bucket.rows_since > target_count:
            yield seconds >= bucket.start
            target_count = 4 * bucket.rows_since
    yield lit(True)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the `count` and exact `median` of the non-null numeric column `value` for each key.

    Uses cumulative counts, because Spark's `median` holds all of a key's distinct values in a single buffer.
    """
    value_counts_df = materialize(
        rows.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    )
    totals_df = value_counts_df.groupBy(*keys).agg(F.sum("_copies").alias("count"))
    cumulative_df = lookup_join(
        with_running_sum(value_counts_df, keys, [value], "_copies", "_through"),
        totals_df,
        keys,
    )
    lower_median = F.min(when(expr("2 * _through >= count"), col(value)))
    upper_median = F.min(when(expr("2 * _through > count"), col(value)))
    return cumulative_df.groupBy(*keys, "count").agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )
