"""Skew-tolerant window operations: running totals, lag, as-of joins and sessionization.

A standard window processes each key in a single task. Here, hot keys are split into contiguous slices at sampled
boundaries. Window functions run per slice and are then combined with the aggregates of the preceding slices.
Sampling affects only the slice boundaries, never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.partitioning import get_shuffle_partitions

# Slices are a fraction of the average shuffle partition size so that they distribute evenly across tasks.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
MIN_SLICE_ROWS = 10_000
MAX_SLICES = 50_000

Aggregates = Mapping[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` (ascending, nulls first), with hot keys split into slices.

    `order` must uniquely identify each row within its group. The input is read several times, so it should be a
    table scan or materialized.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        row_count = rows.count()
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
            row_count // MIN_SLICE_ROWS,
            MAX_SLICES,
        )
        sort_keyed_df = rows.withColumn("_place", struct(*order))
        boundaries = (
            _cuts(
                sort_keyed_df,
                keys,
                min(1.0, num_slices * SAMPLES_PER_SLICE / row_count),
            )
            if num_slices > 1
            else None
        )
        if boundaries is None or boundaries.rows.isEmpty():
            return cls.unsliced(rows, keys, order)
        sliced_df = _assign_slices(
            lookup_join(sort_keyed_df, boundaries.for_join, keys, "left"), num_slices
        )
        return cls(sliced_df, keys, order, has_hot_keys=True)

    @classmethod
    def unsliced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Skip skew handling for groups known to be of bounded size. The input is read only once."""
        return cls(
            rows.selectExpr("*", "false AS _hot", "0 AS _slice"),
            keys,
            order,
            has_hot_keys=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_hot", "_slice")

    def preceding(
        self, sums: Aggregates | None = None, maxima: Aggregates | None = None
    ) -> OrderedGroups:
        """Add running sums and maxima that exclude the current row (0 and null, respectively, for a group's first row)."""
        sums, maxima = sums or {}, maxima or {}
        row_window = _preceding_rows(
            Window.partitionBy(*self.keys, "_hot", "_slice").orderBy(*self.order)
        )
        partial_df = self.sliced.withColumns(
            {
                name: coalesce(F.sum(value).over(row_window), lit(0))
                for name, value in sums.items()
            }
            | {name: F.max(value).over(row_window) for name, value in maxima.items()}
        )
        if not self.has_hot_keys:
            return replace(self, sliced=partial_df)

        # Safe to broadcast: one row per slice of a hot key, at most about 2 * MAX_SLICES regardless of input size.
        carryover_df = broadcast(self._before_each_slice(sums, maxima))
        totals_df = lookup_join(
            partial_df, carryover_df, [*self.keys, "_slice"], "left"
        ).withColumns(
            {name: expr(f"{name} + coalesce(_carried.{name}, 0)") for name in sums}
            | {name: greatest(name, f"_carried.{name}") for name in maxima}
        )
        return replace(self, sliced=totals_df.drop("_carried"))

    def _before_each_slice(self, sums: Aggregates, maxima: Aggregates) -> DataFrame:
        aggregations = [(name, F.sum, value) for name, value in sums.items()]
        aggregations += [(name, F.max, value) for name, value in maxima.items()]
        slice_window = _preceding_rows(Window.partitionBy(*self.keys).orderBy("_slice"))
        carryover = struct(
            *(
                agg_func(name).over(slice_window).alias(name)
                for name, agg_func, _ in aggregations
            )
        )
        return (
            self.sliced.filter("_hot")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(agg_func(value).alias(name) for name, agg_func, value in aggregations)
            )
            .select(*self.keys, "_slice", carryover.alias("_carried"))
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cuts(df: DataFrame, keys: Sequence[str], fraction: float) -> SideTable:
    """Sample sorted slice boundaries for each key that has more than about one slice of rows."""
    sorted_samples = sort_array(collect_list("_place"))
    return SideTable.of(
        df.select(*keys, "_place")
        .sample(fraction, seed=1)
        .groupBy(*keys)
        .agg(
            F.filter(
                sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
            ).alias("_cuts")
        )
        .filter("size(_cuts) > 0")
    )


def _assign_slices(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Replace `_place` and `_cuts` with `_hot` and `_slice`, the number of boundaries before the row.

    The binary search is unrolled so that it stays in generated code and never copies the boundary array. The final
    generator prevents the optimizer from inlining the search steps into one another.
    """
    search_df = rows.selectExpr("*", "_cuts IS NOT NULL AS _hot", "0 AS _passed")
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        next_index_sql = (
            f"_passed + IF(get(_cuts, _passed + {step - 1}) < _place, {step}, 0)"
        )
        search_df = search_df.withColumn("_passed", expr(next_index_sql))
    return (
        search_df.drop("_place", "_cuts")
        .withColumn("_slice", explode(array("_passed")))
        .drop("_passed")
    )


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the running sum of the non-null column `value`, including the current row."""
    exclusive_sum_df = (
        OrderedGroups.of(rows, keys, order).preceding(sums={name: col(value)}).rows
    )
    return exclusive_sum_df.withColumn(name, col(name) + col(value))


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `order` and `value_cols`, or null for a group's first row."""
    return (
        OrderedGroups.of(rows, keys, order)
        .preceding(maxima={"previous": struct(*order, *value_cols)})
        .rows
    )


def as_of_join(
    probes_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
    maxima: Aggregates,
) -> DataFrame:
    """For each probe row, add the `maxima` over history rows with the same keys at or before its timestamp.

    The maximum of `struct(time_col, ...)` selects the latest row, as in a standard as-of join. Both inputs must have
    `keys`, `time_col` and `row_id_col`. They are unioned and sorted, which avoids a many-to-many join.
    """
    union_df = history_df.withColumn("_is_probe", lit(False)).unionByName(
        probes_df.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    history_maxima = {
        name: when(~col("_is_probe"), value) for name, value in maxima.items()
    }
    running_max_df = (
        OrderedGroups.of(union_df, keys, [time_col, "_is_probe", row_id_col])
        .preceding(maxima=history_maxima)
        .rows
    )
    return running_max_df.filter("_is_probe").select(*probes_df.columns, *maxima)


def number_sessions(
    intervals: OrderedGroups, end: str, gap: timedelta = timedelta(0)
) -> DataFrame:
    """Sessionize intervals ordered by start time. For point events, pass the start column as `end`.

    An interval opens a new session if it starts more than `gap` after all earlier intervals have ended. Adds
    `session_no`, starting at 1 for each key, and `previous_end`, the latest end among the preceding rows.
    """
    is_within_gap = col(intervals.order[0]) - lit(gap) <= col("previous_end")
    new_session_flag = when(is_within_gap, 0).otherwise(1)
    sessionized = intervals.preceding(maxima={"previous_end": col(end)}).preceding(
        sums={"session_no": new_session_flag}
    )
    return sessionized.rows.withColumn(
        "session_no", col("session_no") + new_session_flag
    )
