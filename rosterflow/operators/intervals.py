"""Point-in-interval range joins between events and time windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, expr, lead, lit, sequence

from rosterflow.functions.times import calendar_date, month_start
from rosterflow.operators.joins import SideTable


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str
) -> tuple[Column, Column]:
    """Return the earliest start and latest end as literals for predicate pushdown. Both are null if `df` is empty."""
    min_start, max_end = df.selectExpr(
        f"string(min({start_col}))", f"string(max({end_col}))"
    ).first()
    return lit(min_start).cast("timestamp_ntz"), lit(max_end).cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeWindows:
    """A table of half-open intervals [`window_start`, `window_end`), each no longer than `max_length`."""

    table: SideTable
    max_length: timedelta

    def prune(
        self, events_df: DataFrame, time_col: str, month_col: str | None = None
    ) -> DataFrame:
        """Filter events to the range from the earliest window start to the latest window end, right after the scan.

        Spark cannot skip Parquet row groups on a `timestamp_ntz` filter. If the events have the partition column
        `month_col`, partition pruning still skips the files of other months.
        """
        min_start, max_end = get_time_bounds(
            self.table.rows, "window_start", "window_end"
        )
        if month_col in events_df.columns:
            events_df = events_df.filter(
                col(month_col).between(month_start(min_start), month_start(max_end))
            )
        return events_df.filter(col(time_col).between(min_start, max_end))

    def join(
        self,
        events_df: DataFrame,
        time_col: str,
        condition: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join each event to every window that contains it and satisfies `condition`.

        Windows are exploded to one row per calendar day. This allows a hash join that compares each event only with
        the windows overlapping its day, regardless of the total number of windows.
        """
        days = explode(
            sequence(calendar_date("window_start"), calendar_date("window_end"))
        )
        daily_windows = self.table.derive(
            self.table.rows.withColumn("_day", days), growth=self.max_length.days + 2
        )
        in_window = expr(
            f"date({time_col}) = _day AND window_start <= {time_col} AND {time_col} < window_end"
        )
        return events_df.join(
            daily_windows.for_join,
            in_window if condition is None else in_window & condition,
            how,
        ).drop("_day")

    def coarsen(
        self, events_df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the event time rounded down to midnight or a window boundary, whichever is later.

        The rounded time falls in exactly the same windows as the original but has low cardinality, so events can be
        pre-aggregated on it before the join.
        """
        segments_df = (
            self.table.rows.selectExpr(
                "explode(array(window_start, window_end)) AS _from"
            )
            .withColumn("_day", calendar_date("_from"))
            .withColumn(
                "_until",
                lead("_from").over(Window.partitionBy("_day").orderBy("_from")),
            )
        )
        in_segment = expr(
            f"date({time_col}) = _day AND _from <= {time_col} AND coalesce({time_col} < _until, true)"
        )
        joined_df = events_df.join(
            self.table.derive(segments_df, growth=2).for_join, in_segment, "left"
        )
        midnight = calendar_date(time_col).cast("timestamp_ntz")
        return joined_df.select(
            *events_df.columns, coalesce("_from", midnight).alias(output_col)
        )
