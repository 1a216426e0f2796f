"""Point-in-time activity features over a series of snapshots.

Snapshot 0 is the cutoff, and snapshot k is k steps earlier. Models train on snapshots above 0, whose labels
(observed one step later) are all known by the cutoff, and then score snapshot 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, floor, lit, sequence

from rosterflow.functions.times import seconds_between, timestamp_literal

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Snapshots:
    cutoff: datetime
    step_days: int
    earlier: int

    def repeat(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `snapshot`, adding the snapshot timestamp as `now`."""
        exploded = df.withColumn(
            "snapshot", explode(sequence(lit(0), lit(self.earlier)))
        )
        step = lit(timedelta(days=self.step_days))
        return exploded.withColumn(
            "now", timestamp_literal(self.cutoff) - col("snapshot") * step
        )

    def activity(
        self,
        events: DataFrame,
        key_col: str,
        time_col: str,
        event_filters: Mapping[str, Column],
        window_days: Sequence[int],
    ) -> DataFrame:
        """Compute `idle_days`, `known_days` and `<kind>_<window>` for each key and snapshot with prior events.

        `<kind>_<window>` counts events of that kind in the `window` days before the snapshot. Events at or after a
        snapshot are excluded from its row. Events are pre-aggregated by day, so only daily counts are exploded.
        """
        cutoff = timestamp_literal(self.cutoff)
        days_before_cutoff = -floor(
            seconds_between(cutoff, time_col) / _SECONDS_PER_DAY
        )
        daily_counts = (
            events.filter(col(time_col) < cutoff)
            .groupBy(key_col, days_before_cutoff.alias("age"))
            .agg(
                *(
                    count_if(condition).alias(kind)
                    for kind, condition in event_filters.items()
                )
            )
        )
        return (
            self.repeat(daily_counts)
            .withColumn("age", col("age") - col("snapshot") * self.step_days)
            .filter("age > 0")
            .groupBy(key_col, "snapshot")
            .agg(
                expr("min(age) AS idle_days"),
                expr("max(age) AS known_days"),
                *(
                    expr(f"sum(IF(age <= {window}, {kind}, 0)) AS {kind}_{window}")
                    for kind in event_filters
                    for window in window_days
                ),
            )
        )
