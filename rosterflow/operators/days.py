"""Date range filters that prune a scan to the days around a set of timestamps."""

from __future__ import annotations

import heapq
import math
from datetime import timedelta
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from rosterflow.functions.times import calendar_date

# Only this many of the largest date gaps are skipped, to keep the predicate small. Smaller gaps are still scanned.
MAX_SKIPPED_RANGES = 15


def build_date_pruning_filter(
    df: DataFrame,
    time_col: str,
    tolerance: timedelta,
    start_date_col: str,
    end_date_col: str,
) -> Column:
    """Build a predicate that keeps at least the date intervals within `tolerance` of any `time_col` value in `df`.

    The date columns are compared with literals, so predicate pushdown can skip Parquet row groups and pages.
    """
    days = sorted(
        day
        for (day,) in df.select(unix_date(calendar_date(time_col)))
        .dropna()
        .distinct()
        .collect()
    )
    gaps = sorted(
        heapq.nlargest(
            MAX_SKIPPED_RANGES, pairwise(days), key=lambda gap: gap[1] - gap[0]
        )
    )
    bounds = [*days[:1], *chain.from_iterable(gaps), *days[-1:]]
    margin_days = math.ceil(tolerance / timedelta(days=1))
    predicate = lit(False)
    for start, end in zip(bounds[::2], bounds[1::2]):
        min_date, max_date = (
            date_from_unix_date(lit(day))
            for day in (start - margin_days, end + margin_days)
        )
        predicate |= (col(end_date_col) >= min_date) & (col(start_date_col) <= max_date)
    return predicate
