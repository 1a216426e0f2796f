"""Deduplication and exact distinct counts with streaming support."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct

_WATERMARK_COLUMN = "_event_time"


class StateExpiry(NamedTuple):
    """Watermark settings for a stream.

    If `days` is set, state can be evicted and late rows dropped once their `time` is more than `days` days behind the
    latest event time.
    """

    time: str
    days: int | None


def deduplicate_rows(
    df: DataFrame,
    identity: Sequence[str] | None = None,
    expiry: StateExpiry | None = None,
) -> DataFrame:
    """Drop duplicate rows. If `identity` gives a unique key, a stream stores only those columns in state."""
    return (
        _deduplicate_stream(df, identity or df.columns, expiry).drop(_WATERMARK_COLUMN)
        if df.isStreaming
        else df.distinct()
    )


def streaming_count_distinct(
    stream: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    expiry: StateExpiry | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Compute exact distinct counts of non-null values for several columns, which Spark does not support on streams.

    Each value is a separate state entry, so a high-cardinality key is spread across all tasks. If given, `total_col`
    names an additional count of all rows, which needs no per-row state.
    """
    measure_structs = (
        struct(lit(index).alias("measure"), value.cast("string").alias("value"))
        for index, value in enumerate(measures.values())
    )
    unpivoted = stream.select(*keys, inline(array(*measure_structs))).filter(
        "value IS NOT NULL"
    )
    rows_to_count = _deduplicate_stream(unpivoted, unpivoted.columns, expiry).drop(
        "value"
    )
    counts = [
        count_if(col("measure") == index).alias(name)
        for index, name in enumerate(measures)
    ]
    if total_col:
        rows_to_count = rows_to_count.unionByName(
            _with_watermark(stream.select(*keys), expiry), allowMissingColumns=True
        )
        counts.insert(0, count_if(isnull("measure")).alias(total_col))
    return (
        rows_to_count.groupBy(*rows_to_count.drop("measure").columns)
        .agg(*counts)
        .drop(_WATERMARK_COLUMN)
    )


def deduplicate_within_batches(
    stream: DataFrame, least: str | None = None
) -> DataFrame:
    """Deduplicate each Arrow batch. If `least` names a column, group by all other columns and keep its minimum.

    Batch aggregations do this map-side before the shuffle, but stateful operators send all duplicates to one task.
    """
    keys = [name for name in stream.columns if name != least]
    aggregations = [(least, "min")] if least else []

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            renamed = deduplicated.rename_columns(
                [*keys, *(name for name, _ in aggregations)]
            )
            yield from renamed.select(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _deduplicate_stream(
    stream: DataFrame, identity: Sequence[str], expiry: StateExpiry | None
) -> DataFrame:
    df = _with_watermark(deduplicate_within_batches(stream), expiry)
    return df.dropDuplicates(
        [name for name in (*identity, _WATERMARK_COLUMN) if name in df.columns]
    )


def _with_watermark(stream: DataFrame, expiry: StateExpiry | None) -> DataFrame:
    if expiry is None or expiry.days is None:
        return stream
    timestamped_stream = stream.withColumn(
        _WATERMARK_COLUMN, col(expiry.time).cast("timestamp")
    )
    # Allow an extra day for event times truncated to the start of their day or window.
    return timestamped_stream.withWatermark(
        _WATERMARK_COLUMN, f"{expiry.days + 1} days"
    )
