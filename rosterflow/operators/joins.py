"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rosterflow.operators.partitioning import get_shuffle_partitions
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import materialize, scratch_path

BROADCAST_BYTES = 64 * 1024 * 1024

# Disable compression and dictionary encoding so that file size reflects the raw data size.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SideTable:
    """A table that is expected to be small, materialized once, with its size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> SideTable:
        path = scratch_path(rows.sparkSession, "side")
        materialized_df = materialize(rows, path, **_PLAIN_PARQUET_OPTIONS)
        return cls(materialized_df, HadoopPath(rows.sparkSession, path).size())

    def derive(self, rows: DataFrame, growth: int = 1) -> SideTable:
        """Wrap a derived DataFrame known to be at most `growth` times the size of this table."""
        return SideTable(rows, self.size * growth)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits within `BROADCAST_BYTES`; otherwise the join shuffles."""
        return broadcast(self.rows) if self.size <= BROADCAST_BYTES else self.rows


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle,
    which is not the case when `lookup_df` was just grouped by the join keys. A null-safe join never reuses an
    aggregation's partitioning, so both sides are shuffled and skew handling always applies.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_join(facts_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, broadcasting the lookup rows of hot keys so that their fact rows are not shuffled.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. This join uses row counts
    instead: a key is hot if it has more rows than an average shuffle partition, so there are always fewer hot keys
    than partitions. Both inputs are read more than once.
    """
    counts = facts_df.groupBy(key).count()
    skew_threshold = counts.agg(
        F.sum("count") / get_shuffle_partitions(facts_df.sparkSession)
    ).scalar()
    hot_keys = SideTable.of(
        counts.filter(col("count") > skew_threshold).select(key).dropna()
    )
    if hot_keys.rows.isEmpty():
        return lookup_join(facts_df.dropna(subset=key), lookup_df, key)
    hot_lookup = SideTable.of(lookup_df.join(hot_keys.for_join, key, "left_semi"))
    non_skewed_df = facts_df.dropna(subset=key).join(
        hot_keys.for_join, key, "left_anti"
    )
    return lookup_join(non_skewed_df, lookup_df, key).unionByName(
        facts_df.join(hot_lookup.for_join, key)
    )


def attach_counts(
    rows: DataFrame, counts: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Left join `counts` to `rows` on `keys`, filling missing counts with 0."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(counts, keys, "left").fillna(
        0, [name for name in counts.columns if name not in keys]
    )


def with_share(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Add a `share` column with each row's `value` as a fraction of the total for its key."""
    counts = materialize(counts)
    totals_df = counts.groupBy(key).agg(F.sum(value).alias("_total"))
    return (
        lookup_join(counts, totals_df, key)
        .withColumn("share", col(value) / col("_total"))
        .drop("_total")
    )
