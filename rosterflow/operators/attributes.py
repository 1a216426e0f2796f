"""Operators for entity-attribute-value tables (`meta_id`, entity, `meta_key`, `meta_value`); keys may be missing or repeated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, when


def select_attribute(
    meta: DataFrame, entity_col: str, key: str, output_col: str
) -> DataFrame:
    """Return `entity_col` and the attribute value, aliased as `output_col`, for all rows with the given key."""
    return meta.filter(col("meta_key") == key).select(
        entity_col, col("meta_value").alias(output_col)
    )


def attach_meta(
    df: DataFrame, meta: DataFrame, entity_col: str, key_to_column: Mapping[str, str]
) -> DataFrame:
    """Add one column per key in `key_to_column`, null if the key is missing. Duplicate keys fan out rows."""
    for key, output_col in key_to_column.items():
        values = select_attribute(meta, entity_col, key, output_col)
        # Left join as an inner join plus an anti join, because Spark cannot split a skewed key on its right side.
        unmatched_df = df.join(
            values.select(entity_col).distinct(), entity_col, "left_anti"
        )
        df = df.join(values, entity_col).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    return df


def pivot_attributes(
    meta: DataFrame, entity_col: str, key_to_column: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per entity, taking each key's value from the lowest `meta_id` to match what the site shows."""
    agg_exprs = [
        min_by("meta_value", when(col("meta_key") == key, col("meta_id"))).alias(
            output_col
        )
        for key, output_col in key_to_column.items()
    ]
    return (
        meta.filter(col("meta_key").isin(*key_to_column))
        .groupBy(entity_col)
        .agg(*agg_exprs)
    )
