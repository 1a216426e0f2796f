"""Corpus table schemas, plus column expressions and sampling helpers shared by the operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from rosterflow.operators.joins import SideTable
from rosterflow.sources.tables import read_with_schema

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Extra rows on top of 2x oversampling, so that sampling variance rarely leaves a class short of its byte budget.
_SAMPLE_MARGIN_ROWS = 100


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    return read_with_schema(spark, source, table, CORPUS_TABLES[table])


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = temp_column_name()
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def stratified_sample(df: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Return a training sample (`label`, `text`, `class_rows`) with `max_bytes` split equally across classes.

    Whole texts are selected in hash order until the class's byte budget is reached. The sample therefore holds at
    most `max_bytes` plus one text per class, and is independent of partitioning. Texts are deduplicated within each
    class; rows without a label or text are excluded. `class_rows` is the class's row count before sampling.
    """
    labelled = df.select(
        col(label_col).alias("label"), "text", octet_length("text").alias("bytes")
    )
    labelled = labelled.filter("label IS NOT NULL AND bytes > 0")
    text_hash = xxhash64("text") / 2.0**64
    aggregates = (
        count("*").alias("class_rows"),
        F.sum("bytes").alias("all"),
        F.min(text_hash).alias("lowest"),
    )
    class_stats = SideTable.of(labelled.groupBy("label").agg(*aggregates))
    class_budget = max_bytes / max(class_stats.rows.count(), 1)
    candidates = labelled.join(class_stats.for_join, "label").filter(
        text_hash - col("lowest")
        <= 2 * class_budget / col("all") + _SAMPLE_MARGIN_ROWS / col("class_rows")
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy(text_hash, "text")
    ) - col("bytes")
    sample = (
        candidates.distinct()
        .withColumn("taken", preceding_bytes)
        .filter(col("taken") < class_budget)
    )
    return sample.select("label", "text", "class_rows")
