"""Shuffle records into training shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass assigns records to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle within each
bucket. Concatenating the buckets gives a uniform permutation of all records, which is split into shards. Records cross
the network once, and no shard is funneled through a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from rosterflow.llm.corpus import read_corpus, text_or_empty
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.partitioning import spread
from rosterflow.operators.running import with_running_sum
from rosterflow.storage.scratch import materialize, output_path

SHARDS = 24
BUCKET_ROWS = 512

# Identical records are aggregated to a count, then expanded again in runs of this size, distributed across tasks.
_COPIES_PER_RUN = 1000


def shuffle_into_shards(
    records: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard. Shard sizes differ by at most one row.

    The result depends on the records and the seed, not on partitioning, so task retries are deterministic.
    Records with a null or duplicate `key`, even identical ones, are all kept and shuffled like any other.
    `bucket_rows` is the average number of records per bucket; many such buckets should fit in a task's memory.
    """
    if num_shards < 1 or bucket_rows < 1:
        raise ValueError("shards and bucket_rows must be positive")
    total_rows = max(records.count(), 1)
    bucket = pmod("ticket", lit(math.ceil(total_rows / bucket_rows)))
    bucketed = _with_shuffle_keys(records.drop("shard", "slot"), key, seed).withColumn(
        "bucket", bucket
    )
    bucket_sizes = materialize(
        bucketed.groupBy("bucket").agg(count("*").alias("size"), lit(True).alias("all"))
    )
    bucket_offsets = with_running_sum(
        bucket_sizes, ["all"], ["bucket"], "size", "through"
    ).drop("all")

    row_index = (
        row_number().over(Window.partitionBy("bucket").orderBy("ticket")).cast("long")
        - 1
    )
    indexed = bucketed.join(bucket_offsets.hint("shuffle_hash"), "bucket").withColumn(
        "arrival", row_index
    )
    # explode() stops the optimizer from inlining the Fisher-Yates expression at every use of the position.
    position = explode(
        array(col("through") - col("size") + _fisher_yates_position(seed))
    )
    positioned = indexed.select("record", position.alias("position"))
    sharded = positioned.withColumn(
        "shard", expr(f"position * {num_shards} div {total_rows}")
    )
    slot = expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return sharded.select("record.*", col("shard").cast("int"), slot.alias("slot"))


def _fisher_yates_position(seed: int) -> Column:
    """Return the position of record `arrival` after an inside-out Fisher-Yates shuffle of a `bucket` of `size` records.

    Step i puts record i at a random index in [0, i] and moves the displaced record to index i. Random indices are
    hashes of the step, so each record tracks its swaps independently and the bucket is never collected into one row.
    """

    def random_index(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), col("bucket"), step), step + 1)

    def apply_swap(position: Column, step: Column) -> Column:
        return when(
            (random_index(step) == position) & (step > col("arrival")), step
        ).otherwise(position)

    return aggregate(
        sequence("arrival", col("size") - 1), random_index(col("arrival")), apply_swap
    )


def _with_shuffle_keys(records: DataFrame, key: str, seed: int) -> DataFrame:
    """Return each `record` with a `ticket`: a hash of its key or, for duplicate keys, of its content and copy index."""
    keyed = records.select(
        struct("*").alias("record"), xxhash64(lit(seed), key).alias("ticket")
    )
    duplicate_keys = SideTable.of(
        keyed.groupBy("ticket").count().filter("count > 1").drop("count")
    )
    if duplicate_keys.rows.isEmpty():
        return keyed
    record_counts = (
        lookup_join(keyed, duplicate_keys.for_join, "ticket", "left_semi")
        .groupBy("record")
        .count()
    )
    runs = record_counts.withColumn(
        "first", expr(f"explode(sequence(1L, count, {_COPIES_PER_RUN}))")
    )
    copies = spread(
        runs.withColumn("content", xxhash64(to_json("record"))), "content", "first"
    ).withColumn(
        "copy",
        expr(f"explode(sequence(first, least(count, first + {_COPIES_PER_RUN - 1})))"),
    )
    rekeyed = copies.select(
        "record", xxhash64(lit(seed), "content", "copy").alias("ticket")
    )
    return lookup_join(
        keyed, duplicate_keys.for_join, "ticket", "left_anti"
    ).unionByName(materialize(rekeyed))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def document_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write the corpus as shuffled shards and return a manifest of each stored document's location, size and checksum.

    The sharding strategy (`law`) is `rows`: shards are balanced by row count, so resharding requires a full rewrite.
    """
    written = write_shards(
        shuffle_into_shards(read_corpus(spark, source), shards, seed),
        output_path(spark, output),
    )
    return written.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
