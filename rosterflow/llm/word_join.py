"""Compute values once per distinct word in a corpus and join them back to every occurrence of the word.

Shuffling one row per word position would move several times the size of the corpus and cause skew on the most frequent
words, so positions are pre-aggregated. Consecutive documents are grouped into dictionary-encoded blocks: each position
is stored as its word's index in the block dictionary, called its slot. Only one row per block and distinct word is
shuffled. The positions are never shuffled and stay in a table bucketed by block.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rosterflow.llm.arrays import build_list_array, lengths_to_offsets
from rosterflow.llm.tasks import map_batches, split_batches, slices_by_size
from rosterflow.operators.partitioning import get_shuffle_partitions
from rosterflow.storage.scratch import scratch_path

# Larger blocks reduce shuffle volume but use more memory.
BLOCK_WORDS = 6_000_000
BLOCK_BYTES = 64 << 20
_CHUNK_WORDS = 200_000

_BLOCK_SCHEMA = (
    "lengths array<bigint>, slots binary, words array<string>, counts array<bigint>"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Splitter = Callable[[str], Sequence[str | bytes]]


class ArraySplitter(NamedTuple):
    """A vectorized tokenizer that maps an array of non-null texts to lists of words. Faster than a `Splitter`."""

    function: Callable[[pa.StringArray], pa.ListArray]


class WordPositions(NamedTuple):
    """The word positions of consecutive documents. The values for position i are in row `slots[i]` of `values`."""

    lengths: np.ndarray
    slots: np.ndarray
    values: pa.RecordBatch
    block: int

    def column(self, name: str) -> pa.Array:
        return self.values[name].take(self.slots)


Summarizer = Callable[[WordPositions], Sequence[pa.Array | np.ndarray]]


@dataclass(frozen=True)
class WordJoin:
    blocks: DataFrame
    buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        split: Splitter | ArraySplitter,
        count_filter: Column | None = None,
        max_words: int = BLOCK_WORDS,
    ) -> WordJoin:
        """Tokenize each document once. Word counts include only the documents for which `count_filter` is true."""
        spark = docs.sparkSession
        input_df = docs.select(
            struct("*").dropFields("text").alias("row"),
            "text",
            lit(count_filter).eqNullSafe(True).alias("counted"),
        )
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "rows", ArrayType(input_df.schema["row"].dataType)
        )
        blocks = map_batches(
            input_df, lambda batches: _build_blocks(batches, split, max_words), schema
        )
        num_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
        return cls(
            materialize_large_rows(blocks_with_id, "block", num_buckets), num_buckets
        )

    def _occurrences(self, *columns: str) -> DataFrame:
        entries = self.blocks.select(
            "block", posexplode(arrays_zip(*columns)).alias("slot", "entry")
        )
        return entries.select("block", "slot", "entry.*").withColumnRenamed(
            "words", "word"
        )

    def distinct_words(self) -> DataFrame:
        return self._occurrences("words").select("word").distinct()

    def word_counts(self) -> DataFrame:
        """Return each distinct `word` with its `count`, which is 0 if it occurs only in uncounted documents."""
        return (
            self._occurrences("words", "counts")
            .groupBy("word")
            .agg(F.sum("counts").alias("count"))
        )

    def store(self, word_values: DataFrame) -> DataFrame:
        """Materialize a table with one row per word, bucketed by `word` so that `reassemble` does not shuffle it."""
        return _write_bucketed_table([word_values], "word", self.buckets)

    def store_by_block(self, df: DataFrame, path: str) -> DataFrame:
        """Materialize `df` to a new directory, bucketed so that grouping by `block` does not shuffle it."""
        return _write_bucketed_table(
            [df],
            "block",
            self.buckets,
            {"path": path, "parquet.block.size": str(16 << 20)},
        )

    def reassemble(
        self,
        word_values: DataFrame,
        summarize: Summarizer,
        summary_ddl: str,
        num_passes: int = 1,
    ) -> DataFrame:
        """Return the documents without `text`, plus the `summary_ddl` columns that `summarize` derives from the words.

        `word_values` has one row per distinct `word`; its other columns are joined to every position of that word.
        The join runs in `num_passes` passes, each over a hash partition of the words, so only one pass's shuffle files
        are on disk at a time.
        """
        joined = self._occurrences("words").join(word_values, "word")
        parts = (
            joined.where(pmod(xxhash64("word"), lit(num_passes)) == i).drop("word")
            for i in range(num_passes)
        )
        slot_values = _write_bucketed_table(
            [part.repartition(self.buckets, "block") for part in parts],
            "block",
            self.buckets,
        )
        summary_schema = StructType.fromDDL(summary_ddl)
        schema = StructType(list(summary_schema)).add(
            "row", self.blocks.schema["rows"].dataType.elementType
        )

        def summarize_block(block: pa.Table, values: pa.Table) -> pa.Table:
            rows = block["rows"][0].values
            lengths = block["lengths"][0].values.to_numpy()
            slots = _unpack_slots(block["slots"][0].as_buffer())
            offsets = lengths_to_offsets(lengths)
            values_by_slot = pa.record_batch(
                values.sort_by("slot").to_struct_array().combine_chunks()
            )
            batches, block_id = [], block["block"][0].as_py()
            for chunk in slices_by_size(lengths + 1, _CHUNK_WORDS):
                chunk_slots = slots[offsets[chunk.start] : offsets[chunk.stop]]
                positions = WordPositions(
                    lengths[chunk], chunk_slots, values_by_slot, block_id
                )
                batches.append(
                    pa.record_batch(
                        [*summarize(positions), rows[chunk]], to_arrow_schema(schema)
                    )
                )
            return pa.Table.from_batches(batches)

        layouts = self.blocks.select("block", "rows", "lengths", "slots")
        results = (
            layouts.groupBy("block")
            .cogroup(slot_values.groupBy("block"))
            .applyInArrow(summarize_block, schema)
        )
        return results.withColumn(
            "row", col("row").dropFields(*summary_schema.names)
        ).select("row.*", *summary_schema.names)


class _TextWordIndexer:
    """Assigns slots to distinct words in order of first appearance, one text at a time."""

    def __init__(self, split: Splitter):
        self.split = split
        self.slot_of = defaultdict(count().__next__)
        self.slots = array("I")

    def add(self, texts: pa.Array) -> list[int]:
        """Index the words in `texts` and return the word count of each text."""
        lengths = []
        for text in texts.to_pylist():
            words = self.split(text or "")
            self.slots.extend(map(self.slot_of.__getitem__, words))
            lengths.append(len(words))
        return lengths

    def slots_and_words(self) -> tuple[np.ndarray, pa.Array]:
        return np.frombuffer(self.slots, np.uint32), pa.array(
            list(self.slot_of), pa.string()
        )


class _ArrayWordIndexer:
    """Assigns the same slots as `_TextWordIndexer` without converting words to Python objects."""

    def __init__(self, split: ArraySplitter):
        self.split = split.function
        self.pieces: list[pa.DictionaryArray] = []

    def add(self, texts: pa.Array) -> list[int]:
        words = self.split(texts.fill_null("").cast(pa.string()))
        self.pieces.append(words.flatten().dictionary_encode())
        return words.value_lengths().to_pylist()

    def slots_and_words(self) -> tuple[np.ndarray, pa.Array]:
        merged = pa.concat_arrays(self.pieces)
        return merged.indices.to_numpy().view(np.uint32), merged.dictionary


class _BlockBuilder:
    """Accumulates documents into a block and assigns slots to their distinct words in order of first appearance."""

    def __init__(self, split: Splitter | ArraySplitter):
        self.numbering = (
            _ArrayWordIndexer(split)
            if isinstance(split, ArraySplitter)
            else _TextWordIndexer(split)
        )
        self.lengths: list[int] = []
        self.documents: list[pa.RecordBatch] = []
        self.words = self.bytes = 0

    def add(self, batch: pa.RecordBatch) -> None:
        lengths = self.numbering.add(batch["text"])
        self.lengths += lengths
        self.words += sum(lengths)
        # Copy the rows, since a slice would keep the texts of the whole input batch in memory.
        self.documents.append(batch.drop_columns("text").take(np.arange(len(batch))))
        self.bytes += batch.nbytes

    def to_row(self) -> pa.RecordBatch:
        documents, (slots, words) = (
            pa.concat_batches(self.documents),
            self.numbering.slots_and_words(),
        )
        counts = np.zeros(len(words), np.int64)
        np.add.at(
            counts,
            slots[
                np.repeat(
                    documents["counted"].to_numpy(zero_copy_only=False), self.lengths
                )
            ],
            1,
        )
        return pa.record_batch(
            {
                "lengths": build_list_array(
                    [len(documents)], np.array(self.lengths, np.int64)
                ),
                "slots": pa.array([_pack_slots(slots)]),
                "words": build_list_array([len(counts)], words),
                "counts": build_list_array([len(counts)], counts),
                "rows": build_list_array([len(documents)], documents["row"]),
            }
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter | ArraySplitter, max_words: int
) -> Iterator[pa.RecordBatch]:
    builder = _BlockBuilder(split)
    for chunk in split_batches(batches, "text"):
        builder.add(chunk)
        if builder.words >= max_words or builder.bytes >= BLOCK_BYTES:
            yield builder.to_row()
            builder = _BlockBuilder(split)
    if builder.lengths:
        yield builder.to_row()
    pa.default_memory_pool().release_unused()


def _pack_slots(slots: np.ndarray) -> bytes:
    """Apply byte stream split encoding (lowest bytes first), which compresses far better than plain integers."""
    return slots.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_slots(packed: pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.ravel().view(np.uint32)


def materialize_large_rows(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize multi-megabyte rows, one per row group so they are read individually, and clean up shuffle files."""
    return _write_bucketed_table(
        [df], key, num_buckets, {"parquet.block.row.count.limit": "1"}
    )


def _write_bucketed_table(
    parts: Sequence[DataFrame],
    key: str,
    num_buckets: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Append `parts` sequentially to a scratch table bucketed by `key`, cleaning up shuffle files after each write.

    Spark stores bucketing metadata only in the catalog. The entry is only needed to plan the read, so it is dropped
    immediately afterwards.
    """
    spark = parts[0].sparkSession
    table_name = f"rosterflow_{uuid4().hex}"
    options = {
        "path": scratch_path(spark, "words"),
        "compression": "zstd",
        **(options or {}),
    }
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        for part in parts:
            part.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", "append", **options
            )
        return spark.table(table_name)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
