"""Detect exact and near-duplicate benchmark items inside documents.

Texts are tokenized into lower-cased words and numbers. Items of similar length are grouped into a size class, and a
sliding window of that size starts at every word of a document. Windows are matched to items by CGK hashes (see `cgk`),
and every candidate is verified by its exact edit distance, so there are no false positives.

A text that does not contain the whole item can still quote it, by containing any `QUOTE_WORDS` consecutive words of
it, or one of its passages within the same edit ratio as a whole item.

Most windows are never embedded: by the q-gram lemma, one that shares too few word q-grams with a size class cannot
match any item in it. This prefilter is lossless. Documents are not shuffled; the benchmark is broadcast in blocks of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from rosterflow.llm.arrays import expand_ranges
from rosterflow.llm.cgk import (
    END,
    WalkHashes,
    max_allowed_edits,
    calibrated_hashes,
    infix_distance,
)
from rosterflow.llm.corpus import read_corpus, temp_column_name, text_or_empty
from rosterflow.llm.tasks import make_chunked_udf, split_batches, slices_by_size
from rosterflow.llm.words import LETTERS, CharacterKind, Words
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.running import with_running_sum
from rosterflow.storage.scratch import materialize

BLOCK_BYTES = 4 << 20

# Longer items are split into passages for hashing. If an item matches, one of its passages matches at the same edit ratio.
PASSAGE_WORDS = 64

# Minimum length of a passage produced by splitting an item.
QUOTE_WORDS = PASSAGE_WORDS // 2

_CLASS_GROWTH = 1.25
_GRAM_LENGTHS = (3, 2, 1)
_WINDOW_BATCH_SIZE = 512
_COLLISIONS_AT_ONCE = 1 << 20

_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int>>"
_MATCHES_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: up to `edit_ratio` word edits per word, and the required `recall` for such matches."""

    edit_ratio: float = 0.2
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_ratio < 1 and 0 < self.recall <= 1):
            raise ValueError("edit_ratio must be in [0, 1) and recall in (0, 1]")

    def edits(self, length: int) -> int:
        return max_allowed_edits(length, self.edit_ratio)

    def intact_grams(self, lengths: range, gram_length: int) -> int:
        """Return the minimum number of q-grams that the allowed edits leave intact, over all `lengths`."""
        return min(
            length - gram_length + 1 - gram_length * self.edits(length)
            for length in lengths
        )


class _Sequences(NamedTuple):
    """Concatenated word symbols of a batch of texts, with start and end offsets. `END` terminates each text."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, *chunks: pa.Array) -> _Sequences:
        symbols = np.concatenate([_symbols(texts) for texts in chunks])
        ends = np.flatnonzero(symbols == END)
        return cls(symbols, np.concatenate([[0], ends + 1])[:-1], ends)

    def windows(
        self, starts: np.ndarray, width: int, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        rows = self.symbols.take(starts[:, None] + np.arange(width), mode="clip")
        return (
            rows
            if lengths is None
            else np.where(np.arange(width) < lengths[:, None], rows, END)
        )

    def gram_cells(self, gram_length: int, num_buckets: int) -> np.ndarray:
        """Return the hash bucket of the q-gram starting at each position. `num_buckets` must be a power of two."""
        hashes = self.symbols.copy()
        for shift in range(1, gram_length):
            hashes[:-shift] = (
                hashes[:-shift] * np.uint32(0x9E3779B1) + self.symbols[shift:]
            )
        return hashes >> 33 - num_buckets.bit_length()


def _symbols(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts, (*LETTERS, CharacterKind.DIGIT))
    symbols = np.full(len(words) + len(texts), END, np.uint32)
    symbols[np.arange(len(words)) + words.text_index] = (
        words.hashes().astype(np.uint32) | 1
    )
    return symbols


@dataclass(frozen=True)
class _SizeClass:
    """Index of passages of similar length: a q-gram bitmap, and sorted hash keys with their passage offsets."""

    lengths: range
    tolerance: MatchTolerance
    gram_length: int
    grams: np.ndarray
    hashes: WalkHashes
    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        items: _Sequences,
        starts: np.ndarray,
        sizes: np.ndarray,
        lengths: range,
        tolerance: MatchTolerance,
    ) -> _SizeClass:
        gram_length = next(
            length
            for length in _GRAM_LENGTHS
            if tolerance.intact_grams(lengths, length) > 0
        )
        gram_bitmap = np.zeros(1 << max(int(32 * sizes.sum()).bit_length(), 18), bool)
        _, gram_starts = expand_ranges(starts, starts + sizes - gram_length + 1)
        gram_bitmap[items.gram_cells(gram_length, len(gram_bitmap))[gram_starts]] = True

        hashes = calibrated_hashes(
            lengths, tolerance.edit_ratio, tolerance.recall, tolerance.seed
        )
        passages = items.windows(starts, lengths[-1], sizes)
        keys = np.concatenate(
            [
                hashes.keys(passages[batch])
                for batch in _iter_window_batches(len(passages))
            ],
            axis=2,
        )
        keys, offsets = (
            keys[keys != 0],
            np.broadcast_to(starts.astype(np.int32), keys.shape)[keys != 0],
        )
        order = np.argsort(keys)
        return cls(
            lengths,
            tolerance,
            gram_length,
            gram_bitmap,
            hashes,
            keys[order],
            offsets[order],
        )

    def screen(self, gram_buckets: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that share enough q-grams with this size class to match a passage."""
        min_hits = self.tolerance.intact_grams(self.lengths, self.gram_length)
        max_span = (
            self.lengths[-1] + self.tolerance.edits(self.lengths[-1]) - self.gram_length
        )
        hits = np.flatnonzero(self.grams.take(gram_buckets))
        last_hits = hits[min_hits - 1 :]
        min_starts = np.concatenate([[0], hits + 1])[: len(last_hits)]
        return expand_ranges(
            np.maximum(last_hits - max_span, min_starts), hits[: len(last_hits)] + 1
        )[1]

    def collisions(
        self, texts: _Sequences, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (window start, passage start) pairs that share a hash key, in batches of bounded size.

        Items generated from the same template share keys, so a single window can collide with all of them.
        """
        for batch in _iter_window_batches(len(starts)):
            keys = self.hashes.keys(texts.windows(starts[batch], self.lengths[-1])).T
            window_starts, keys = np.repeat(starts[batch], keys[0].size), keys.ravel()
            left, right = (
                np.searchsorted(self.keys, keys, side) for side in ("left", "right")
            )
            for chunk in slices_by_size(right - left, _COLLISIONS_AT_ONCE):
                probes, entries = expand_ranges(left[chunk], right[chunk])
                pairs = np.unique(
                    window_starts[chunk][probes] << 32 | self.places[entries]
                )
                yield pairs >> 32, pairs & 0xFFFFFFFF


class _QuoteIndex:
    """Index of every `QUOTE_WORDS`-word shingle in the items: sorted hashes, their offsets, and a hash bitmap."""

    def __init__(self, items: _Sequences):
        _, offsets = expand_ranges(items.starts, items.ends - QUOTE_WORDS + 1)
        keys = items.gram_cells(QUOTE_WORDS, 1 << 32)[offsets]
        order = np.argsort(keys)
        self.items = items
        self.keys = keys[order]
        self.places = offsets[order]
        self.marks = np.zeros(1 << (32 * len(keys)).bit_length(), bool)
        self.marks[keys & len(self.marks) - 1] = True

    def quoted(self, texts: _Sequences) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs that share an identical shingle."""
        keys = texts.gram_cells(QUOTE_WORDS, 1 << 32)
        starts = np.flatnonzero(self.marks.take(keys & len(self.marks) - 1))
        left, right = (
            np.searchsorted(self.keys, keys[starts], side) for side in ("left", "right")
        )
        for chunk in slices_by_size(right - left, _COLLISIONS_AT_ONCE // QUOTE_WORDS):
            probes, entries = expand_ranges(left[chunk], right[chunk])
            text_offsets = starts[chunk][probes]
            item_offsets = self.places[entries]
            equal = (
                texts.windows(text_offsets, QUOTE_WORDS)
                == self.items.windows(item_offsets, QUOTE_WORDS)
            ).all(axis=1)
            text_idx = np.searchsorted(texts.ends, text_offsets[equal])
            item_idx = np.searchsorted(self.items.ends, item_offsets[equal])
            yield from set(zip(text_idx.tolist(), item_idx.tolist()))


def _iter_window_batches(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, count, _WINDOW_BATCH_SIZE)
    )


def _size_class_ranges() -> Iterator[range]:
    min_length = 1
    while min_length <= PASSAGE_WORDS:
        lengths = range(
            min_length, min(math.ceil(min_length * _CLASS_GROWTH), PASSAGE_WORDS + 1)
        )
        yield lengths
        min_length = lengths.stop


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self.item_ids = items["item_id"].to_pylist()
        self.tolerance = tolerance
        self.items = _Sequences.of(
            *(chunk["text"] for chunk in split_batches(items.to_batches(), "text"))
        )
        word_counts = self.items.ends - self.items.starts
        passage_counts = -(-word_counts // PASSAGE_WORDS)
        item_idx, passage_idx = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        starts, ends = (
            self.items.starts[item_idx]
            + word_counts[item_idx] * i // passage_counts[item_idx]
            for i in (passage_idx, passage_idx + 1)
        )
        self.passage_ends, self.runs = ends, _QuoteIndex(self.items)
        self.classes = [
            _SizeClass.of(
                self.items,
                starts[in_class],
                (ends - starts)[in_class],
                lengths,
                tolerance,
            )
            for lengths in _size_class_ranges()
            if (in_class := np.isin(ends - starts, lengths)).any()
        ]

    def search(self, texts: pa.Array, quotations: bool = False) -> pa.Array:
        """Return the items found in each text. With `quotations`, also list partial matches, with null `edits`."""
        sequences = _Sequences.of(texts)
        matches_by_text: list[dict[int | None, int | None]] = [
            {} for _ in range(len(texts))
        ]
        for text_idx, item_idx, span_start, span_end, offset in self._candidates(
            sequences, quotations
        ):
            words = self.items.symbols[span_start:span_end]
            item_id = self.item_ids[item_idx]
            is_full_item = (
                len(words) == self.items.ends[item_idx] - self.items.starts[item_idx]
            )
            if not is_full_item and item_id in matches_by_text[text_idx]:
                continue
            max_edits = self.tolerance.edits(len(words))
            best_edits = matches_by_text[text_idx].get(item_id)
            start = max(offset - max_edits, sequences.starts[text_idx])
            end = min(offset + 2 * (len(words) + max_edits), sequences.ends[text_idx])
            edits = infix_distance(
                words.tolist(), sequences.symbols[start:end].tolist()
            )
            if edits <= max_edits and (best_edits is None or edits < best_edits):
                matches_by_text[text_idx][item_id] = edits if is_full_item else None
        if quotations:
            for text_idx, item_idx in self.runs.quoted(sequences):
                matches_by_text[text_idx].setdefault(self.item_ids[item_idx])
        return pa.array(
            [list(matches.items()) for matches in matches_by_text], _MATCHES_ARROW_TYPE
        )

    def _candidates(
        self, texts: _Sequences, quotations: bool
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate matches as (text index, item index, span start, span end, text offset).

        The span is the item or one of its passages. The offset is at most one span length before the possible match.
        """
        bucket_cache = {}
        for size_class in self.classes:
            gram_params = size_class.gram_length, len(size_class.grams)
            if gram_params not in bucket_cache:
                bucket_cache[gram_params] = texts.gram_cells(*gram_params)
            for window_starts, passage_starts in size_class.collisions(
                texts, size_class.screen(bucket_cache[gram_params])
            ):
                text_idx = np.searchsorted(texts.ends, window_starts)
                item_idx = np.searchsorted(self.items.ends, passage_starts)
                spans = [(self.items.starts[item_idx], self.items.ends[item_idx])]
                if quotations:
                    spans.append(
                        (
                            passage_starts,
                            self.passage_ends[
                                np.searchsorted(
                                    self.passage_ends, passage_starts, "right"
                                )
                            ],
                        )
                    )
                candidates = set()
                for span_start, span_end in spans:
                    start = window_starts - (passage_starts - span_start)
                    columns = (
                        text_idx,
                        item_idx,
                        span_start,
                        span_end,
                        start - start % (span_end - span_start),
                    )
                    candidates.update(zip(*(column.tolist() for column in columns)))
                yield from candidates


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks of at most `block_bytes` of text plus one item."""
    items = (
        benchmark.select("item_id", "text", octet_length("text").alias("bytes"))
        .filter("bytes > 0")
        .distinct()
    )
    items = materialize(items.withColumn("all", lit(True)))
    blocks_df = with_running_sum(
        items, ["all"], ["item_id", "text"], "bytes", "through"
    )
    blocks_df = materialize(
        blocks_df.select(
            "item_id", "text", expr(f"(through - bytes) div {block_bytes} AS block")
        )
    )
    return [
        blocks_df.filter(col("block") == block)
        for (block,) in blocks_df.select("block").distinct().collect()
    ]


def _broadcast_index(
    block: DataFrame, tolerance: MatchTolerance
) -> Broadcast[BenchmarkIndex]:
    return block.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(block.toArrow(), tolerance)
    )


def _search_index(spark: SparkSession, index: Broadcast[BenchmarkIndex]) -> Column:
    return make_chunked_udf(
        spark, lambda texts: index.value.search(texts, quotations=True), _MATCHES_TYPE
    )(text_or_empty())


def _text_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _materialize_matches(
    docs: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> SideTable:
    """Return `matches` for each `text_hash` that has any. Each block's index is freed before the next is built."""
    block_matches = []
    for block in blocks:
        index = _broadcast_index(block, tolerance)
        matched_docs = docs.select(
            "text", explode(_search_index(docs.sparkSession, index)).alias("match")
        )
        block_matches.append(
            materialize(matched_docs.select(_text_hash().alias("text_hash"), "match"))
        )
        index.destroy()
    matches = reduce(DataFrame.unionByName, block_matches).distinct()
    return SideTable.of(
        matches.groupBy("text_hash").agg(collect_list("match").alias("matches"))
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `matches`: the sorted (`item_id`, minimum word `edits`) of the `benchmark` items that each text contains.

    Also adds `quoted`: the sorted IDs of items matched only in part, by a passage or `QUOTE_WORDS` consecutive words.

    Matching ignores case, punctuation and whitespace. Items without words never match, and matches are deduplicated by
    item ID, including null. A benchmark larger than `block_bytes` takes one pass over the documents per block. Only the
    matches of each pass are materialized, never the documents, so `docs` should be cheap to recompute.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if not blocks:
        return docs.withColumns(
            {
                "matches": array().cast(_MATCHES_TYPE),
                "quoted": array().cast("array<bigint>"),
            }
        )
    matches = _search_index(
        docs.sparkSession, _broadcast_index(blocks.pop(), tolerance)
    )
    join_key = temp_column_name()
    stored_col = temp_column_name()
    if blocks:
        stored_matches = _materialize_matches(docs, blocks, tolerance).for_join.toDF(
            join_key, stored_col
        )
        docs = lookup_join(
            docs.withColumn(join_key, _text_hash()), stored_matches, join_key, "left"
        )
        matches = concat(matches, coalesce(stored_col, array()))
    docs = docs.withColumn("matches", sort_array(matches)).drop(join_key, stored_col)
    full_matches_sql = "filter(matches, one -> one.edits IS NOT NULL)"
    docs = docs.withColumn(
        "quoted", expr(f"array_except(matches.item_id, {full_matches_sql}.item_id)")
    )
    dedup_sql = "filter(matches, (one, place) -> place = 0 OR NOT one.item_id <=> get(matches, place - 1).item_id)"
    return docs.withColumn("matches", expr(full_matches_sql)).withColumn(
        "matches", expr(dedup_sql)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Keep the rows whose text neither contains nor quotes a benchmark item."""
    annotated = find_benchmark_items(
        docs.select(struct("*").alias("row"), "text"), benchmark, tolerance
    )
    return annotated.filter("size(matches) + size(quoted) = 0").select("row.*")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's `contaminated` flag, its full `matches` and its partially `quoted` benchmark items."""
    annotated = find_benchmark_items(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )
    contaminated_sql = "size(matches) + size(quoted) > 0 AS contaminated"
    return annotated.selectExpr(
        "doc_id", contaminated_sql, "size(matches) AS n_matches", "matches", "quoted"
    )
