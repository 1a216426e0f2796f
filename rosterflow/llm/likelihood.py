"""Score document likelihood under a neural language model trained on the corpus, and under a unigram baseline.

The model predicts a word's symbol (its word class), then the word within that symbol. The most frequent words each
have their own symbol; the rest are grouped by their last two characters. Every training word is learned individually,
as context and as target (see `word_vectors`), so the model grows with the corpus. Word counts and word vectors stay
distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    right,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterflow.llm.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    splitmix64_mix,
    sorted_distinct,
)
from rosterflow.llm.corpus import in_fold, read_corpus, temp_column_name
from rosterflow.llm.log_bilinear import DIMENSIONS, LogBilinear, NoiseContrastiveTrainer
from rosterflow.llm.tasks import map_batches, split_batches, slices_by_size
from rosterflow.llm.word_join import (
    ArraySplitter,
    WordPositions,
    WordJoin,
    materialize_large_rows,
)
from rosterflow.llm.word_vectors import (
    SYMBOL_BITS,
    WordVectors,
    assign_leaf_codes,
    extract_symbols,
)
from rosterflow.operators.joins import SideTable
from rosterflow.operators.partitioning import spread
from rosterflow.storage.scratch import scratch_path, scratch_scope

COMMON_WORDS = 1024
ENDING_SYMBOLS = 512

# One pass per learning rate. Each pass uses an equal split of the training texts, so every text is used once overall.
LEARNING_RATES = (0.2, 0.1, 0.07, 0.04)

_CHUNK_TOKENS = 1 << 18
_SHARDS_PER_BLOCK = 16

# Keys that differ only in this many low bits share a shard, which keeps their delta encoding compact.
_NEIGHBOUR_BITS = 9


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Lower-case and split on whitespace. An appended space yields an empty end token, which no word can equal."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def score_likelihood(docs: DataFrame, is_training: Column, seed: int = 0) -> DataFrame:
    """Train on the rows where `is_training` is true, and replace the `text` of every row with its scores.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended; an empty text has only the end
    token. Adds `n_tokens`; `n_known`, the tokens seen in training; `train_tokens`; and two log10 probabilities of the
    text: `base_score` from add-one smoothed unigrams and `score` from the neural model. Rows are not deduplicated.
    Without training rows, the baseline is 0 and all symbols are equally likely. `score` varies slightly with the
    partitioning.
    """
    spark = docs.sparkSession
    split_col = temp_column_name()
    split_id = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(len(LEARNING_RATES)))
    # Only the encoded texts outlive the scratch scope, so the intermediate tables use no disk space during training.
    path = scratch_path(spark, "texts")
    with scratch_scope(spark):
        words = WordJoin.of(
            docs.withColumn(split_col, when(is_training, split_id)),
            ArraySplitter(_tokenize),
            isnotnull(split_col),
        )
        texts, token_counts = _encode_texts(words, split_col, path)
        num_buckets = words.buckets
        num_shards = max(words.buckets, _SHARDS_PER_BLOCK * words.blocks.count())
    model = LogBilinear.untrained(token_counts, seed)
    for epoch, learning_rate in enumerate(LEARNING_RATES):
        model = _train_epoch(
            model,
            texts.filter(col("share") == epoch).select("words"),
            learning_rate,
            [seed, epoch],
        )
    shard_vectors = materialize_large_rows(
        _train_word_vectors(model, texts, num_shards, seed), "shard", num_buckets
    )
    return _score_texts(model, texts, _vectors_per_block(shard_vectors), num_shards)


def _encode_texts(
    words: WordJoin, split_col: str, path: str
) -> tuple[DataFrame, np.ndarray]:
    """Return the encoded texts (word keys in `words`, baseline statistics in `row`) and the token count per symbol."""
    sequence_col = temp_column_name()
    block_col = temp_column_name()
    vocabulary = _with_symbols(words.store(words.word_counts()))
    token_counts, distinct_counts = _symbol_totals(vocabulary)
    log_total = np.log10(token_counts.sum() + distinct_counts.sum() + 1)

    def summarize(positions: WordPositions) -> list[pa.Array | np.ndarray]:
        counts = positions.column("count").to_numpy()
        keys = positions.column("key").to_numpy()
        log_counts = np.log10(counts + 1)
        starts = lengths_to_offsets(positions.lengths)[:-1]
        return [
            positions.lengths,
            np.add.reduceat(counts > 0, starts, dtype=np.int64),
            np.full(len(starts), token_counts.sum()),
            np.add.reduceat(log_counts - log_total, starts),
            pa.array([text_keys.tobytes() for text_keys in np.split(keys, starts[1:])]),
            np.full(len(starts), positions.block),
        ]

    schema = f"n_tokens long, n_known long, train_tokens long, base_score double, {sequence_col} binary, {block_col} long"
    word_keys = (
        spread(vocabulary, "symbol")
        .groupBy("symbol")
        .applyInArrow(_assign_word_keys, "word string, count long, key long")
    )
    texts = words.reassemble(word_keys, summarize, schema).drop("score")
    texts = texts.select(
        struct("*").dropFields(sequence_col, split_col, block_col),
        sequence_col,
        split_col,
        block_col,
    )
    return (
        words.store_by_block(texts.toDF("row", "words", "share", "block"), path),
        token_counts,
    )


def _with_symbols(counts: DataFrame) -> DataFrame:
    top_words = (
        counts.filter("count > 0").orderBy(desc("count"), "word").limit(COMMON_WORDS)
    )
    word_ids = top_words.select(
        posexplode(sort_array(collect_list("word"))).alias("place", "word")
    )
    suffix_symbol = pmod(xxhash64(right("word", lit(2))), lit(ENDING_SYMBOLS))
    symbol = coalesce(col("place") + ENDING_SYMBOLS, suffix_symbol).cast("short")
    return counts.join(SideTable.of(word_ids).for_join, "word", "left").select(
        "word", "count", symbol.alias("symbol")
    )


def _assign_word_keys(words: pa.Table) -> pa.Table:
    """Key one symbol's words by their leaves in its tree. Suffix symbols reserve a leaf for out-of-vocabulary words."""
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = words["count"].to_numpy()
    symbol = words["symbol"][0].as_py()
    smoothed_counts = counts[counts > 0] + 1
    codes = assign_leaf_codes(
        np.append(smoothed_counts, 1) if symbol < ENDING_SYMBOLS else smoothed_counts
    )
    keys = codes.take(np.arange(len(words)), mode="clip") << SYMBOL_BITS | symbol
    return pa.table({"word": words["word"], "count": counts, "key": keys})


def _symbol_totals(vocabulary: DataFrame) -> np.ndarray:
    """Return a two-row array indexed by symbol: training token counts and distinct training word counts."""
    rows = (
        vocabulary.filter("count > 0")
        .groupBy("symbol")
        .agg(F.sum("count"), count("*"))
        .collect()
    )
    totals = np.zeros(
        (2, max([ENDING_SYMBOLS, *(row.symbol + 1 for row in rows)])), np.int64
    )
    for symbol, *counts in rows:
        totals[:, symbol] = counts
    return totals


def _unpack_sequences(
    sequences: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word keys (zero-copy for a single chunk) and the length of each sequence."""
    if isinstance(sequences, pa.ChunkedArray):
        sequences = (
            sequences.chunk(0)
            if sequences.num_chunks == 1
            else sequences.combine_chunks()
        )
    sequences = sequences.cast(pa.large_binary())
    _, offsets, data = sequences.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(sequences) + 1, 8 * sequences.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], np.int64),
        np.diff(offsets) // 8,
    )


def _iter_token_chunks(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in slices_by_size(
        pc.binary_length(texts["words"]).to_numpy() // 8, _CHUNK_TOKENS
    ):
        yield _unpack_sequences(texts["words"][chunk])


def _train_epoch(
    model: LogBilinear, sequences: DataFrame, learning_rate: float, seed: list[int]
) -> LogBilinear:
    """Train the model on each partition independently, then average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = NoiseContrastiveTrainer(
            model,
            learning_rate,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        num_tokens, num_params = 0, len(model.parameters)
        for chunk in split_batches(batches, "words"):
            keys, lengths = _unpack_sequences(chunk["words"])
            trigrams = model.trigrams(extract_symbols(keys), lengths)
            trainer.learn(trigrams)
            num_tokens += len(trigrams)
        if num_tokens:
            yield pa.record_batch(
                {
                    "at": np.arange(num_params),
                    "value": trainer.parameters,
                    "tokens": np.full(num_params, num_tokens),
                }
            )

    local_params = map_batches(
        sequences, train_partition, "at bigint, value float, tokens bigint"
    )
    means = (
        local_params.groupBy("at")
        .agg(expr("float(sum(double(value) * tokens) / sum(tokens)) AS value"))
        .toArrow()
    )
    return (
        replace(model, parameters=means.sort_by("at")["value"].to_numpy())
        if len(means)
        else model
    )


def _init_block_vectors(
    model: LogBilinear, texts: pa.Table, num_shards: int
) -> tuple[WordVectors, dict[int, np.ndarray]]:
    """Initialize the word vectors for a block of texts, and return them with their indices grouped by shard."""
    embeddings = WordVectors(
        model,
        np.concatenate(
            [sorted_distinct(keys) for keys, _ in _iter_token_chunks(texts)]
        ),
    )
    shard_ids = (
        splitmix64_mix(embeddings.keys.view(np.uint64) >> _NEIGHBOUR_BITS) % num_shards
    ).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable").astype(np.int32)
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    pa.default_memory_pool().release_unused()
    return embeddings, dict(zip(unique_shards.tolist(), np.split(order, starts[1:])))


def _decompress_vectors(packed: pa.BinaryScalar) -> np.ndarray:
    return decompress(packed, np.float16).reshape(-1, DIMENSIONS)


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    return compress(np.diff(sorted_values, prepend=0))


def _delta_decode(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(decompress(packed, np.int64))


def _train_word_vectors(
    model: LogBilinear, texts: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the trained `vectors` per vocabulary `shard`, with the indices (`places`) that each of its `blocks` needs.

    Each block trains on all of its training texts. Each shard then averages its vectors across blocks, weighted by
    usage count. A vector that a block did not use has zero weight and is left out of the shuffle.
    """

    def train_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        block_id = key[0].as_py()
        (embeddings, indices_by_shard), rng = _init_block_vectors(
            model, block, num_shards
        ), np.random.default_rng([seed, block_id])
        block = block.drop_null()
        for keys, lengths in _iter_token_chunks(block):
            embeddings.learn(keys, lengths, rng)
        for shard, indices in indices_by_shard.items():
            usage_counts = embeddings.visits[indices]
            used_vectors = np.half(embeddings.vectors[indices[usage_counts > 0]])
            packed = {
                "keys": [_delta_encode(embeddings.keys[indices])],
                "visits": [compress(usage_counts)],
                "vectors": [compress(used_vectors)],
            }
            yield pa.record_batch({"block": [block_id], "shard": [shard], **packed})

    def average_shard(updates: pa.Table) -> pa.Table:
        keys = [_delta_decode(packed) for packed in updates["keys"]]
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        block_indices = np.split(
            inverse, lengths_to_offsets([len(block_keys) for block_keys in keys])[1:-1]
        )
        weighted_sums = np.zeros((len(unique_keys), DIMENSIONS))
        total_weights = np.zeros((len(unique_keys), 1))
        for indices, packed, vectors in zip(
            block_indices, updates["visits"], updates["vectors"]
        ):
            usage_counts = decompress(packed, np.int32)
            used_idx = indices[usage_counts > 0]
            weights = usage_counts[usage_counts > 0, None]
            weighted_sums[used_idx] += weights * _decompress_vectors(vectors)
            total_weights[used_idx] += weights
        means = compress(np.half(weighted_sums / total_weights.clip(1)))
        block_columns = {
            "blocks": [updates["block"].to_pylist()],
            "places": [[_delta_encode(indices) for indices in block_indices]],
        }
        return pa.table(
            {"shard": updates["shard"][:1], "vectors": [means], **block_columns}
        )

    schema = "block long, shard long, keys binary, visits binary, vectors binary"
    updates_by_shard = spread(
        texts.drop("row").groupBy("block").applyInArrow(train_block, schema), "shard"
    ).groupBy("shard")
    return updates_by_shard.applyInArrow(
        average_shard,
        "shard long, vectors binary, blocks array<long>, places array<binary>",
    )


def _vectors_per_block(shard_vectors: DataFrame) -> DataFrame:
    """Return the `vectors` that each `block` needs from each `shard`."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                vectors, blocks = (
                    _decompress_vectors(row["vectors"]),
                    row["blocks"].values,
                )
                block_vectors = [
                    compress(vectors.take(_delta_decode(packed), axis=0))
                    for packed in row["places"].values
                ]
                yield pa.record_batch(
                    {
                        "block": blocks,
                        "shard": [row["shard"]] * len(blocks),
                        "vectors": block_vectors,
                    }
                )

    return map_batches(
        shard_vectors, split_by_block, "block long, shard long, vectors binary"
    )


def _score_texts(
    model: LogBilinear, texts: DataFrame, vectors: DataFrame, num_shards: int
) -> DataFrame:
    def score_block(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
        embeddings, indices_by_shard = _init_block_vectors(model, block, num_shards)
        # Keep the vectors in float16 to leave enough memory for scoring the whole block at once.
        embeddings.vectors = np.zeros(embeddings.vectors.shape, np.float16)
        for shard, packed in zip(
            block_vectors["shard"].to_pylist(), block_vectors["vectors"]
        ):
            embeddings.vectors[indices_by_shard[shard]] = _decompress_vectors(packed)
        keys, lengths = _unpack_sequences(block["words"])
        log_probs_by_text = np.split(
            embeddings.log_probabilities(keys, lengths),
            lengths_to_offsets(lengths)[1:-1],
        )
        return pa.table(
            {
                "row": block["row"],
                "score": [
                    log_probs.sum(dtype=np.float64) / np.log(10)
                    for log_probs in log_probs_by_text
                ],
            }
        )

    schema = texts.select("row", lit(0.0).alias("score")).schema
    scored = (
        texts.drop("share")
        .groupBy("block")
        .cogroup(vectors.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scored.select("row.*", "score")


def likelihood_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document, holding out one seventh of them from training to evaluate the model."""
    docs = read_corpus(spark, source).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    return score_likelihood(docs, ~col("held_out"))
