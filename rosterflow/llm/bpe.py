"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into pre-tokens, each distinct pre-token in the corpus is encoded into token IDs exactly once, and
the IDs are joined back and reassembled by position. Decoding joins the IDs to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from rosterflow.errors import InputError
from rosterflow.llm.arrays import build_list_array, lengths_to_offsets
from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.tasks import make_chunked_udf
from rosterflow.llm.word_join import WordPositions, WordJoin
from rosterflow.operators.joins import BROADCAST_BYTES

# Default vocabulary file and its pre-tokenization pattern.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens per block. A task holds all token IDs of a block in memory at once.
BLOCK_PRE_TOKENS = 2_600_000


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to BPE rank, which is also the token ID. There are no special tokens."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Defaults to `RANKS_FILE` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        if file.stat().st_size > BROADCAST_BYTES:
            raise InputError(f"{file} is too large to send to every executor")
        lines = filter(None, map(bytes.split, file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def token_bytes(self) -> pa.RecordBatch:
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = pa.array(self.ranks.keys(), pa.binary())
        return pa.record_batch({"id": ids, "bytes": tokens})

    def merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the token IDs of each pre-token."""
        return pa.array(
            map(self._merger.encode_ordinary, words.to_pylist()), pa.list_(pa.int32())
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one pre-token",
            pat_str=r"(?s).+",
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, num_passes: int = 4) -> DataFrame:
    """Replace `text` with `ids`, an array of token IDs. Null or empty text produces no tokens.

    Increasing `num_passes` reduces shuffle disk usage without changing the result. Letter and digit classes follow the
    Unicode version of the `regex` package, so a tokenizer on an older version may split newer characters differently.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    merge_udf = make_chunked_udf(
        spark, lambda words: broadcast_vocab.value.merge(words), "array<int>"
    )
    pre_tokenize = partial(
        regex.compile(vocabulary.split_pattern).findall, concurrent=False
    )
    pre_tokens = WordJoin.of(docs, pre_tokenize, max_words=BLOCK_PRE_TOKENS)
    encoded_words = pre_tokens.store(
        pre_tokens.distinct_words().withColumn("ids", merge_udf("word"))
    )
    return pre_tokens.reassemble(
        encoded_words, _concatenate_ids, "ids array<int>", num_passes
    )


def _concatenate_ids(positions: WordPositions) -> list[pa.Array]:
    token_ids = positions.column("ids")
    return [
        pa.ListArray.from_arrays(
            token_ids.offsets.take(lengths_to_offsets(positions.lengths)),
            token_ids.values,
        )
    ]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the concatenated bytes of the tokens in `ids`.

    A null or empty array decodes to empty bytes; a null or unknown ID makes the result null.

    This is a broadcast hash join with the token table. It runs on Arrow columns, so the tokens of a row stay together
    and in order, without a shuffle or exploding to one Spark row per token.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    def decode_ids(ids: pa.Array) -> pa.Array:
        tokens = broadcast_tokens.value["bytes"].take(
            pc.index_in(ids.flatten(), broadcast_tokens.value["id"])
        )
        return pc.binary_join(
            build_list_array(ids.value_lengths().fill_null(0), tokens), b""
        )

    return encoded.withColumn(
        "decoded", make_chunked_udf(encoded.sparkSession, decode_ids, "binary")("ids")
    )


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    serialized = pc.binary_join(
        build_list_array(ids.value_lengths(), ids.flatten().cast(pa.string())), ","
    )
    return pa.array(
        [sha256(text).hexdigest() for text in serialized.cast(pa.binary()).to_pylist()],
        pa.string(),
    )


def token_digests(
    spark: SparkSession, source: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of both results for external comparison."""
    vocabulary = Vocabulary.load(ranks_path)
    encoded = encode(read_corpus(spark, source).select("doc_id", "text"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        make_chunked_udf(spark, _hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
