"""Near-duplicate detection using SimHash fingerprints of word shingles and pigeonring filtering."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lower,
    lpad,
    sha2,
    struct,
    unhex,
)
from xxhash import xxh64_intdigest

from rosterflow.llm.corpus import read_corpus, temp_column_name, text_or_empty
from rosterflow.llm.pigeonring import BITS, build_hamming_edges
from rosterflow.llm.tasks import make_chunked_udf
from rosterflow.operators.graphs import with_components
from rosterflow.operators.joins import lookup_join
from rosterflow.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    a single shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, transitively. Texts with no words share the
    fingerprint 0. Rows with a null ID are matched like any other; a component with only null IDs has a null
    `component_id`. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint = make_chunked_udf(docs.sparkSession, simhash_batch, "bigint")(
        text_or_empty().cast("binary")
    )
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint.alias("fingerprint"))
    )
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = materialize(
        with_components(
            vertices, "fingerprint", build_hamming_edges(vertices, max_distance)
        )
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(doc_fingerprints, component_lookup, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, preserving all columns.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by a digest of the text. Among rows with
    the same ID and text, an arbitrary one is kept.
    """
    digest = unhex(
        sha2(concat_ws(":", isnull("doc_id"), "doc_id", text_or_empty()), 256)
    )
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest")
    )
    components = near_duplicates(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    join_key = temp_column_name()
    canonical_keys = (
        components.filter("doc_id = component_id")
        .select(col("doc_id.digest").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, digest)
        .dropDuplicates([join_key])
        .join(canonical_keys, join_key)
        .drop(join_key)
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component ID."""
    components = near_duplicates(read_corpus(spark, source))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), BITS // 4, "0")
    )
