"""Fuzzy matching of strings at edit distance 1 without a cross join.

Two strings within one edit always share a signature: the string itself, or the string with one character deleted.
Only strings at most one character longer can produce a given signature, so the number of candidates per signature
depends on string length and alphabet size, not table size. Candidates are then verified by Levenshtein distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, xxhash64

from rosterflow.operators.partitioning import spread

# Rehashing the full string for every deletion would take quadratic time. Instead, it is split into blocks of at least
# this many characters, and the text outside a block is hashed once for all deletions within that block.
MIN_BLOCK = 64


def find_one_edit_pairs(
    left_df: DataFrame, right_df: DataFrame | None = None
) -> DataFrame:
    """Return pairs (`text_a`, `text_b`) that differ by exactly one code point insertion, deletion or substitution.

    Each input must have a `text` column of distinct values and is read more than once. If `right_df` is omitted,
    `left_df` is self-joined and each pair is returned once, with `text_a < text_b`.
    """
    is_self_join = right_df is None
    right_df = left_df if is_self_join else right_df
    pairs_df = (
        generate_candidate_pairs(left_df, right_df)
        .distinct()
        .join(
            left_df.selectExpr("xxhash64(text) AS hash_a", "text AS text_a"), "hash_a"
        )
        .join(
            right_df.selectExpr("xxhash64(text) AS hash_b", "text AS text_b"), "hash_b"
        )
        .filter(levenshtein("text_a", "text_b", 1) == 1)
        .select("text_a", "text_b")
    )
    return pairs_df.filter("text_a < text_b") if is_self_join else pairs_df


def generate_candidate_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return hash pairs (`hash_a`, `hash_b`) of different strings, with one row per shared signature."""
    matches_df = _generate_signatures(left_df, "hash_a").join(
        _generate_signatures(right_df, "hash_b"), "signature"
    )
    return matches_df.filter("hash_a != hash_b").select("hash_a", "hash_b")


def _generate_signatures(df: DataFrame, name: str) -> DataFrame:
    """Return (string hash, signature hash) rows, which avoids shuffling the full string once per character."""
    # Spark sizes partitions and broadcasts from the pre-explode size, so set partitioning and join strategy explicitly.
    hashed_df = spread(df.withColumn(name, xxhash64("text")), name)
    # Block boundaries depend on the signature length n, which is the string length or one less.
    blocks_df = (
        hashed_df.selectExpr(
            name,
            "text",
            "posexplode(array(length(text), length(text) - 1)) AS (removed, n)",
        )
        .filter("n >= 0")
        .withColumn("width", expr(f"int(greatest({MIN_BLOCK}, sqrt(n)))"))
        .withColumn("start", expr("explode(sequence(0, n, width))"))
        .selectExpr(
            name,
            "removed",
            "xxhash64(n, start, left(text, start), right(text, n - start - width)) AS outside",
            "substring(text, start + 1, width + removed) AS inside",
        )
    )
    deletions_sql = "transform(sequence(1, length(inside)), i -> left(inside, i - 1) || substring(inside, i + 1))"
    block_variants = expr(
        f"explode(IF(removed = 1, array_distinct({deletions_sql}), array(inside)))"
    )
    return (
        blocks_df.withColumn("rest", block_variants)
        .select(name, xxhash64("outside", "rest").alias("signature"))
        .hint("merge")
    )
