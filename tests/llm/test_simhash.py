"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from rosterflow.llm.pigeonring import build_hamming_edges
from rosterflow.llm.simhash import (
    drop_near_duplicates,
    near_duplicates,
    simhash_components,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    write_documents,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits))
        or "0",
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 1024), (4, 16), (4, 2), (1, 4), (0, 1)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    rng, values = random.Random(distance), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        values |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            ),
        }
    cluster_bits = rng.sample(range(64), 22)
    values |= {
        sum(1 << bit for bit in rng.sample(cluster_bits, rng.randrange(9)))
        for _ in range(90)
    }
    signed = [value - 2**63 for value in values]

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    ).coalesce(2)
    edges = build_hamming_edges(fingerprints_df, distance, bucket_limit).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    assert (
        build_hamming_edges(
            spark.range(1024).selectExpr("id AS fingerprint"), 4
        ).count()
        < 5 * 1024
    )


def test_components_match_reference_implementation(spark, tmp_path):
    words = generate_text(1, 600).split()
    variants = [
        (100 - n, " ".join(words[n * 4 :] + generate_text(n, n).split()))
        for n in range(25)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *variants,
        (1, "One TWO"),
        (2, "one\ttwo"),
        (3, "a b c d"),
        (4, "a b c d e"),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 4)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert collect_sorted(
        simhash_components(spark, write_documents(tmp_path, rows))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component(spark):
    duplicates = [
        (None, "copied text"),
        (8, "Copied  text"),
        (7, "copied text"),
        (7, "COPIED text"),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == sorted(
        map(str, [-(2**63), 7, 900, 901, 902, 903, 903, None])
    )
    assert preserves_colliding_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
