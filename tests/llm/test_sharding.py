from __future__ import annotations

import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from rosterflow.llm.sharding import document_shards, shuffle_into_shards, write_shards
from tests.comparing import sort_rows, get_physical_plan, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
    write_documents,
)


def seeded_hash(seed, *numbers):
    """Reproduce Spark's `xxhash64` for an integer seed followed by long values."""
    value = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
    for number in numbers:
        value = xxhash.xxh64_intdigest(struct.pack("<q", number), value)
    return value - (value >> 63 << 64)


def assert_balanced_and_gapless(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]


@pytest.mark.parametrize(("seed", "partitions"), [(0, 1), (7, 5)])
def test_order_matches_hash_bucketing_with_fisher_yates_shuffle(
    spark, seed, partitions
):
    expected = []
    for bucket in range(10):
        shuffled = []
        for doc_hash, doc_id in sorted((seeded_hash(seed, n), n) for n in range(500)):
            if doc_hash % 10 == bucket:
                swap_index = seeded_hash(seed, bucket, len(shuffled)) % (
                    len(shuffled) + 1
                )
                shuffled.append(doc_id)
                shuffled[-1], shuffled[swap_index] = shuffled[swap_index], doc_id
        expected += shuffled

    sharded_df = shuffle_into_shards(
        spark.range(0, 500, 1, partitions).toDF("doc_id"), 7, seed, bucket_rows=50
    )
    rows = sharded_df.collect()
    assert [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == expected
    assert_balanced_and_gapless(rows, 7)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "SinglePartition" not in get_physical_plan(sharded_df)


def test_duplicate_records_are_preserved_and_spread_across_shards(spark):
    records = (
        EDGE_CASE_ROWS
        + [(5, "copy")] * 2500
        + [(n, "other") for n in range(1000, 3500)]
    )
    rows = shuffle_into_shards(
        with_colliding_columns(documents(spark, records)), 4, bucket_rows=64
    ).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        records
    ) and preserves_colliding_columns(rows, but=["slot"])
    assert_balanced_and_gapless(rows, 4)
    assert all(
        550 < count < 700
        for count in Counter(row.shard for row in rows if row.text == "copy").values()
    )


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    texts = {n: "é" * n for n in range(200)} | {200: None}
    rows = document_shards(
        spark, write_documents(tmp_path, texts.items()), str(tmp_path / "shards")
    ).collect()
    encoded = {n: (text or "").encode() for n, text in texts.items()}
    assert sorted(row[:4] for row in rows) == [
        (n, len(b) + 8, zlib.crc32(b), "rows") for n, b in encoded.items()
    ]
    assert_balanced_and_gapless(rows, 24)
    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert len(slots) >= 24 and slots == list(map(sorted, slots))


@pytest.mark.parametrize("records", [[], [(1, "only")]])
def test_fewer_records_than_shards(spark, output, records):
    stored_df = write_shards(shuffle_into_shards(documents(spark, records), 3), output)
    assert collect_sorted(stored_df, "slot") == [(0,)] * len(records)
