"""Test BPE encoding against full-text tokenization, and decoding with an exact round trip."""

from __future__ import annotations

from hashlib import sha256

import pytest
import tiktoken

from rosterflow.llm import bpe
from rosterflow.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, token_digests
from tests.comparing import sort_rows, get_physical_plan, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    read_sample_rows,
    with_colliding_columns,
    write_documents,
)

SMALL_VOCABULARY = Vocabulary(
    {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257, b" ab": 258}
)


def test_digests_match_full_text_tokenization(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_PRE_TOKENS", 1000)
    rows = EDGE_CASE_ROWS + [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    rows.append((904, "we'LL  \n \n\tsee <|endoftext|>   1,000\r\n"))
    ranks = Vocabulary.load().ranks
    reference_tokenizer = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text):
        ids = reference_tokenizer.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sort_rows(
        (doc_id, *compute_digests(text or "")) for doc_id, text in rows
    )
    assert (
        collect_sorted(token_digests(spark, write_documents(tmp_path, rows)))
        == expected
    )
    assert not spark.catalog.listTables(pattern="rosterflow_*")


def test_merges_lowest_rank_first_and_preserves_other_columns(spark):
    docs_df = with_colliding_columns(documents(spark, [(1, "abc ab"), (2, None)]))
    encoded_df = encode(docs_df.withColumn("ids", docs_df.text), SMALL_VOCABULARY)
    assert collect_sorted(encoded_df, "doc_id", "ids") == [(1, [97, 256, 258]), (2, [])]
    assert preserves_colliding_columns(decode(encoded_df, SMALL_VOCABULARY).collect())


def test_decodes_across_batches_without_shuffle(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    cases = [
        ([257] * 10, b"ab" * 10),
        ([], b""),
        (None, b""),
        ([195], b"\xc3"),
        ([1, 2, 3, 999], None),
        ([None], None),
    ]
    encoded_df = spark.createDataFrame(
        [(None, ids) for ids, _ in cases], "doc_id long, ids array<int>"
    ).coalesce(1)
    decoded_df = decode(encoded_df, SMALL_VOCABULARY)
    assert [row.decoded for row in decoded_df.collect()] == [text for _, text in cases]
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_encodes_empty_and_null_input(spark, rows):
    assert collect_sorted(
        encode(documents(spark, rows), SMALL_VOCABULARY), "doc_id", "ids"
    ) == [(doc_id, []) for doc_id, _ in rows]
