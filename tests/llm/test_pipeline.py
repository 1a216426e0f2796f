"""Test the corpus pipeline. All credentials in this module are fake."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterflow.llm.bpe import Vocabulary
from rosterflow.storage.scratch import materialize
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
)

BENCHMARK_ITEM = generate_text(50, 25)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = {1: generate_text(1, 300), 2: generate_text(2, 80)}
    text_with_secret = f"{generate_text(3, 60)} password=Zq81xT4vLm"
    texts = clean_texts | {
        3: "1234 !!",
        4: None,
        5: clean_texts[1].upper().replace("É", "é"),
    }
    texts |= {6: f"{generate_text(6, 90)} {BENCHMARK_ITEM}", 7: text_with_secret}
    rows = [(n, text, "xx", "site", len(text or "")) for n, text in texts.items()]
    result = corpus_pipeline.run(spark, write_documents(folder, rows)).collect()

    tokens_by_rank = {rank: token for token, rank in Vocabulary.load().ranks.items()}
    decoded = {
        row.doc_id: b"".join(map(tokens_by_rank.get, row.token_ids)).decode()
        for row in result
    }
    assert decoded == clean_texts | {
        7: text_with_secret.replace("Zq81xT4vLm", "[REDACTED]")
    }
    for row in result:
        assert (row.lossless, row.n_chars, row.n_tokens) == (
            True,
            len(decoded[row.doc_id]),
            len(row.token_ids),
        )


@pytest.mark.parametrize(("stage", "kept"), list(enumerate([7, 7, 11, 11, 11])))
def test_each_stage_handles_edge_case_rows(spark, folder, stage, kept):
    result_df = corpus_pipeline.STAGES[stage][1](
        spark, with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), str(folder)
    )
    assert materialize(result_df).count() == kept
    assert result_df.columns == DOCUMENTS_SCHEMA.names or stage == 4


def test_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, write_documents(folder, [])).collect() == []
