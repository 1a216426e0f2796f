"""Helpers for building small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import data_folder

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "record",
        "word",
        "slot",
        "block",
        "count",
        "counted",
        "label",
        "bytes",
        "all",
        "id",
        "position",
    ),
    *(
        "fingerprint",
        "component",
        "text_hash",
        "owner",
        "live",
        "bucket",
        "ticket",
        "size",
        "best",
        "host",
        "a.b",
    ),
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "vas", "é", "bo"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null and empty text, text longer than a task's chunk, a very long word, and null or duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-1, ""),
    (2**63 - 1, " \t\r\n\x0b\x0c"),
    (900, "ÉCOLE İstanbul ǅ 漢字 😀\u00a0\x1c\x00 it's 12³\n\n  x"),
    (901, generate_text(901, 200_000)),
    (902, "z" * 5000),
    *[(903, "twice the same row")] * 2,
    (903, "the same ID with another text"),
    (None, "a row without an ID"),
    (None, None),
]


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition DataFrame from rows in `DOCUMENTS_SCHEMA` order. Missing trailing values are null."""
    return spark.createDataFrame(make_documents_table(rows)).repartition(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in INTERNAL_COLUMN_NAMES})


def preserves_colliding_columns(rows: Iterable, but: Sequence[str] = ()) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in but
    )


def write_documents(folder: Path, rows: Iterable[Sequence]) -> str:
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
