"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and BPE tokenization.

Each stage takes (spark, docs, source folder) and processes the full output of the previous stage. All stages except
the last return exactly the columns of `documents`. Rows with null or duplicate IDs are evaluated on their text like
any other row, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size

from rosterflow.llm.bpe import Vocabulary, decode, encode
from rosterflow.llm.corpus import read_corpus, text_or_empty
from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.language import drop_unidentified, fit_language_profiles
from rosterflow.llm.secret_scan import redact_secrets
from rosterflow.llm.simhash import drop_near_duplicates
from rosterflow.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a language profile fitted on `lang`."""
    return drop_unidentified(
        docs.select(*DOCUMENT_COLUMNS), fit_language_profiles(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest ID per group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain an item from the source's `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, source, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Redact likely live credentials and adjust `n_chars` by the change in length.

    No rows are dropped, and widely copied example credentials are left unchanged.
    """
    length = F.length(text_or_empty())
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, length.alias("length_before"))
    )
    return redacted.withColumn(
        "n_chars", col("n_chars") + length - col("length_before")
    ).drop("length_before")


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `lossless` is true if the stored IDs decode to the same text."""
    vocabulary = Vocabulary.load()
    encoded = encode(
        docs.select(*DOCUMENT_COLUMNS, sha2(text_or_empty(), 256).alias("text_sha256")),
        vocabulary,
    )
    checks = {
        "n_tokens": size("ids").cast("long"),
        "lossless": sha2("decoded", 256) == col("text_sha256"),
    }
    decoded = decode(materialize(encoded), vocabulary)
    return (
        decoded.withColumns(checks)
        .drop("decoded")
        .withColumnRenamed("ids", "token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_credentials),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
