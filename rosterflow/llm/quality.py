"""Document quality scoring from graded ratings, using ordinal regression on hashed word features.

For each text, the model predicts an expected grade (for ranking) and the probability of reaching a minimum grade (for
filtering).
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from rosterflow.llm.arrays import build_list_array, splitmix64_mix
from rosterflow.llm.corpus import (
    stratified_sample,
    read_corpus,
    text_or_empty,
    with_struct_fields,
)
from rosterflow.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from rosterflow.llm.tasks import make_chunked_udf
from rosterflow.llm.words import LETTERS, CharacterKind, Words
from rosterflow.operators.joins import SideTable

FEATURE_BITS = 18
STEM_LENGTH = 4
SAMPLE_BYTES = 24 << 20
PENALTY = 0.3
MIN_PROBABILITY = 0.5

# A feature is selected if its G statistic exceeds the number of grades plus MIN_EVIDENCE. Its relevance saturates once
# the statistic reaches _FULL_EVIDENCE per text containing the feature.
MIN_EVIDENCE = 4
_FULL_EVIDENCE = 4

# A text gets one indicator token for each repetition ratio it reaches, and for each word count it falls below.
_REPETITION_RATIO_BINS = np.arange(1, 10) / 10
_SHORT_LENGTH_BINS = 1.5 ** np.arange(3, 15)

# Grades derived from the quality and toxicity flags in the `labels` table.
JUNK, TOXIC, CLEAN = 0, 1, 2


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return sublinear term frequencies for each text's words, numbers and symbol runs, and for their stems.

    Extra indicator tokens capture document-level signals: how short and how repetitive the text is.
    """
    words = Words.of(texts, (*LETTERS, CharacterKind.DIGIT, CharacterKind.SYMBOL))
    hashes = words.hashes()
    long_words = words.take(words.ends - words.starts > STEM_LENGTH)
    # Include the preceding character so that a stem hashes differently from a word with the same spelling.
    stem_hashes = long_words.span_hashes(
        long_words.starts - 1, long_words.starts + STEM_LENGTH
    )
    nonempty_rows, lengths = np.unique(words.text_index, return_counts=True)
    repeat_ratios = (
        _count_repetitions(words, hashes, len(texts))[nonempty_rows] / lengths
    )
    bin_rows, bin_ids = np.nonzero(
        np.hstack(
            [
                repeat_ratios[:, None] >= _REPETITION_RATIO_BINS,
                lengths[:, None] < _SHORT_LENGTH_BINS,
            ]
        )
    )
    token_rows = np.concatenate(
        [words.text_index, long_words.text_index, nonempty_rows[bin_rows]]
    )
    token_hashes = np.concatenate(
        [hashes, stem_hashes, splitmix64_mix(bin_ids.astype(np.uint64))]
    )
    rows, columns, counts = _count_hash_buckets(token_rows, token_hashes, FEATURE_BITS)
    return SparseRows(len(texts), rows, columns, 1 + np.log(counts))


def _count_repetitions(words: Words, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Count each text's repeated word trigrams and consecutive duplicate words, and return the larger count."""
    trigram_starts = np.flatnonzero(words.text_index[:-2] == words.text_index[2:])
    trigram_hashes = words.span_hashes(
        words.starts[trigram_starts], words.ends[trigram_starts + 2]
    )
    rows, _, counts = _count_hash_buckets(
        words.text_index[trigram_starts], trigram_hashes, bits=40
    )
    word_repeats = np.bincount(
        words.text_index[trigram_starts],
        hashes[trigram_starts] == hashes[trigram_starts + 1],
        texts,
    )
    return np.maximum(np.bincount(rows, counts - 1, texts), word_repeats)


def _count_hash_buckets(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top `bits` bits, and return the distinct (row, bucket) pairs with their counts."""
    packed_keys, counts = np.unique(
        rows << bits | (hashes >> 64 - bits).view(np.int64), return_counts=True
    )
    return packed_keys >> bits, packed_keys & (1 << bits) - 1, counts


def _feature_relevance(features: SparseRows, grade_ids: np.ndarray) -> np.ndarray:
    """Score each feature's association with the grade from 0 to 1, or 0 if it is not significant under a G-test.

    Scaling by this score lets a few discriminative words outweigh the hundreds of neutral ones in a long text.
    """
    n_grades = grade_ids.max(initial=0) + 1
    observed = np.bincount(
        grade_ids[features.rows] << FEATURE_BITS | features.columns,
        minlength=n_grades << FEATURE_BITS,
    )
    observed = observed.reshape(n_grades, -1)
    expected = np.outer(
        observed.sum(axis=1).clip(1), observed.sum(axis=0).clip(1)
    ) / max(observed.sum(), 1)
    g_statistic = 2 * (observed * np.log(observed.clip(1) / expected)).sum(axis=0)
    relevance = np.sqrt(
        (g_statistic / observed.sum(axis=0).clip(1) / _FULL_EVIDENCE).clip(0, 1)
    )
    return np.where(g_statistic > MIN_EVIDENCE + n_grades, relevance, 0.0)


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_hashed_features(texts)
    lengths = np.bincount(features.rows, minlength=features.count)
    columns = features.columns.astype(np.int32)
    values = features.values.astype(np.float32)
    return pa.StructArray.from_arrays(
        [build_list_array(lengths, columns), build_list_array(lengths, values)],
        ["columns", "values"],
    )


def fit_quality_model(
    rated_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, penalty: float = PENALTY
) -> OrdinalModel:
    """Fit a model of numeric `grade` from `text`, on about `sample_bytes` of whole texts split equally across grades.

    Rows are reweighted to the original grade distribution to keep probabilities calibrated. Rows without a grade or
    text are ignored, and a text that is rated twice counts once per grade. A word gets a weight only once it appears
    in several rated texts; if no word qualifies, the model predicts the class priors for every text.
    """
    features_udf = make_chunked_udf(
        rated_docs.sparkSession,
        _feature_lists,
        "columns array<int>, values array<float>",
    )
    sample = with_struct_fields(
        stratified_sample(rated_docs, "grade", sample_bytes), features_udf("text")
    )
    sample = (
        sample.withColumn("order", xxhash64("label", "text"))
        .drop("text")
        .toArrow()
        .sort_by("order")
    )
    features = SparseRows(
        len(sample),
        pc.list_parent_indices(sample["columns"]).to_numpy(),
        pc.list_flatten(sample["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    ratings = sample["label"].to_numpy()
    _, grade_ids, sample_counts = np.unique(
        ratings, return_inverse=True, return_counts=True
    )
    inverse_sampling_rate = sample["class_rows"].to_numpy() / sample_counts[grade_ids]
    sample_weight = (
        inverse_sampling_rate * len(sample) / max(inverse_sampling_rate.sum(), 1)
    )
    relevance = _feature_relevance(features, grade_ids)
    selected_features = np.flatnonzero(relevance)
    model = fit_ordinal(
        features.scaled(relevance),
        len(selected_features),
        ratings,
        sample_weight,
        penalty,
    )
    return replace(
        model,
        weights=relevance
        * np.bincount(selected_features, model.weights, len(relevance)),
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `expected_grade`, the `tail_probability` of `min_grade` or better, and `keep`, without a shuffle.

    A text without words is scored from the thresholds alone and is never kept. A model trained on no ratings returns
    null scores and keeps all texts that have words; one trained on a single grade always predicts that grade.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades
        features = extract_hashed_features(texts)
        keep = np.bincount(features.rows, minlength=len(texts)) > 0
        expected = tail_probs = pa.nulls(len(texts), pa.float64())
        if len(grades):
            probs = broadcast_model.value.chances(features)
            expected = probs @ grades
            tail_probs = (probs @ (grades >= min_grade)).clip(0, 1)
            keep &= tail_probs >= min_probability
        return pa.StructArray.from_arrays(
            [expected, tail_probs, keep], ["expected_grade", "tail_probability", "keep"]
        )

    score_udf = make_chunked_udf(
        docs.sparkSession,
        score_batch,
        "expected_grade double, tail_probability double, keep boolean",
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map each `doc_id` to a `grade`: junk, well written but toxic, or clean. Drop rows with inconclusive labels."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade")).dropna()


def quality_grades(
    spark: SparkSession, source: str, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    grades = SideTable.of(labels_to_grades(read_corpus(spark, source, "labels")))
    model = fit_quality_model(docs.join(grades.for_join, "doc_id"), sample_bytes)
    return score_quality(docs, model, CLEAN).drop("text")
