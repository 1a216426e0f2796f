"""Language identification by word-first backoff, based on Jauhiainen, Lindén and Jauhiainen's HeLI (2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word backs
off to its longest known character n-grams and gets their mean score. Word scores are summed per text.

This only ranks the trained languages. To be accepted, a text must also pass a coverage check for the top-ranked one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterflow.llm.arrays import expand_ranges, factorize, find_matching_indices
from rosterflow.llm.corpus import (
    in_fold,
    stratified_sample,
    read_corpus,
    text_or_empty,
    with_struct_fields,
)
from rosterflow.llm.tasks import map_batches, make_chunked_udf, split_batches
from rosterflow.llm.words import LETTERS, Words

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
MIN_SCORE = 0.4

# Backoff levels: whole words, then character n-grams of these lengths.
_WHOLE_WORD = 0
_LEVELS = (_WHOLE_WORD, 5, 4, 3, 2, 1)

# Pseudocount for a feature unseen in a language, relative to the total count across all languages.
_SMOOTHING_COUNT = 0.5

# A text is out of distribution for a language if its coverage is at most this fraction of the expected coverage. All
# words of a short text can be unseen by chance, so word coverage must also reach this likelihood ratio.
_FOREIGN_PART = 0.5
_FOREIGN_ODDS = 1e6

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class _BackoffLevel:
    """Sparse score table with one entry per observed (feature, language) pair, sorted by feature.

    A gain is the log frequency minus the score of an unseen feature, so unseen features need no entry.
    `coverage` is the Good-Turing estimate, per language, of the fraction of a new text's features that are known.
    """

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    coverage: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> _BackoffLevel:
        features = counts["feature"].to_numpy().view(np.uint64)
        languages = counts["language"].to_numpy()
        count = counts["count"].to_numpy()
        gains = np.log(
            count
            / np.bincount(languages, count)[languages]
            * count.sum()
            / _SMOOTHING_COUNT
        )
        order = np.argsort(features)
        coverage = np.bincount(languages, count * (count > 1)) / (
            np.bincount(languages, count) + 1
        )
        return cls(
            features[order], languages[order], gains[order].astype(np.float32), coverage
        )

    def has(self, features: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Return whether each feature was seen in its corresponding language."""
        feature_idx, entries = find_matching_indices(self.features, features)
        return (
            np.bincount(
                feature_idx,
                self.languages[entries] == languages[feature_idx],
                len(features),
            )
            > 0
        )


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    levels: dict[int, _BackoffLevel]

    def identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            logits = self._evidence(texts)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def accepts(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Return whether each text's predicted language reaches `min_score` and covers enough letters and words."""
        labels, scores = self.identify(texts).flatten()
        predicted_ids = (
            pc.index_in(labels, pa.array(self.languages)).fill_null(0).to_numpy()
        )
        is_confident = pc.and_(
            pc.not_equal(labels, UNDETERMINED), pc.greater_equal(scores, min_score)
        )
        return pc.and_not(
            is_confident, self._foreign(Words.of(texts, LETTERS), predicted_ids)
        )

    def _foreign(self, words: Words, predicted_ids: np.ndarray) -> np.ndarray:
        languages = predicted_ids[words.text_index]
        word_counts = np.bincount(words.text_index, minlength=len(predicted_ids))
        unique_idx, inverse = factorize(words.hashes() + languages.astype(np.uint64))

        def compute_coverage(length: int) -> tuple[np.ndarray, np.ndarray]:
            level, (word_idx, features) = self.levels[length], _extract_features(
                words.take(unique_idx), length
            )
            per_word = np.bincount(
                word_idx, level.has(features, languages[unique_idx][word_idx])
            ) / np.bincount(word_idx)
            return (
                np.bincount(words.text_index, per_word[inverse], len(word_counts))
                / word_counts.clip(1),
                level.coverage[predicted_ids],
            )

        (letter_coverage, expected_letter_coverage), (
            word_coverage,
            expected_word_coverage,
        ) = compute_coverage(1), compute_coverage(_WHOLE_WORD)
        # Log-likelihood ratio of the observed word coverage to the expected coverage.
        outcomes = (word_coverage, expected_word_coverage), (
            1 - word_coverage,
            1 - expected_word_coverage,
        )
        log_odds = word_counts * sum(
            observed * np.log(observed.clip(1e-12) / expected.clip(1e-12))
            for observed, expected in outcomes
        )
        low_word_coverage = (
            word_coverage <= _FOREIGN_PART * expected_word_coverage
        ) & (log_odds >= np.log(_FOREIGN_ODDS))
        return low_word_coverage | (
            letter_coverage <= _FOREIGN_PART * expected_letter_coverage
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Sum word scores by text and language, dividing by sqrt(word count) because words are not independent."""
        words = Words.of(texts, LETTERS)
        unique_idx, inverse = factorize(words.hashes())
        word_scores = self._word_scores(words.take(unique_idx))
        sums = np.column_stack(
            [
                np.bincount(words.text_index, scores.take(inverse), len(texts))
                for scores in word_scores
            ]
        )
        return (
            sums
            / np.sqrt(np.bincount(words.text_index, minlength=len(texts)).clip(1))[
                :, None
            ]
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        for length, level in self.levels.items():
            word_idx, features = _extract_features(words.take(pending), length)
            feature_idx, entries = find_matching_indices(level.features, features)
            num_known = np.bincount(
                word_idx,
                np.bincount(feature_idx, minlength=len(features)) > 0,
                len(pending),
            )
            matched_idx = word_idx[feature_idx]
            np.add.at(
                scores,
                (level.languages[entries], pending[matched_idx]),
                level.gains[entries] / num_known[matched_idx],
            )
            pending = pending[num_known == 0]
        return scores


def _extract_features(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature at one backoff level. N-grams (n > 1) include boundary spaces."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), words.hashes()
    padding = min(length - 1, 1)
    word_idx, starts = expand_ranges(
        words.starts - padding, words.ends + padding - length + 1
    )
    return word_idx, words.span_hashes(starts, starts + length)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        for label in chunk["label"].unique():
            words = Words.of(
                chunk["text"].filter(pc.equal(chunk["label"], label)), LETTERS
            )
            unique_idx, inverse = factorize(words.hashes())
            word_counts = np.bincount(inverse)
            for length in _LEVELS:
                word_idx, features = _extract_features(words.take(unique_idx), length)
                features, feature_idx = np.unique(features, return_inverse=True)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(features)),
                        "length": np.full(len(features), length),
                        "feature": features.view(np.int64),
                        "count": np.bincount(feature_idx, word_counts[word_idx]).astype(
                            np.int64
                        ),
                    }
                )


def fit_language_profiles(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageProfiles:
    """Count words and n-grams per `lang` in about `sample_bytes` of whole texts, split evenly across languages.

    Sampling bounds the size of the profiles, which are broadcast. Rows without `lang` or text are ignored.
    """
    sample = stratified_sample(docs, "lang", sample_bytes)
    partial_counts = map_batches(
        sample,
        _count_features,
        "label string, length bigint, feature bigint, count bigint",
    )
    counts = (
        partial_counts.groupBy("label", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["label"].unique().sort()
    counts = counts.append_column("language", pc.index_in(counts["label"], languages))
    levels = {
        length: _BackoffLevel.of(counts.filter(pc.equal(counts["length"], length)))
        for length in _LEVELS
    }
    return LanguageProfiles(languages.to_pylist(), levels)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score`, its softmax probability over the trained languages, without a shuffle.

    A text without letters gets `und` with score 0, as does every text if the profiles are empty. Ties, such as for a
    text in an unknown script, resolve to the language that sorts first, with a low, evenly split probability.
    """
    spark = docs.sparkSession
    profiles_bc = spark.sparkContext.broadcast(profiles)
    identify_udf = make_chunked_udf(
        spark,
        lambda texts: profiles_bc.value.identify(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, identify_udf(text_or_empty()))


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose predicted language scores at least `min_score` and passes the coverage check.

    If the profiles are empty, there is no basis for rejecting a text, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    spark = docs.sparkSession
    profiles_bc = spark.sparkContext.broadcast(profiles)
    return docs.filter(
        make_chunked_udf(
            spark, lambda texts: profiles_bc.value.accepts(texts, min_score), "boolean"
        )(text_or_empty())
    )


def language_predictions(
    spark: SparkSession, source: str, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Predict each document's language, holding out one fifth of them from training to measure accuracy."""
    docs = read_corpus(spark, source).withColumn("held_out", in_fold(5, 0))
    profiles = fit_language_profiles(docs.filter("NOT held_out"), sample_bytes)
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
