from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pytest

from rosterflow.llm.language import (
    drop_unidentified,
    identify_languages,
    language_predictions,
    fit_language_profiles,
)
from tests.comparing import data_folder, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        (1, "kalo kalo kalo mirenta", "aa"),
        (2, "kalo zuzub zuzub mirentas", "bb"),
        (3, "x y w v", "cc"),
    ]
    return fit_language_profiles(
        with_colliding_columns(
            documents(spark, [*training_rows, (4, "zuzub", None), (5, None, "dd")])
        )
    )


def identify(profiles, text):
    return tuple(profiles.identify(pa.array([text]))[0].as_py().values())


def test_known_word_is_scored_by_frequency(profiles):
    unseen_frequency = 0.5 / 12
    assert identify(profiles, "KALO!") == (
        "aa",
        pytest.approx(0.75 / (0.75 + 0.25 + unseen_frequency)),
    )
    # Language "bb" has nearly all of this word's n-grams, but n-grams are used only for out-of-vocabulary words.
    assert identify(profiles, "mirenta") == (
        "aa",
        pytest.approx(0.25 / (0.25 + 2 * unseen_frequency)),
    )


def test_unknown_word_backs_off_to_longest_known_ngrams(profiles):
    assert identify(profiles, "kalkalkalzuzub")[0] == "bb"
    assert identify(profiles, "qqxqq")[0] == "cc"
    assert identify(profiles, "щи") == ("aa", pytest.approx(1 / 3))


def test_handles_edge_case_rows(spark, profiles):
    rows = identify_languages(
        with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "12 \u0301 ?")])),
        profiles,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_colliding_columns(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in profiles.languages)
            == has_letter
            == (0 < row.score <= 1)
            == (row.lang_pred != "und")
        )


def test_drops_low_confidence_texts_unless_profiles_are_empty(spark, profiles):
    docs_df = documents(spark, [(1, "kalo"), (2, "щи"), (3, "42"), (4, None)])
    assert collect_sorted(drop_unidentified(docs_df, profiles), "doc_id") == [(1,)]
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert collect_sorted(drop_unidentified(docs_df, empty_profiles), "doc_id") == [
        (1,),
        (2,),
    ]
    assert (
        collect_sorted(
            identify_languages(docs_df, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0.0)] * 4
    )
    assert identify_languages(documents(spark, []), profiles).collect() == []


@pytest.mark.parametrize("languages", [1, 2])
def test_drops_unseen_languages_even_with_few_profiles(spark, languages):
    # Synthetic languages. The unseen one shares its alphabet with the first training language.
    training_rows = [
        (1, generate_text(1, 3000), "aa"),
        (2, generate_text(2, 3000, ("zu", "gi", "pe", "dho")), "bb"),
    ]
    texts = [
        generate_text(3, 60),
        "kalokalomiren",
        "щи да каша",
        generate_text(4, 60, ("ak", "ol", "nir", "sut")),
        None,
    ]
    identified_df = drop_unidentified(
        documents(spark, enumerate(texts)),
        fit_language_profiles(documents(spark, training_rows[:languages])),
    )
    assert collect_sorted(identified_df, "doc_id") == [(0,), (1,)]


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = language_predictions(spark, data_folder("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert math.fsum(is_correct) / len(is_correct) > 0.97
