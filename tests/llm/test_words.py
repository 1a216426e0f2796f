from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex

from rosterflow.llm.corpus import stratified_sample
from rosterflow.llm.tasks import slices_by_size
from rosterflow.llm.words import LETTERS, CharacterKind, Words
from tests.comparing import collect_sorted
from tests.llm.texts import documents


def test_hashes_match_if_and_only_if_words_match():
    texts = ["École, l'ÉCOLE 12ab12", None, "", "漢字字 ab!! ba", "e\u0301cole"]
    words = Words.of(pa.array(texts), (*LETTERS, CharacterKind.DIGIT))
    pattern = r"\p{Han}|[\p{L}\p{M}]+|\p{N}+"
    expected = [
        (n, word.lower())
        for n, text in enumerate(texts)
        for word in regex.findall(pattern, text or "")
    ]
    assert words.text_index.tolist() == [n for n, _ in expected]
    pairs = {
        (word, word_hash)
        for (_, word), word_hash in zip(expected, words.hashes(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_respect_size_limit_and_cover_all_items():
    sizes = np.array([4, 6, 1, 30, 0, 10])
    assert [sizes[chunk].tolist() for chunk in slices_by_size(sizes, 10)] == [
        [4, 6],
        [1],
        [30],
        [0, 10],
    ]


def test_stratified_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(
    spark,
):
    rows = [(n, f"{n:010d}", "common") for n in range(3000)] + [
        (1, "same words", "copied")
    ] * 500
    docs_df = documents(
        spark, [*rows, (1, "x", "rare"), (2, None, "blank"), (3, "y", None)]
    )
    sample = collect_sorted(stratified_sample(docs_df, "lang", 900))
    sizes = Counter((label, class_rows) for label, _, class_rows in sample)
    assert sizes == {("common", 3000): 30, ("copied", 500): 1, ("rare", 1): 1}
    assert collect_sorted(stratified_sample(docs_df.coalesce(1), "lang", 900)) == sample
