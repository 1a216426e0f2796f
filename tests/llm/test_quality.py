from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, expr

from rosterflow.llm.corpus import read_corpus
from rosterflow.llm.ordinal import SparseRows, fit_ordinal
from rosterflow.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_grades,
    fit_quality_model,
    quality_grades,
    score_quality,
)
from tests.comparing import data_folder, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
)


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    dense = rng.normal(size=(20_000, 3))
    ratings = 10 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(
        len(dense), *np.indices(dense.shape).reshape(2, -1), dense.ravel()
    )
    model = fit_ordinal(features, 3, ratings, np.ones(len(dense)), penalty=0.0)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.07
    )
    assert model.chances(features).min() >= 0 and np.allclose(
        model.chances(features).sum(axis=1), 1
    )


def test_held_out_documents_are_ranked_and_selected_by_grade(spark):
    data_dir = data_folder("sf0.1")
    labeled_df = read_corpus(spark, data_dir).join(
        labels_to_grades(read_corpus(spark, data_dir, "labels")), "doc_id"
    )
    is_held_out = crc32("text") % 4 == 0
    scored_df = score_quality(
        labeled_df.filter(is_held_out),
        fit_quality_model(labeled_df.filter(~is_held_out)),
        CLEAN,
    )
    means_df = scored_df.groupBy("grade").agg(
        avg("expected_grade"), avg(col("keep").cast("int"))
    )
    (
        (_, junk_mean, junk_keep_rate),
        (_, toxic_mean, toxic_keep_rate),
        (_, clean_mean, clean_keep_rate),
    ) = collect_sorted(means_df)
    assert junk_mean < 0.2 and 0.7 < toxic_mean < 1.4 and clean_mean > 1.9
    assert junk_keep_rate < 0.02 and toxic_keep_rate < 0.2 and clean_keep_rate > 0.98


def test_drops_labels_that_do_not_determine_a_grade(spark):
    label_rows = [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 0),
        (4, 1, None),
        (5, None, 1),
        (None, 0, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    assert collect_sorted(labels_to_grades(labels_df)) == [
        (1, JUNK),
        (2, TOXIC),
        (3, CLEAN),
    ]


@pytest.mark.parametrize(
    ("grade", "expected"), [("length(text) % 3", None), ("4", 4.0), ("int(NULL)", None)]
)
def test_handles_edge_case_rows_with_multiple_single_or_no_grades(
    spark, grade, expected
):
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    model = fit_quality_model(docs_df.withColumn("grade", expr(grade)))
    rows = score_quality(docs_df, model, min_grade=0).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_colliding_columns(rows)
    for row in rows:
        assert row.keep == bool((row.text or "").strip())
        assert (
            0 <= row.expected_grade <= 2
            if len(model.grades) > 1
            else row.expected_grade == expected
        )
    assert score_quality(documents(spark, []), model, min_grade=0).collect() == []


def test_every_document_is_graded(spark):
    assert collect_sorted(
        quality_grades(spark, data_folder("sf0.001")).dropna(), "doc_id"
    ) == [(n,) for n in range(200)]
