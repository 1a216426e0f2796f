from __future__ import annotations

from hashlib import sha256

import pytest

from rosterflow.llm.merkle import (
    fingerprint_documents,
    dice_similarity,
    locate_edits,
    merkle_tree,
)
from tests.comparing import sort_rows, get_physical_plan, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

LINES = [generate_text(seed, 8) for seed in range(60)]


def reference_merkle_root(text):
    def digest(*parts):
        return sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", paragraph))
        if not paragraph or sections[-1][-1] < "4":
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def test_roots_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        "\n",
        "a",
        "a\n",
        "a\n\nb",
        "a\nb",
        "b\na",
        "\n".join(LINES),
        "\n".join(map(str, range(50_000))),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    trees_df = fingerprint_documents(with_colliding_columns(documents(spark, rows)))
    roots = trees_df.withColumn("tree", trees_df.tree.root).collect()
    assert sort_rows((row.doc_id, row.tree) for row in roots) == sort_rows(
        (n, reference_merkle_root(text)) for n, text in rows
    )
    assert len({row.tree for row in roots}) == len({text or "" for _, text in rows})
    assert preserves_colliding_columns(roots) and "Python" not in get_physical_plan(
        trees_df
    )


def test_dice_similarity_is_weighted_by_length(spark):
    cases = {("", None): 1.0, ("a\nb", "a\nb"): 1.0, ("a", "b"): 0.0}
    cases |= {("aaaaaa\nb", "aaaaaa\nc"): 0.75, ("a\nb", "b\na"): 2 / 3}
    pairs_df = spark.createDataFrame(list(cases), "a string, b string")
    similarities = [
        similarity
        for (similarity,) in pairs_df.select(
            dice_similarity(merkle_tree("a"), merkle_tree("b"))
        ).collect()
    ]
    assert similarities == pytest.approx(list(cases.values()))


def test_edit_changes_only_nearby_section_hashes(spark):
    def fingerprint_rows(*rows):
        return fingerprint_documents(documents(spark, rows))

    edited = [*LINES[:5], "new", *LINES[5:40], "changed", *LINES[41:]]
    before_df = fingerprint_rows(
        (1, "\n".join(LINES)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (4, "x\nx"),
        (None, "unnamed"),
    )
    after_df = fingerprint_rows(
        (1, "\n".join(edited)), (2, "same"), (4, "x"), (5, None)
    )
    old_hashes, new_hashes = (
        set(df.filter("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (before_df, after_df)
    )
    assert len(old_hashes) > 8 and len(old_hashes - new_hashes) <= 3
    edits = collect_sorted(
        locate_edits(before_df, after_df), "doc_id", "change", "paragraph", "n_chars"
    )
    assert edits[:3] == [
        (1, "added", 5, 3),
        (1, "added", 41, 7),
        (1, "removed", 40, len(LINES[40])),
    ]
    assert [edit[:2] for edit in edits[3:]] == [
        (3, "removed"),
        (4, "removed"),
        (5, "added"),
    ]
    assert locate_edits(fingerprint_rows(), fingerprint_rows()).collect() == []
