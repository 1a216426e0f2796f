"""Test benchmark search against brute-force edit distance. The edited passages are synthetic."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from rosterflow.llm import decontamination
from rosterflow.llm.cgk import infix_distance
from rosterflow.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    benchmark_contamination,
    find_benchmark_items,
)
from rosterflow.storage.scratch import materialize
from tests.comparing import data_folder, get_physical_plan, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return min(row)


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(100))
        assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "lengths", [range(1, 10), range(10, 30, 2), range(30, 65, 5), (65, 150, 300)]
)
def test_meets_recall_target_without_false_positives(lengths):
    rng = random.Random(2)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    items = [generate_text(length, length, syllables).split() for length in lengths]
    texts = []
    for trial in range(6000 // max(sum(lengths), 40)):
        for item in items:
            edited = list(item)
            for _ in range(len(item) // 5 + (trial % 4 == 0)):
                position = rng.randrange(len(edited))
                edited[position : position + 1] = rng.choice(
                    [[], ["zzz"], ["zzz", edited[position]]]
                )
            texts.append(
                [
                    *generate_text(trial, rng.randrange(9)).split(),
                    *edited,
                    *generate_text(-trial, rng.randrange(9)).split(),
                ]
            )

    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        MatchTolerance(),
    )
    matches_by_text = index.search(pa.array(map(" ".join, texts))).to_pylist()
    actual = {
        (n, match["item_id"], match["edits"])
        for n, matches in enumerate(matches_by_text)
        for match in matches
    }
    distances = (
        (n, i, reference_edit_distance(item, text))
        for n, text in enumerate(texts)
        for i, item in enumerate(items)
    )
    expected = {
        (n, i, edits) for n, i, edits in distances if edits <= len(items[i]) // 5
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 0


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_handles_edge_case_rows_and_items_across_block_sizes(spark, block_bytes):
    suffix = " ".join(EDGE_CASE_ROWS[4][1].split()[-20:])
    items = [
        (1, suffix.upper()),
        (1, f"{suffix} more"),
        (None, "Twice, the same row!"),
        (2, None),
        (3, "?"),
        (4, ""),
    ]
    benchmark_df = spark.createDataFrame(items * 2, "item_id long, text string")
    rows = find_benchmark_items(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)),
        benchmark_df,
        block_bytes=block_bytes,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_colliding_columns(rows)
    actual = sorted((row.doc_id, row.matches) for row in rows if row.matches)
    assert actual == [(901, [(1, 0)]), *[(903, [(None, 0)])] * 2]


def test_multi_block_benchmark_materializes_matches_but_not_documents(
    spark, monkeypatch
):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(3)]
    texts = [(n, generate_text(100 + n, 30)) for n in range(50)]
    texts += [(50, " ".join(text for _, text in items)), (51, items[1][1])]
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_benchmark_items(
        documents(spark, texts), benchmark_df, block_bytes=10
    )
    expected = [
        *((n, []) for n in range(50)),
        (50, [(0, 0), (1, 0), (2, 0)]),
        (51, [(1, 0)]),
    ]
    assert collect_sorted(result_df, "doc_id", "matches") == expected
    materialized_columns = [
        call.args[0].columns for call in materialize_spy.call_args_list
    ]
    assert [
        columns for columns in materialized_columns if "item_id" not in columns
    ] == [["text_hash", "match"]] * 2


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_partial_quote_counts_as_contamination(spark, block_bytes):
    short_item = generate_text(1, 59).split()
    long_item = generate_text(2, 200).split()
    edited = [
        "zzz" if position % 12 == 11 else word
        for position, word in enumerate(long_item[50:100])
    ]
    excerpts = [
        short_item[7:52],
        long_item[150:],
        edited,
        long_item[34:66],
        short_item + long_item[:50],
        long_item[34:65],
    ]
    docs_df = documents(
        spark,
        [
            (n, f"before {' '.join(excerpt)} after")
            for n, excerpt in enumerate(excerpts)
        ],
    )
    benchmark_df = spark.createDataFrame(
        pa.table(
            {"item_id": [1, 2], "text": [" ".join(short_item), " ".join(long_item)]}
        )
    )
    assert collect_sorted(
        decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(5,)]
    actual = collect_sorted(
        find_benchmark_items(docs_df, benchmark_df, block_bytes=block_bytes),
        "doc_id",
        "matches",
        "quoted",
    )
    assert actual == [
        (0, [], [1]),
        (1, [], [2]),
        (2, [], [2]),
        (3, [], [2]),
        (4, [(1, 0)], [2]),
        (5, [], []),
    ]


def test_match_never_spans_two_texts():
    words = generate_text(3, 30).split()
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [" ".join(words)]}), MatchTolerance()
    )
    assert index.search(
        pa.array([" ".join(words[:15]), " ".join(words[15:])])
    ).to_pylist() == [[], []]


def test_distinguishes_items_with_shared_prefix_across_collision_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "_COLLISIONS_AT_ONCE", 500)
    items = [
        f"{generate_text(0, 25)} {generate_text(seed, 15)}" for seed in range(1, 100)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchTolerance()
    )
    assert index.search(pa.array([generate_text(0, 90), items[7]])).to_pylist() == [
        [],
        [{"item_id": 7, "edits": 0}],
    ]


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_benchmark_items(documents(spark, []), benchmark_df).collect() == []
    assert collect_sorted(
        find_benchmark_items(documents(spark, [(1, "a")]), benchmark_df.limit(0)),
        "matches",
    ) == [([],)]


def test_searches_sample_data_without_shuffle(spark):
    items = [
        " ".join(item["text"].lower().split()) for item in read_sample_rows("benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].lower().split())
        for row in read_sample_rows("documents")
    }
    result_df = benchmark_contamination(spark, data_folder("sf0.01"))
    flags = {row.doc_id: row.contaminated for row in result_df.collect()}
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        any(flags.values())
        and "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("in_pieces") == 1
    )
