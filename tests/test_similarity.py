"""Check fuzzy matching and overlap counts against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, combinations_with_replacement, product

import pytest

from rosterflow.operators import similarity
from rosterflow.operators.overlap import count_shared_holders
from rosterflow.operators.similarity import (
    generate_candidate_pairs,
    find_one_edit_pairs,
)
from rosterflow.plans.members import identity
from tests.comparing import collect_sorted


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def random_texts(seed):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("aéè😀", k=rng.randrange(6))) for _ in range(150)}
    )


def make_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.mark.parametrize("min_block", [1, 3, similarity.MIN_BLOCK])
def test_pairs_within_one_list(spark, monkeypatch, min_block):
    monkeypatch.setattr(similarity, "MIN_BLOCK", min_block)
    texts = random_texts(1)
    expected = [pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1]
    assert collect_sorted(find_one_edit_pairs(make_texts_df(spark, texts))) == expected


def test_pairs_between_two_lists(spark):
    left, right = random_texts(2), random_texts(3)
    expected = [pair for pair in product(left, right) if edit_distance(*pair) == 1]
    assert (
        collect_sorted(
            find_one_edit_pairs(make_texts_df(spark, left), make_texts_df(spark, right))
        )
        == expected
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(4).choices("abcé", k=3000))
    texts = [
        prefix + "xy",
        prefix + "xz",
        prefix + "yx",
        prefix[:1500] + "!" + prefix[1500:] + "yx",
    ]
    assert {
        frozenset(pair)
        for pair in find_one_edit_pairs(make_texts_df(spark, texts)).collect()
    } == {
        frozenset(texts[:2]),
        frozenset(texts[2:]),
    }


def test_long_texts_with_common_prefix_generate_few_candidates(spark):
    texts_df = spark.range(2000).selectExpr(
        "repeat('stem ', 121) || left(md5(string(id)), 8) AS text"
    )
    assert generate_candidate_pairs(texts_df, texts_df).count() < 2000


def test_accounts_sharing_an_email_are_all_paired_across_blocks(
    spark, source, monkeypatch
):
    monkeypatch.setattr(identity, "ACCOUNTS_PER_BLOCK", 4)
    users = [
        (user_id, "desk@x.example" if user_id % 3 else " Disk@x.example")
        for user_id in range(30)
    ]
    expected = [(a, b, int(x != y)) for (a, x), (b, y) in combinations(users, 2)]
    assert (
        collect_sorted(identity.duplicate_accounts(spark, source(users=users)))
        == expected
    )


def test_counts_shared_holders_across_bitmap_word_boundaries(spark):
    rng = random.Random(5)
    items = [-(2**63), -65, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    rows = [(rng.randrange(30), rng.choice(items)) for _ in range(120)]
    holders = {
        item: {holder for holder, held_item in rows if held_item == item}
        for item in items
    }
    counts = [
        (a, b, len(holders[a] & holders[b]))
        for a, b in combinations_with_replacement(items, 2)
    ]
    result = count_shared_holders(
        spark.createDataFrame(rows, "holder int, item long"), "holder", "item"
    )
    assert collect_sorted(result) == [row for row in counts if row[2]]
