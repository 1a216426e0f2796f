from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rosterflow.llm import likelihood, word_join, word_vectors
from rosterflow.llm.arrays import compress, decompress
from rosterflow.llm.likelihood import (
    COMMON_WORDS,
    ENDING_SYMBOLS,
    likelihood_scores,
    score_likelihood,
)
from rosterflow.llm.log_bilinear import DIMENSIONS, LogBilinear, NoiseContrastiveTrainer
from rosterflow.llm.word_vectors import SYMBOL_BITS, WordVectors, assign_leaf_codes
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import application_folder
from tests.comparing import sort_rows, get_physical_plan, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    read_sample_rows,
    with_colliding_columns,
    write_documents,
)

NUM_SYMBOLS = 5


@pytest.fixture
def model():
    untrained = LogBilinear.untrained(np.arange(NUM_SYMBOLS), seed=0)
    return replace(
        untrained,
        parameters=np.random.default_rng(1)
        .normal(0, 0.3, len(untrained.parameters))
        .astype(np.float32),
    )


def reference_logits(parameters, prev2, prev1):
    """Compute logits from the two preceding symbols, excluding the log-frequency term."""
    vectors = parameters[:-NUM_SYMBOLS].reshape(-1, DIMENSIONS)
    biases = parameters[-NUM_SYMBOLS:]
    inputs, outputs, context = np.split(vectors, [NUM_SYMBOLS + 1, 2 * NUM_SYMBOLS + 1])
    return outputs @ (np.concatenate([inputs[prev2], inputs[prev1]]) @ context) + biases


def test_probabilities_match_full_softmax(model):
    for prev2, prev1 in product(range(NUM_SYMBOLS + 1), repeat=2):
        weights = (
            np.exp(reference_logits(model.parameters, prev2, prev1)) * model.frequencies
        )
        log_probs = model.log_probabilities(
            np.array([(prev2, prev1, symbol) for symbol in range(NUM_SYMBOLS)])
        )
        assert np.exp(log_probs) == pytest.approx(weights / weights.sum(), rel=1e-4)


def test_context_does_not_cross_document_boundaries(model):
    trigrams = model.trigrams(np.array([0, 1, 2, 3]), np.array([1, 3]))
    assert trigrams.tolist() == [[5, 5, 0], [5, 5, 1], [5, 1, 2], [1, 2, 3]]


def test_noise_contrastive_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    trigrams = rng.integers(NUM_SYMBOLS, size=(6, 3))
    noise = rng.integers(NUM_SYMBOLS, size=(2, 4))

    def objective(parameters):
        total = 0.0
        for (prev2, prev1, target), noise_samples in zip(
            trigrams, noise.repeat(3, axis=0)
        ):
            odds = np.exp(reference_logits(parameters, prev2, prev1)) / 4
            total += (
                np.log(odds[target] / (1 + odds[target]))
                - np.log1p(odds[noise_samples]).sum()
            )
        return total

    perturbations = 1e-6 * np.eye(len(model.parameters))
    numerical_gradient = [
        (objective(model.parameters + delta) - objective(model.parameters - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert NoiseContrastiveTrainer(model, 0.1, rng).gradient(
        trigrams, noise
    ) == pytest.approx(numerical_gradient, abs=1e-4)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents")
    ]
    texts = [
        (
            n,
            n is not None and zlib.crc32(str(n).encode()) % 7 == 2,
            [*(text or "").encode().lower().split(), None],
        )
        for n, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in texts if not held_out for token in tokens
    )
    total = counts.total()

    def compute_unigram_stats(tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    expected = sort_rows(
        (n, held_out, *compute_unigram_stats(tokens)) for n, held_out, tokens in texts
    )
    actual = collect_sorted(likelihood_scores(spark, write_documents(tmp_path, rows)))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)
    num_tokens, base_score, neural_score = np.sum(
        [(row[2], row[5], row[6]) for row in actual if row[1]], axis=0
    )
    assert 10 ** ((base_score - neural_score) / num_tokens) < 0.8


def test_word_probabilities_sum_to_one(model):
    trees = [
        assign_leaf_codes(np.arange(1 + 3 * symbol, 0, -1) ** 3) << SYMBOL_BITS | symbol
        for symbol in range(NUM_SYMBOLS)
    ]
    keys = np.concatenate(trees)
    embeddings = WordVectors(model, keys)
    embeddings.vectors[:] = np.random.default_rng(3).normal(
        0, 0.3, embeddings.vectors.shape
    )
    texts = np.array([(keys[3], keys[-1], key) for key in keys])
    log_probs = embeddings.log_probabilities(texts.ravel(), np.full(len(texts), 3))
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, rel=1e-4)


def build_tree_keys(words_per_symbol, num_symbols=NUM_SYMBOLS):
    return (
        assign_leaf_codes(10_000 // np.arange(1, words_per_symbol + 1))[:, None]
        << SYMBOL_BITS
        | np.arange(num_symbols)
    ).ravel()


def reference_log_probability(embeddings, prev2, prev1, target):
    """Compute the target key's log probability in float64, given two preceding keys. Key 0 marks the start of a text."""
    vectors_by_key = dict(zip(embeddings.keys, np.float64(embeddings.vectors)))
    inputs, outputs, context, biases = embeddings.model.weights
    context_vectors = [
        inputs[key % (1 << SYMBOL_BITS) if key else NUM_SYMBOLS] + vectors_by_key[key]
        for key in (prev2, prev1)
    ]
    predicted, (code, symbol) = np.concatenate(context_vectors) @ context, divmod(
        target, 1 << SYMBOL_BITS
    )
    logits = outputs @ predicted + biases + np.log(embeddings.model.frequencies)
    log_prob = logits[symbol] - np.logaddexp.reduce(logits)
    while code > 1:
        code, branch = divmod(code, 2)
        log_prob -= np.logaddexp(
            0,
            (1 - 2 * branch) * vectors_by_key[code << SYMBOL_BITS | symbol] @ predicted,
        )
    return log_prob


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("tabled", [1, 10, 1000])
@pytest.mark.parametrize("spread", [0.3, 8, 60])
def test_log_probabilities_with_shared_normalizers_match_reference(
    model, monkeypatch, spread, tabled
):
    monkeypatch.setattr(word_vectors, "_TABLED_WORDS", tabled)
    monkeypatch.setattr(word_vectors, "_SORTED_AT_ONCE", 16)
    monkeypatch.setattr(word_vectors, "_TOKENS_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    lengths = np.array([1, 2, 400, 1, 196])
    keys = build_tree_keys(30).take(rng.zipf(1.2, lengths.sum()) % (30 * NUM_SYMBOLS))
    embeddings = WordVectors(model, keys)
    embeddings.vectors[:] = rng.normal(0, spread, embeddings.vectors.shape)
    texts = [[0, 0, *text] for text in np.split(keys, lengths.cumsum()[:-1])]
    expected = [
        reference_log_probability(embeddings, *trigram)
        for text in texts
        for trigram in zip(text, text[1:], text[2:])
    ]
    assert embeddings.log_probabilities(keys, lengths) == pytest.approx(
        expected, rel=1e-4, abs=1e-4
    )


def test_reuses_exponentials_for_frequent_words(monkeypatch):
    num_symbols = 500
    rng = np.random.default_rng(6)
    original_exp = np.exp
    exp_input_sizes = []
    keys = rng.choice(build_tree_keys(1, 100), 20_000)
    embeddings = WordVectors(LogBilinear.untrained(np.ones(num_symbols), seed=0), keys)
    monkeypatch.setattr(
        np,
        "exp",
        lambda values, **kwargs: exp_input_sizes.append(values.size)
        or original_exp(values, **kwargs),
    )
    assert embeddings.log_probabilities(keys, np.full(100, 200)) == pytest.approx(
        -math.log(num_symbols), rel=1e-5
    )
    assert sum(exp_input_sizes) < 5 * 100 * num_symbols


@pytest.mark.parametrize("max_words", [1, word_join.BLOCK_WORDS])
def test_vectorized_and_per_text_splitters_build_identical_blocks(max_words):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "  Both  ends\n",
        "a\x1cb\x85c\u2003d\x0be",
        " ",
    ]
    batch = pa.record_batch(
        {
            "row": range(len(texts)),
            "text": texts,
            "counted": np.arange(len(texts)) % 3 > 0,
        }
    )
    splitters = word_join.ArraySplitter(likelihood._tokenize), lambda text: [
        *text.encode().lower().split(),
        b"",
    ]
    vectorized_blocks, per_text_blocks = (
        list(word_join._build_blocks([batch, batch[5:]], splitter, max_words))
        for splitter in splitters
    )
    assert vectorized_blocks == per_text_blocks


@pytest.mark.parametrize("counts", [[1], [1, 1, 1], [2, 1, 3], [500], range(1, 30)])
def test_sums_vectors_by_node(counts):
    rng = np.random.default_rng(7)
    nodes = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    vectors = rng.integers(100, size=(len(nodes), DIMENSIONS)).astype(np.float32)
    node_sums = zip(
        *(column.tolist() for column in word_vectors._sum_by_node(nodes, vectors))
    )
    assert sorted(node_sums) == [
        (n, count, vectors[nodes == n].sum(axis=0).tolist())
        for n, count in enumerate(counts)
    ]


def test_delta_encoding_of_sharded_keys_is_lossless_and_compact():
    texts = pa.table({"words": [build_tree_keys(300, 512).tobytes()]})
    model = LogBilinear.untrained(np.ones(512), seed=0)
    embeddings, indices_by_shard = likelihood._init_block_vectors(model, texts, 32)
    encoded = [
        likelihood._delta_encode(embeddings.keys[indices])
        for indices in indices_by_shard.values()
    ]
    decoded = np.concatenate(
        [likelihood._delta_decode(pa.scalar(payload)) for payload in encoded]
    )
    assert np.array_equal(np.sort(decoded), embeddings.keys) and len(encoded) == 32
    assert sum(map(len, encoded)) < len(embeddings.keys) / 4


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    # Synthetic texts in which every filler word is more frequent than the words in the test pairs.
    filler = " ".join(f"w{index}" for index in range(COMMON_WORDS + 50))
    training_texts = [filler] * 301 + ["kalo milo", "tulo bolo"] * 300
    held_out_texts = ["kalo milo", "kalo bolo", "tulo bolo", "tulo milo"]
    docs_df = documents(spark, enumerate(held_out_texts + training_texts))
    scores = [
        score
        for _, score in collect_sorted(
            score_likelihood(docs_df, col("doc_id") >= len(held_out_texts)),
            "doc_id",
            "score",
        )
    ]
    assert scores[0] - scores[1] > math.log10(2) < scores[2] - scores[3]


@pytest.mark.parametrize("dtype", [np.float16, np.int32, np.int64])
@pytest.mark.parametrize("size", [0, 8, 80_000])
def test_compression_is_lossless(dtype, size):
    content = np.random.default_rng(4).bytes(size)
    restored = decompress(pa.scalar(compress(np.frombuffer(content, dtype))), dtype)
    assert restored.dtype == dtype and restored.tobytes() == content


def test_scoring_retains_only_texts_vectors_and_one_shuffle_on_disk(spark):
    scratch_dir = HadoopPath(spark, application_folder(spark))
    initial_entries = set(scratch_dir.names())
    scored_df = score_likelihood(
        documents(spark, [(1, "a b"), (2, "b c")]), col("doc_id") == 1
    )
    assert (
        len(
            set(scratch_dir.names())
            - initial_entries
            - {name for name in scratch_dir.names() if name.startswith("library")}
        )
        == 2
    )
    assert get_physical_plan(scored_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted(scored_df, "doc_id", "n_known") == [(1, 3), (2, 2)]


def test_symbol_distribution_is_uniform_without_training_rows(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, "a b"), (2, None)])
    ).withColumn("score", lit("old"))
    rows = sorted(score_likelihood(docs_df, lit(None).cast("boolean")).collect())
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        (3, 0, 0.0),
        (1, 0, 0.0),
    ]
    assert [row.score / row.n_tokens for row in rows] == pytest.approx(
        [-math.log10(ENDING_SYMBOLS)] * 2
    )
    assert preserves_colliding_columns(rows)


def test_handles_empty_table(spark):
    assert score_likelihood(documents(spark, []), lit(True)).collect() == []
