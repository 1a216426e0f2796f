"""Word embeddings trained on top of a log-bilinear model of the words' symbols.

The words that share a symbol are the leaves of a binary tree. A leaf's vector is added to its symbol's vector when the
word appears as context. The dot product of an internal node's vector and the predicted vector gives the log odds of its
two branches, so the probabilities of a symbol's words sum exactly to that of the symbol (a hierarchical softmax; Mnih
and Hinton, 2009).

A node's code is 1 for the root, and 2n and 2n + 1 for the children of n. Its key packs the code into the high bits and
the symbol into the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rosterflow.llm.arrays import (
    expand_ranges,
    count_longer_than,
    lengths_to_offsets,
    find_runs,
    sigmoid,
    iter_slices,
    sorted_distinct,
)
from rosterflow.llm.log_bilinear import DIMENSIONS, LogBilinear, Softmax

SYMBOL_BITS = 16

_START_KEY = 0
_LEARNING_RATE = 0.2
_TOKENS_AT_ONCE = 4096
_SORTED_AT_ONCE = 1 << 17

# These affect only speed and memory: how many words have cached exponentials, and the longest sum computed in a batch.
_TABLED_WORDS = 4096
_SHORT_SUM = 12


def extract_symbols(keys: np.ndarray) -> np.ndarray:
    return keys & (1 << SYMBOL_BITS) - 1


def assign_leaf_codes(weights: np.ndarray) -> np.ndarray:
    """Assign Fano codes to words sorted by descending weight. Each node splits its weight as evenly as possible."""
    bounds = lengths_to_offsets(weights)
    leaf_codes = np.empty(len(weights), np.int64)
    starts, stops, codes = np.array([[0], [len(weights)], [1]])
    while len(codes):
        is_leaf = stops - starts == 1
        leaf_codes[starts[is_leaf]] = codes[is_leaf]
        starts = starts[~is_leaf]
        stops = stops[~is_leaf]
        codes = codes[~is_leaf]
        midpoints = (bounds[starts] + bounds[stops]) // 2
        splits = np.searchsorted(bounds, midpoints)
        splits = (
            splits - (bounds[splits] - midpoints > midpoints - bounds[splits - 1])
        ).clip(starts + 1, stops - 1)
        starts, stops, codes = np.hstack(
            [[starts, splits, 2 * codes], [splits, stops, 2 * codes + 1]]
        )
    return leaf_codes


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    parent_codes = keys >> SYMBOL_BITS + 1
    return np.where(
        parent_codes > 0,
        parent_codes << SYMBOL_BITS | extract_symbols(keys),
        _START_KEY,
    )


def _keys_by_depth(words: np.ndarray) -> list[np.ndarray]:
    """Return the sorted keys of `words` and their ancestors, grouped by depth."""
    leaves = sorted_distinct(words)
    levels = [words[:0]]
    for depth in reversed(range(int(leaves[-1] >> SYMBOL_BITS).bit_length())):
        leaves, deepest = np.split(
            leaves, [np.searchsorted(leaves, 1 << depth + SYMBOL_BITS)]
        )
        levels.append(
            sorted_distinct(np.concatenate([deepest, _parent_keys(levels[-1])]))
        )
    return levels[:0:-1]


def _assign_vectors(
    vectors: np.ndarray, places: np.ndarray, values: np.ndarray
) -> None:
    """Set `vectors[places] = values`, viewing each vector as a single element, which NumPy copies faster than a row."""
    row_dtype = np.dtype((np.void, vectors.strides[0]))
    vectors.view(row_dtype).put(places, values.view(row_dtype))


def _sum_by_node(
    nodes: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group `vectors` by node and return the distinct nodes with their vector counts and sums."""
    packed = np.sort(nodes.astype(np.int64) << 32 | np.arange(len(nodes)))
    nodes = packed >> 32
    indices = packed & (1 << 32) - 1
    starts, counts = find_runs(nodes)
    capped_counts = np.minimum(counts, _SHORT_SUM + 1).astype(np.int8)
    order = np.argsort(-capped_counts, kind="stable")
    num_long = np.count_nonzero(capped_counts > _SHORT_SUM)
    starts = starts.take(order)
    counts = counts.take(order)
    sums = vectors.take(indices.take(starts), axis=0)
    acc = sums[: np.count_nonzero(capped_counts > 1)].astype(np.float64)
    for offset, stop in enumerate(
        count_longer_than(capped_counts[capped_counts > 1])[1:], 1
    ):
        acc[num_long:stop] += vectors.take(
            indices.take(starts[num_long:stop] + offset), axis=0
        )
    terms = vectors.take(
        indices.take(
            expand_ranges(starts[:num_long], starts[:num_long] + counts[:num_long])[1]
        ),
        axis=0,
    )
    acc[:num_long] = np.add.reduceat(
        terms.astype(np.float64), lengths_to_offsets(counts[:num_long])[:-1]
    )
    sums[: len(acc)] = acc
    return nodes.take(starts), counts, sums


class WordVectors:
    """Embeddings for the start-of-text token, the given words and their ancestor nodes, ordered by sorted `keys`."""

    def __init__(self, model: LogBilinear, words: np.ndarray):
        levels = [np.array([_START_KEY]), *_keys_by_depth(words)]
        self.model = model
        self.keys = np.concatenate(levels)
        self.vectors = np.zeros((len(self.keys), DIMENSIONS), np.float32)
        self.visits = np.zeros(len(self.keys), np.int32)
        self._squares = np.ones(len(self.keys), np.float32)
        self._depths = np.repeat(
            np.int8([0, *range(len(levels) - 1)]), [len(keys) for keys in levels]
        )
        # Each link is 2 * parent index + the branch bit that leads from the parent to the node.
        links = (
            2 * np.searchsorted(self.keys, _parent_keys(keys))
            + (keys >> SYMBOL_BITS & 1)
            for keys in levels
        )
        self._links = np.concatenate(
            [level_links.astype(np.int32) for level_links in links]
        )
        self._symbols = extract_symbols(self.keys).astype(np.uint16)
        self._symbols[_START_KEY] = len(model.frequencies)

    def learn(
        self, words: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train the vectors with Adagrad on non-empty texts, keeping the symbol model frozen."""
        for batch, noise in self.model.steps(
            self.model.trigrams(self._places(words), lengths, _START_KEY), rng
        ):
            predicted = self._predict(batch[:, :2])
            pred_grad = self.model.contrast(
                predicted, self._symbols.take(batch[:, 2]), noise
            )[2]
            order = self._deepest_first(batch[:, 2])
            targets, sorted_pred, sorted_grad = (
                rows.take(order, axis=0) for rows in (batch[:, 2], predicted, pred_grad)
            )
            nodes = [batch[:, :2].ravel()]
            offset = 2 * len(batch)
            gradients = np.empty(
                (offset + self._depths.take(targets).sum(), DIMENSIONS), np.float32
            )
            for count, parents, signs in self._paths(targets):
                vectors = self.vectors.take(parents, axis=0)
                logit_grad = signs * sigmoid(
                    -signs * np.einsum("td,td->t", sorted_pred[:count], vectors)
                )
                logit_grad = logit_grad.repeat(DIMENSIONS).reshape(-1, DIMENSIONS)
                sorted_grad[:count] += np.multiply(logit_grad, vectors, out=vectors)
                np.multiply(
                    logit_grad,
                    sorted_pred[:count],
                    out=gradients[offset : offset + count],
                )
                nodes.append(parents)
                offset += count
            _assign_vectors(pred_grad, order, sorted_grad)
            gradients[: 2 * len(batch)] = (
                pred_grad @ self.model.weights.context.T
            ).reshape(-1, DIMENSIONS)
            self._ascend(np.concatenate(nodes), gradients)

    def log_probabilities(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token in non-empty texts, normalised exactly over all words.

        Normalisation work is shared between tokens, so scoring texts in a batch is faster than one at a time.
        """
        is_word = np.ones(len(words) + 2 * len(lengths), bool)
        is_word[lengths_to_offsets(lengths + 2)[:-1, None] + np.arange(2)] = False
        indices = np.full(len(is_word), _START_KEY, np.int32)
        indices[is_word] = self._places(words)
        softmax = Softmax(self.model)
        targets = indices[2:]
        is_word = is_word[2:]
        log_probs = self._log_totals(indices[:-1], softmax)
        for chunk in iter_slices(len(log_probs), _TOKENS_AT_ONCE):
            positions = chunk.start + np.flatnonzero(is_word[chunk])
            positions = positions.take(self._deepest_first(targets[positions]))
            predicted = self._predict(
                np.column_stack([indices[positions], indices[positions + 1]])
            )
            chunk_log_probs = (
                softmax.logits(predicted, self._symbols.take(targets[positions]))
                - log_probs[positions]
            )
            for count, parents, signs in self._paths(targets[positions]):
                vectors = self.vectors.take(parents, axis=0).astype(
                    np.float32, copy=False
                )
                log_odds = signs * np.einsum("td,td->t", predicted[:count], vectors)
                chunk_log_probs[:count] += np.minimum(log_odds, 0) - np.log1p(
                    np.exp(-np.abs(log_odds))
                )
            log_probs[positions] = chunk_log_probs
        return log_probs[is_word]

    def _log_totals(self, places: np.ndarray, softmax: Softmax) -> np.ndarray:
        """Return the softmax log normaliser for each pair of adjacent context words, computed once per distinct pair.

        Pairs are grouped by their rarer word. The other word is usually frequent enough to be in the lookup table.
        """
        counts = np.zeros(len(self.keys), np.int32)
        for chunk in iter_slices(len(places), _SORTED_AT_ONCE):
            np.add.at(counts, places[chunk], np.int32(1))
        pairs = (places[:-1], places[1:])
        log_norms = np.empty(len(places) - 1, np.float32)
        num_buckets = len(places) // _SORTED_AT_ONCE + 1
        groups = np.empty(len(log_norms), np.min_scalar_type(2 * num_buckets))
        for chunk in iter_slices(len(log_norms), _SORTED_AT_ONCE):
            left, right = pairs[0][chunk], pairs[1][chunk]
            side = counts.take(right) < counts.take(left)
            groups[chunk] = np.where(side, right, left) % num_buckets * 2 + side
        observed_words = np.flatnonzero(counts)
        frequent_words = observed_words[
            np.argsort(-counts[observed_words])[:_TABLED_WORDS]
        ]
        table_rows = np.full(len(self.keys), -1, np.int16)
        table_rows[frequent_words] = np.arange(len(frequent_words))
        for side in (0, 1):
            table = softmax.table(self._parts(frequent_words, 1 - side))
            for bucket in range(num_buckets):
                positions = np.flatnonzero(groups == 2 * bucket + side)
                pair_keys = (
                    pairs[side][positions].astype(np.int64) << 32
                    | pairs[1 - side][positions]
                )
                pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
                rarer = pair_keys >> 32
                other = pair_keys & (1 << 32) - 1
                log_norms[positions] = self._pair_log_totals(
                    rarer, other, side, softmax, table, table_rows.take(other)
                )[inverse]
            del table
        return log_norms

    def _pair_log_totals(
        self,
        rarer: np.ndarray,
        other: np.ndarray,
        side: int,
        softmax: Softmax,
        table: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the log normalisers of pairs sorted by the `rarer` word, which is at context position `side`.

        `rows` holds the index of each `other` word in `table`, or -1 if it is not cached.
        """
        cached = np.flatnonzero(rows >= 0)
        log_norms = np.full(len(rarer), np.nan, np.float32)
        starts, lengths = find_runs(rarer[cached])
        log_norms[cached] = softmax.paired_log_totals(
            self._parts(rarer[cached[starts]], side), lengths, rows[cached], table
        )
        missing = np.flatnonzero(np.isnan(log_norms))
        history = np.column_stack(
            [other[missing], rarer[missing]]
            if side
            else [rarer[missing], other[missing]]
        )
        log_norms[missing] = softmax.log_totals(self._predict(history))
        return log_norms

    def _places(self, words: np.ndarray) -> np.ndarray:
        indices = np.empty(len(words), np.int32)
        for chunk in iter_slices(len(words), _SORTED_AT_ONCE):
            distinct_words, inverse = np.unique(words[chunk], return_inverse=True)
            indices[chunk] = np.searchsorted(self.keys, distinct_words)[inverse]
        return indices

    def _predict(self, history: np.ndarray) -> np.ndarray:
        return self.model.predict(
            self._symbols.take(history), self.vectors.take(history, axis=0)
        )

    def _parts(self, places: np.ndarray, side: int) -> np.ndarray:
        """Return each word's contribution to the predicted vector as the second-last (side 0) or last (side 1) word."""
        inputs, _, context, _ = self.model.weights
        embeddings = inputs.take(
            self._symbols.take(places), axis=0
        ) + self.vectors.take(places, axis=0)
        return embeddings @ np.split(context, 2)[side]

    def _deepest_first(self, nodes: np.ndarray) -> np.ndarray:
        return np.argsort(-self._depths.take(nodes), kind="stable")

    def _paths(self, nodes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse up to the roots, yielding the active token count, parent nodes and branch signs at each level.

        `nodes` must be sorted deepest first, so that the tokens that have not reached a root always form a prefix.
        """
        for count in count_longer_than(self._depths.take(nodes)):
            links = self._links.take(nodes[:count])
            nodes = links >> 1
            yield count, nodes, (2 * (links & 1) - 1).astype(np.float32)

    def _ascend(self, nodes: np.ndarray, gradients: np.ndarray) -> None:
        nodes, counts, sums = _sum_by_node(nodes, gradients)
        np.add.at(self.visits, nodes, counts.astype(np.int32))
        self._squares[nodes] = sum_squares = (
            self._squares.take(nodes) + np.einsum("td,td->t", sums, sums) / DIMENSIONS
        )
        sums *= (_LEARNING_RATE / np.sqrt(sum_squares))[:, None]
        sums += self.vectors.take(nodes, axis=0)
        _assign_vectors(self.vectors, nodes, sums)
