"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk from the start of a sequence. Each step emits the current symbol, and a random bit
derived from the step and symbol decides whether to advance. Walks over similar sequences resynchronize soon after
each edit, so their embeddings are close in Hamming distance, and a few sampled steps form a hash key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

import numpy as np

# End-of-sequence sentinel; a walk never advances past it.
END = 0

MAX_WALKS = 64
KEYS_PER_WALK = 8

# Sampled steps per key, in order of preference: longer keys produce fewer false positives but need more walks.
_KEY_LENGTHS = (5, 4, 3, 2, 1)
_TRIALS = 1000


@dataclass(frozen=True)
class WalkHashes:
    """A CGK hash family. `coins` is indexed by (walk, step); `sampled` and `factors` by (walk, key, key component)."""

    coins: np.ndarray
    sampled: np.ndarray
    factors: np.ndarray

    @classmethod
    def random(
        cls, num_steps: int, key_length: int, rng: np.random.Generator
    ) -> WalkHashes:
        sampled_steps = rng.random((MAX_WALKS, KEYS_PER_WALK, num_steps)).argsort()[
            :, :, :key_length
        ]
        step_multipliers = (
            rng.integers(1 << 32, size=(MAX_WALKS, num_steps), dtype=np.uint32) | 1
        )
        return cls(
            step_multipliers,
            sampled_steps,
            rng.integers(1 << 64, size=sampled_steps.shape, dtype=np.uint64),
        )

    def first(self, n: int) -> WalkHashes:
        return replace(
            self,
            coins=self.coins[:n],
            sampled=self.sampled[:n],
            factors=self.factors[:n],
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the embeddings, indexed by (walk, step, sequence). Each row of `sequences` holds 32-bit symbols."""
        (num_walks, num_steps), padded = self.coins.shape, np.pad(
            sequences, ((0, 0), (0, 1)), constant_values=END
        )
        positions = np.tile(np.arange(len(padded)) * padded.shape[1], (num_walks, 1))
        embeddings = np.empty((num_walks, num_steps, len(padded)), np.uint32)
        for step in range(num_steps):
            embeddings[:, step] = symbols = padded.take(positions)
            positions += symbols * self.coins[:, step, None] >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return the hash keys, indexed by (walk, key, sequence). A key that samples only `END` is 0."""
        embeddings = self.embed(sequences)
        walk_indices = np.arange(len(self.coins))[:, None]
        components = range(self.sampled.shape[2])
        return sum(
            embeddings[walk_indices, self.sampled[:, :, i]]
            * self.factors[:, :, i, None]
            for i in components
        )


def max_allowed_edits(length: int, edit_ratio: float) -> int:
    return int(length * edit_ratio + 1e-9)


@cache
def calibrated_hashes(
    lengths: range, edit_ratio: float, recall: float, seed: int
) -> WalkHashes:
    """Return the hash family with the longest keys and fewest walks that reaches `recall` on trial pairs.

    Recall is the fraction of pairs that share a key. Each pair is a random sequence with a length in `lengths` and a
    window that starts with a copy of it with the maximum allowed edits. Calibration is empirical because the proven
    bound on the embedding's distortion is too loose for sizing the family.
    """
    rng = np.random.default_rng([seed, lengths.start])
    originals, windows = _generate_trial_pairs(lengths, edit_ratio, rng)
    for key_length in _KEY_LENGTHS:
        hashes = WalkHashes.random(2 * lengths.start, key_length, rng)
        keys = hashes.keys(originals)
        has_collision = ((keys == hashes.keys(windows)) & (keys != 0)).any(axis=1)
        meets_recall = np.logical_or.accumulate(has_collision).mean(axis=1) >= recall
        if meets_recall.any():
            return hashes.first(meets_recall.argmax() + 1)
    raise ValueError(
        f"a recall of {recall} is out of reach at an edit ratio of {edit_ratio}"
    )


def _generate_trial_pairs(
    lengths: range, edit_ratio: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    originals, windows, noise_rows = rng.integers(
        1, 1 << 32, size=(3, _TRIALS, lengths[-1]), dtype=np.uint32
    )
    for original, window, noise, length in zip(
        originals, windows, noise_rows, rng.choice(lengths, _TRIALS)
    ):
        original[length:] = END
        edited = original[:length].tolist()
        for position in sorted(
            rng.permutation(length)[: max_allowed_edits(length, edit_ratio)],
            reverse=True,
        ):
            edited[position : position + 1] = [noise[position], edited[position]][
                : rng.integers(3)
            ]
        window[: len(edited)] = edited[: len(window)]
    return originals, windows


def infix_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers' bit-parallel algorithm (1999). `v_pos`, `v_neg`, `h_pos` and `h_neg` are the bit vectors of positive
    and negative vertical and horizontal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance
