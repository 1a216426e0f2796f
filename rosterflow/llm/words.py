"""Vectorized tokenization of a batch of texts into lowercased, hashed words."""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex

from rosterflow.llm.arrays import lengths_to_offsets, splitmix64_mix

_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_POWER_TABLE_SIZE = 1 << 20


class CharacterKind(IntEnum):
    SPACE = 0
    LETTER = 1
    # Scripts written without spaces between words; each letter is a separate token.
    UNSPACED_LETTER = 2
    DIGIT = 3
    SYMBOL = 4


LETTERS = (CharacterKind.LETTER, CharacterKind.UNSPACED_LETTER)

# If a character matches several patterns, the last one takes precedence.
_KIND_PATTERNS = {
    CharacterKind.SPACE: r"\s+",
    CharacterKind.DIGIT: r"\p{N}+",
    CharacterKind.LETTER: r"[\p{L}\p{M}]+",
    CharacterKind.UNSPACED_LETTER: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]+",
}


@dataclass(frozen=True)
class Words:
    """Word tokens, stored as offsets into the concatenated texts. A word is a run of characters of the same kind."""

    starts: np.ndarray
    ends: np.ndarray
    text_index: np.ndarray
    prefix_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, kinds: tuple[CharacterKind, ...]) -> Words:
        """Tokenize `texts`, treating characters outside `kinds` as spaces. Each text is space-padded on both sides."""
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        kind_table, normalization_table = _character_tables(kinds)
        char_kinds = kind_table.take(code_points)
        boundaries = (
            np.flatnonzero(
                (char_kinds[1:] != char_kinds[:-1])
                | (char_kinds[1:] == CharacterKind.UNSPACED_LETTER.value)
            )
            + 1
        )
        start_indices = np.flatnonzero(char_kinds.take(boundaries))
        starts = boundaries.take(start_indices)
        ends = boundaries.take(start_indices + 1)
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(string) + 1 for string in strings])
        )

        prefix_hashes = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            normalization_table.take(code_points) * _powers(len(code_points))[0],
            out=prefix_hashes[1:],
        )
        return cls(
            starts,
            ends,
            np.repeat(np.arange(len(strings)), np.diff(word_offsets)),
            prefix_hashes,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, selection: np.ndarray) -> Words:
        return replace(
            self,
            starts=self.starts[selection],
            ends=self.ends[selection],
            text_index=self.text_index[selection],
        )

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent, unsigned 64-bit polynomial hash of each span."""
        inverse_powers = _powers(len(self.prefix_hashes) - 1)[1]
        return splitmix64_mix(
            (self.prefix_hashes.take(ends) - self.prefix_hashes.take(starts))
            * inverse_powers.take(starts)
        )


@cache
def _character_tables(
    kinds: tuple[CharacterKind, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its kind and to its normalized code point."""
    normalization_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = normalization_table.tobytes().decode("utf-32-le", "surrogatepass")
    kind_table = np.full(len(normalization_table), CharacterKind.SYMBOL, np.uint8)
    for kind, pattern in _KIND_PATTERNS.items():
        for run in regex.finditer(pattern, characters):
            kind_table[run.start() : run.end()] = kind
    for uppercase_match in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
        normalization_table[uppercase_match.start()] = ord(
            uppercase_match[0].lower()[0]
        )
    kind_table[~np.isin(kind_table, kinds)] = CharacterKind.SPACE
    normalization_table[kind_table == CharacterKind.SPACE] = ord(" ")
    return kind_table, normalization_table


def _powers(count: int) -> np.ndarray:
    """Return the first `count` powers of the hash base (row 0) and of its inverse (row 1), modulo 2**64."""
    return _power_table(max(count, _MIN_POWER_TABLE_SIZE + 1))[:, :count]


@lru_cache(maxsize=1)
def _power_table(count: int) -> np.ndarray:
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
    return np.cumprod(np.broadcast_to(bases, (2, count)), axis=1)
