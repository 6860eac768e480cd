"""Vectorized, case-insensitive word hashing. A word is a run of letters and digits."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORD_PATTERN = re.compile(r"[^\W_]+")
_WINDOW_CHARS = 2**17
# Odd multipliers taken from the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class HashedWords(NamedTuple):
    """Parallel arrays of each word's text index, hash and stem hash, in input order."""

    rows: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray


def split_words(text: str) -> list[str]:
    """Split text into lowercase words, using the same tokenization as ``WordHasher``."""
    return _WORD_PATTERN.findall(text.lower())


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


class WordHasher:
    """Computes polynomial word hashes from prefix sums, without a per-word Python loop.

    A word's stem is its first ``stem_chars`` characters. Text is processed in fixed-size windows,
    so a long text only needs extra memory per word. Words longer than the window are split.
    """

    def __init__(self, stem_chars: int = 4) -> None:
        self._stem_chars = stem_chars
        self._in_word = np.strings.isalnum(all_characters())
        self._powers = np.cumprod(np.full(_WINDOW_CHARS, _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(_WINDOW_CHARS, pow(_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, texts: Sequence[str]) -> HashedWords:
        lowercased = [text.lower() for text in texts]
        joined = " ".join(lowercased) + " "
        parts, offset = [], 0
        while offset < len(joined):
            n_chars, starts, hashes, stems = self._window(
                joined[offset : offset + _WINDOW_CHARS]
            )
            parts.append((starts + offset, hashes, stems))
            offset += n_chars
        starts, hashes, stems = map(np.concatenate, zip(*parts))
        text_ends = np.cumsum([len(text) + 1 for text in lowercased], dtype=np.int64)
        n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return HashedWords(np.repeat(np.arange(len(texts)), n_words), hashes, stems)

    def _window(self, text: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of characters consumed and each word's offset, hash and stem hash."""
        code_points = to_code_points(text)
        boundaries = np.flatnonzero(
            np.diff(self._in_word.take(code_points), prepend=False, append=False)
        )
        n_chars = len(code_points)
        if len(boundaries) and boundaries[-1] == n_chars and boundaries[-2] > 0:
            n_chars = int(boundaries[-2])
            boundaries = boundaries[:-2]
        starts, ends = boundaries[::2], boundaries[1::2]
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        scale = self._inverses[starts]
        stem_ends = np.minimum(ends, starts + self._stem_chars)
        hashes, stems = (
            mix_hash64((prefix_sums[end] - start_sums) * scale)
            for end in (ends, stem_ends)
        )
        return n_chars, starts, hashes, stems
