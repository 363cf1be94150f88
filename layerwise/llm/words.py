"""Vectorized hashing of characters, words and word shingles for batches of texts."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWER_COUNT = 2**19
# Exclusive upper bound on the code points of letters and digits.
_CODE_POINTS = 0x34000
# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one 64-bit hash per row. Column order matters."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= np.uint64(_HASH_BASE)
        combined += column
    return mix64(combined)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def fold(texts: Sequence[str], categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and the text boundary offsets.

    Each text is padded with a zero on both sides. Characters outside the Unicode `categories`,
    specified by their initial letters, are mapped to zero.
    """
    joined = f" {'  '.join(texts)} " if texts else ""
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
    return _build_case_fold_table(categories).take(code_points, mode="clip"), bounds


def split_words(texts: Sequence[str]) -> Words:
    """Split texts into words (runs of letters, marks and digits) and hash each, ignoring case."""
    code_points, bounds = fold(texts, "LMN")
    is_word_char = code_points != 0
    is_non_cjk_word_char = is_word_char & (
        code_points - np.uint32(_CJK_CODE_POINTS.start) >= len(_CJK_CODE_POINTS)
    )
    is_boundary = ~(is_non_cjk_word_char[1:] & is_non_cjk_word_char[:-1])
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    powers, inverse_powers = (
        _get_cached_powers()
        if len(code_points) <= _CACHED_POWER_COUNT
        else _compute_powers(len(code_points))
    )
    prefix_sums = np.cumsum(code_points * powers[: len(code_points)])
    hashes = mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
    )
    return Words(hashes, ends - starts, np.searchsorted(starts, bounds))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words. The result is empty if there are too few."""
    count = max(len(word_hashes) - width + 1, 0)
    return combine_hashes(
        [word_hashes[shift : shift + count] for shift in range(width)]
    )


@cache
def _build_case_fold_table(categories: str) -> np.ndarray:
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, range(_CODE_POINTS))
    )
    return np.fromiter(folded, np.uint32)


@cache
def _get_cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_CACHED_POWER_COUNT)


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
