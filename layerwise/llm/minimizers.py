"""Split texts into overlapping segments so that identical byte windows get the same key.

Each window's anchor is its minimizer: the position with the smallest hash, which depends only on
the window's bytes. Consecutive windows with the same anchor form a segment. See Roberts et al.,
"Reducing storage requirements for biological sequence comparison", Bioinformatics 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from layerwise.llm.words import combine_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8
# Sized so that one batch's ranks fit in the CPU cache.
WINDOWS_PER_BATCH = 2**15


class Segments(NamedTuple):
    """Parallel arrays of segment starts, ends, relative anchor offsets (`leads`) and keys."""

    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    keys: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the number of bytes, starting at the anchor, used for a segment's key."""
    return max(window_size // 5, 1)


def iter_segments(text: bytes, window_size: int) -> Iterator[Segments]:
    """Yield segments in order, in bounded batches. Each window is in exactly one segment."""
    key_length = anchor_length(window_size)
    word_length = min(key_length, _WORD_BYTES)
    num_candidates = window_size - key_length + 1
    for offset in range(0, len(text) - window_size + 1, WINDOWS_PER_BATCH):
        chunk = text[offset : offset + WINDOWS_PER_BATCH + window_size - 1]
        words = np.ndarray(len(chunk), "<u8", chunk + bytes(_WORD_BYTES), strides=1)
        words = words & np.uint64(2 ** (8 * word_length) - 1)
        # A rank packs (hash, position), so a window's smallest rank is its leftmost minimum hash.
        ranks = words[: len(chunk) - key_length + 1] * _HASH_MULTIPLIER
        ranks.view(np.uint32)[::2] = np.arange(len(ranks), dtype=np.uint32)
        span = 1
        while step := min(span, num_candidates - span):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span = span + step
        change_points = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = np.concatenate([[0], change_points, [len(ranks)]])
        starts = bounds[:-1]
        anchors = ranks[starts].astype(np.uint32).astype(np.int64)
        word_offsets = np.arange(0, key_length - word_length + 1, word_length)
        keys = combine_hashes(words[np.add.outer(word_offsets, anchors)]).view(np.int64)
        yield Segments(
            offset + starts,
            offset + window_size - 1 + bounds[1:],
            anchors - starts,
            keys,
        )
