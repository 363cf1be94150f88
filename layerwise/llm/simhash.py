"""Sliding-window SimHash fingerprints and exact search within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002, and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from collections.abc import Sequence

import numpy as np

from layerwise.llm.words import expand_ranges

_BLOCKS, _BLOCK_VALUES = 4, 2**16
# Sized so that a batch's per-bit sums fit in the CPU cache.
_WINDOWS_PER_BATCH = 2048


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of every feature window, keyed by size and indexed by start.

    Each feature adds or subtracts its weight at each bit. Prefix sums make the cost per window
    independent of the window size.
    """
    fingerprints_by_size = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    batch_span = _WINDOWS_PER_BATCH + max(window_sizes) - 1
    sum_dtype = (
        np.int16 if batch_span * int(weights.max(initial=0)) < 2**15 else np.int32
    )
    for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + batch_span].view(np.uint8)).reshape(
            -1, 64
        )
        batch_weights = weights[start : start + batch_span, None].astype(sum_dtype)
        prefix_sums = np.zeros((len(bits) + 1, 64), sum_dtype)
        np.multiply(bits, 2 * batch_weights, out=prefix_sums[1:])
        # No sum exceeds its bit width, so several can be added as one packed uint64 (SWAR).
        np.cumsum(prefix_sums.view(np.uint64), axis=0, out=prefix_sums.view(np.uint64))
        prefix_sums[1:] -= np.cumsum(batch_weights, axis=0, dtype=sum_dtype)
        for size, fingerprints in fingerprints_by_size.items():
            if (window_count := min(_WINDOWS_PER_BATCH, len(prefix_sums) - size)) > 0:
                majority_bits = (
                    prefix_sums[size : size + window_count] > prefix_sums[:window_count]
                )
                fingerprints[start : start + window_count] = np.packbits(
                    majority_bits
                ).view(np.uint64)
    return fingerprints_by_size


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    A matching pair differs by at most `radius // 4` bits in at least one of its four 16-bit blocks,
    so each fingerprint is indexed under every value within that distance of each of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        for block in _split_into_blocks(fingerprints):
            keys = np.bitwise_xor.outer(block, flip_masks).ravel()
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, np.cumsum(np.append(0, counts), dtype="i4"), postings)
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the radius."""
        matches = set()
        for block, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block))
            starts = offsets.take(keys := block.take(query_indices))
            counts = offsets[1:].take(keys) - starts
            query_indices = np.repeat(query_indices, counts)
            candidate_indices = postings.take(expand_ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            hits = np.flatnonzero(distances <= self._radius)
            matches.update(
                zip(query_indices[hits].tolist(), candidate_indices[hits].tolist())
            )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T.astype(np.intp, order="C")
    )
