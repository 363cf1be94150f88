"""Order MinHash sketching and edit distance for sequences of word shingles.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
ISMB 2019, and Myers, "A fast bit-vector algorithm for approximate string matching", JACM 1999.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from layerwise.llm.words import combine_hashes, mix64, hash_shingles

# Compute only a few sketches at a time for long texts, so the rank matrix fits in the CPU cache.
_RANKS_AT_ONCE = 2**18
_PARITY_BITS_PER_SHINGLE = 4
_MIN_BAND_WIDTH = 32
_COLUMNS_PER_SHIFT = 256


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity and sketching parameters for Order MinHash.

    Each text is a sequence of shingles of `shingle_words` words. Similarity is defined as
    1 - edit distance / longer length. Each of the `sketches` samples the `sampled` shingles with
    the smallest hashes, in text order. With the defaults, two long texts at the `threshold` share
    a sketch with 99.9% probability, while texts with 10% shingle overlap almost never do.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    sampled: int = 4
    seed: int = 0

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per sketch, or an empty array if the text has no shingles."""
        shingles = self.labelled_shingles(words)
        if not len(shingles):
            return np.empty(0, np.int64)
        step = max(_RANKS_AT_ONCE // len(shingles), 1)
        salt_batches = (
            self._salts[i : i + step] for i in range(0, self.sketches, step)
        )
        positions = np.hstack(
            [self._least_places(shingles, salts) for salts in salt_batches]
        )
        return combine_hashes(
            [self._salts, *shingles[np.sort(positions, axis=0)]]
        ).view(np.int64)

    def labelled_shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes, made unique by mixing in each shingle's occurrence index."""
        hashes = hash_shingles(words, self.shingle_words)
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            occurrence = np.arange(len(hashes)) - np.searchsorted(
                sorted_hashes, sorted_hashes
            )
            hashes[np.argsort(hashes, kind="stable")] ^= mix64(
                sorted_hashes * occurrence.astype(np.uint64)
            )
        return hashes

    def parity(self, words: np.ndarray) -> bytes:
        """Return a bitmap of power-of-two size in which each labelled shingle flips one bit."""
        shingles = self.labelled_shingles(words)
        num_bits = 8 << (_PARITY_BITS_PER_SHINGLE * len(shingles) // 8).bit_length()
        counts = np.bincount(
            (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
        )
        return np.packbits(counts & 1, bitorder="little").tobytes()

    def allowed_edits(self, length: int) -> int:
        """Return the maximum edit distance allowed when the longer text has `length` shingles."""
        return int(round((1 - self.threshold) * length, 6))

    def are_similar(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Check similarity by banded alignment, widening the band until it is conclusive."""
        a, b = (hash_shingles(seq, self.shingle_words) for seq in (words, other_words))
        max_edits = self.allowed_edits(max(len(a), len(b)))
        labelled = map(self.labelled_shingles, (words, other_words))
        # Each shingle of the longer text that is missing from the other costs one edit.
        lower_bound = max(len(a), len(b)) - len(
            np.intersect1d(*labelled, assume_unique=True)
        )
        a, b = strip_common_affixes(a, b)
        while lower_bound <= max_edits:
            band = min(max(2 * lower_bound, _MIN_BAND_WIDTH), max_edits)
            if banded_edit_distance(a, b, band) <= max_edits:
                return True
            lower_bound = band + 1
        return False

    @cached_property
    def _salts(self) -> np.ndarray:
        sketch_ids = np.arange(self.sketches, dtype=np.uint64)
        return combine_hashes([np.full(self.sketches, self.seed + 1), sketch_ids])

    def _least_places(self, shingles: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the positions of the `sampled` lowest-ranked shingles, one column per salt."""
        ranks = np.multiply.outer(
            salts.astype(np.uint32) | 1, shingles.astype(np.uint32)
        )
        rows = np.arange(len(salts))
        positions = np.empty((min(self.sampled, len(shingles)), len(salts)), np.intp)
        for min_positions in positions:
            ranks.argmin(axis=1, out=min_positions)
            ranks[rows, min_positions] = 2**32 - 1
        return positions


def strip_common_affixes(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Strip the common prefix and suffix of two sequences, preserving their edit distance."""
    for _ in ("start", "end"):
        min_length = min(len(a), len(b))
        prefix_length = np.append(a[:min_length] != b[:min_length], True).argmax()
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a.tolist(), b.tolist()


def banded_edit_distance(a: list[int], b: list[int], band: int) -> int:
    """Return the exact edit distance if it is at most `band`, otherwise an upper bound.

    Each column of the DP matrix is stored as two bit vectors, `vp` and `vn`, holding its positive
    and negative vertical deltas. They cover only the rows reachable within `band` edits.
    """
    slack = max(band - abs(len(a) - len(b)), 0) // 2
    above = slack + max(len(b) - len(a), 0)
    below = slack + max(len(a) - len(b), 0)
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(b), _COLUMNS_PER_SHIFT):
        columns = b[start : start + _COLUMNS_PER_SHIFT]
        shift = max(start - above, 0) - top
        new_bottom = min(start + len(columns) + below, len(a))
        vp |= (1 << new_bottom - top) - (1 << bottom - top)
        shift_mask = (1 << shift) - 1
        top_cost += (
            (vp & shift_mask).bit_count() - (vn & shift_mask).bit_count() + len(columns)
        )
        vp = vp >> shift
        vn = vn >> shift
        top = top + shift
        bottom = new_bottom
        row_mask = (1 << bottom - top) - 1
        alphabet = set(columns)
        match_masks = defaultdict(int)
        for row, symbol in enumerate(a[top:bottom]):
            if symbol in alphabet:
                match_masks[symbol] |= 1 << row
        for symbol in columns:
            xv = match_masks[symbol] | vn
            d0 = ((xv & vp) + vp ^ vp) | xv
            hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | ~(d0 | hp)) & row_mask
            vn = hp & d0 & row_mask
    return top_cost + vp.bit_count() - vn.bit_count() + len(a) - bottom
