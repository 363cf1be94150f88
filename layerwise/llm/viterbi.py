"""Segment text into subword pieces in one Viterbi pass driven by an Aho-Corasick automaton.

At each character, the automaton state identifies the longest piece ending there, and output links
lead to all shorter ones. Each match relaxes the best score for that position. Text is split into
independent chunks wherever no piece contains the two adjacent characters. The chunks are then
deduplicated and processed in lockstep, one per vector lane.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Code points, states and piece ids all fit in this many bits.
_BITS = 21
_TABLE_BITS, _PAIR_BITS = 19, 18
# Below this many active lanes, vectorization overhead outweighs the speedup.
_FEW_LANES = 24
_NO_PIECE = -1


class Segmenter:
    """Viterbi segmenter over `pieces`, a text-to-id mapping, with `scores` indexed by id.

    `unknown_id` is used for out-of-vocabulary characters. If `may_follow`, a predicate on two
    consecutive ids, is given, scores are ignored and it alone determines the path. At the start of
    a text it receives `unknown_id` as the previous id.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        may_follow: Callable[[int, int], bool] | None = None,
    ):
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix_state(text: str) -> int:
            return next(
                states[text[n:]] for n in range(len(text) + 1) if text[n:] in states
            )

        self._outputs = np.full(len(prefixes), unknown_id)
        self._links = np.full(len(scores), _NO_PIECE)
        self._lengths = np.ones(len(scores), int)
        for state, prefix in enumerate(prefixes[1:], start=1):
            suffix_piece = self._outputs[find_longest_suffix_state(prefix[1:])]
            self._outputs[state] = piece = pieces.get(prefix, suffix_piece)
            if prefix in pieces and len(prefix) > 1:
                self._links[piece], self._lengths[piece] = suffix_piece, len(prefix)

        bigrams = [pair for piece in pieces for pair in pairwise(map(ord, piece))]
        self._may_cut = np.ones(2**_PAIR_BITS, bool)
        self._may_cut[_pair_hashes(*np.array(bigrams, np.uint32).reshape(-1, 2).T)] = (
            False
        )
        self._advance = _MemoTable(
            lambda state, code_point: find_longest_suffix_state(
                prefixes[state] + chr(code_point)
            )
        )
        self._may_follow = _MemoTable(may_follow or (lambda prev_piece, piece: True))
        self._scores, self._perfect = (
            (np.zeros_like(scores), 0) if may_follow else (scores, inf)
        )
        self._unknown = unknown_id

    def segment(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and inclusive end positions for the texts delimited by `bounds`."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            _pair_hashes(code_points[:-1], code_points[1:])
        )
        is_boundary[bounds] = True
        byte_offsets = np.flatnonzero(is_boundary) * code_points.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(code_points)]
        lanes = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).dictionary_encode()
        ids = (
            self._best_paths(lanes.dictionary).take(lanes.indices).flatten().to_numpy()
        )
        return ids, np.cumsum(self._lengths.take(ids)) - 1

    def _best_paths(self, lanes: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(lanes).to_numpy() // 4
        code_points = np.frombuffer(lanes.buffers()[2], np.uint32, lengths.sum())
        # Prepend a sentinel to each lane to represent its empty prefix.
        code_points = np.insert(code_points, np.cumsum(lengths) - lengths, 0)
        cursors = np.cumsum(lengths + 1) - 1
        active_starts = lane_starts = cursors - lengths
        last_pieces = self._relax(code_points, lane_starts, lengths)
        is_end = np.zeros(len(code_points), bool)
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._lengths.take(last_pieces.take(cursors))
            cursors, active_starts = (
                cursors[is_active := cursors > active_starts],
                active_starts[is_active],
            )
        ends = np.flatnonzero(is_end)
        offsets = np.append(ends.searchsorted(lane_starts), len(ends))
        return pa.ListArray.from_arrays(offsets, last_pieces[ends])

    def _relax(
        self, code_points: np.ndarray, cursors: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass and return the last piece on the best path to each position."""
        best_scores = np.full(len(code_points), -inf, "f4")
        last_pieces = np.full(len(code_points), self._unknown, "i4")
        best_scores[cursors], states, ends = (
            0,
            np.zeros(len(cursors), int),
            cursors + lengths,
        )
        while len(cursors) >= _FEW_LANES:
            cursors = cursors + 1
            states = self._advance(states, code_points.take(cursors))
            positions = cursors
            pieces = self._outputs.take(states)
            while len(positions):
                prev_positions = positions - self._lengths.take(pieces)
                current_scores = best_scores.take(positions)
                candidate_scores = best_scores.take(prev_positions) + self._scores.take(
                    pieces
                )
                is_allowed = (
                    self._may_follow(last_pieces.take(prev_positions), pieces) == 1
                )
                improved_positions = positions.take(
                    improved := np.flatnonzero(
                        is_allowed & (candidate_scores > current_scores)
                    )
                )
                current_scores[improved] = best_scores[improved_positions] = (
                    candidate_scores.take(improved)
                )
                last_pieces[improved_positions] = pieces.take(improved)
                pieces = self._links.take(pieces)
                active = np.flatnonzero(
                    (pieces != _NO_PIECE) & (current_scores < self._perfect)
                )
                positions = positions.take(active)
                pieces = pieces.take(active)
            active = np.flatnonzero(cursors < ends)
            cursors = cursors.take(active)
            states = states.take(active)
            ends = ends.take(active)
        for lane in zip(cursors.tolist(), states.tolist(), ends.tolist()):
            self._finish_lane(
                *lane, *map(memoryview, (code_points, best_scores, last_pieces))
            )
        return last_pieces

    def _finish_lane(
        self,
        cursor: int,
        state: int,
        end: int,
        code_points: memoryview,
        best_scores: memoryview,
        last_pieces: memoryview,
    ) -> None:
        tables = self._outputs, self._links, self._lengths, self._scores
        outputs, links, lengths, scores = map(memoryview, tables)
        for position in range(cursor + 1, end + 1):
            state = self._advance.one(state << _BITS | code_points[position])
            piece = outputs[state]
            while piece != _NO_PIECE and best_scores[position] < self._perfect:
                prev_position = position - lengths[piece]
                candidate_score = best_scores[prev_position] + scores[piece]
                if candidate_score > best_scores[position] and self._may_follow.one(
                    last_pieces[prev_position] << _BITS | piece
                ):
                    best_scores[position], last_pieces[position] = (
                        candidate_score,
                        piece,
                    )
                piece = links[piece]


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash code point pairs. Collisions are harmless: they only make lanes longer than needed."""
    return (left * 509 + right) & 2**_PAIR_BITS - 1


class _MemoTable:
    """Fixed-size memoization cache that applies a function of two small integers element-wise."""

    def __init__(self, function: Callable[[int, int], int]):
        # Second-level cache keyed by the packed pair, since table entries are evicted on collision.
        self.one = lru_cache(2 ** (_TABLE_BITS - 1))(
            lambda pair: function(*divmod(pair, 2**_BITS))
        )
        self._entries = np.full(2**_TABLE_BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << _BITS | right) << _BITS
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - _TABLE_BITS) & 2**_TABLE_BITS - 1
        results = self._entries.take(slots) ^ keys
        if len(misses := np.flatnonzero(results.view(np.uint64) >= 2**_BITS)):
            results[misses] = [*map(self.one, (keys[misses] >> _BITS).tolist())]
            self._entries[slots[misses]] = keys[misses] | results[misses]
        return results
