"""Find maximal repeats among segments that share an anchor, using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", Journal
of Discrete Algorithms 2004.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap


def find_maximal_repeats(
    segments: Sequence[bytes], anchor_offsets: Sequence[int], min_length: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield each maximal repeat's length and its occurrences as (segment index, offset) pairs.

    Suffixes that start with the same repeat form an LCP interval of the suffix array. Such a repeat
    is right-maximal, and is also left-maximal unless all its occurrences have the same preceding
    byte. Repeats never cross segment boundaries.
    """
    suffix_array = sorted(
        (segments[index][offset:], index, offset)
        for index, offset in _find_branching_positions(segments, anchor_offsets)
        if len(segments[index]) - offset >= min_length
    )
    occurrences = [entry[1:] for entry in suffix_array]
    preceding_bytes = [
        segments[index][offset - 1] if offset else ~index
        for index, offset in occurrences
    ]
    for length, start, end in iter_lcp_intervals([entry[0] for entry in suffix_array]):
        if length >= min_length and len(set(preceding_bytes[start:end])) > 1:
            yield length, occurrences[start:end]


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield (common prefix length, start, end) for each LCP interval tree node in post-order."""
    stack = [(-1, 0)]
    for end, lcp in enumerate(
        [*starmap(_common_prefix_length, pairwise(sorted_strings)), -1], 1
    ):
        start = end - 1
        while lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, end
        if lcp > stack[-1][0]:
            stack.append((lcp, start))


def _find_branching_positions(
    segments: Sequence[bytes], anchor_offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the positions where segments diverge when scanned backwards from the anchor.

    Only these suffixes need indexing. A long repeat contains the anchor at the same offset in every
    occurrence, so at any other position all occurrences would have the same preceding byte.
    """
    reversed_prefixes = sorted(
        (segments[index][:offset][::-1], index)
        for index, offset in enumerate(anchor_offsets)
    )
    for depth, start, end in iter_lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes]
    ):
        for _, index in reversed_prefixes[start:end]:
            yield index, anchor_offsets[index] - depth


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8
