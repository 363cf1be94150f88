"""Detect and remove documents that contain an exact or near match of a benchmark item.

A SimHash is computed for every document window of roughly an item's length. A multi-index over the
item fingerprints returns all candidates within the Hamming radius, and each candidate is verified
by the exact weighted Jaccard similarity of its shingles. The corpus is scanned, never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from layerwise.llm.documents import (
    DOCUMENT_KEY_SQL,
    DOCUMENT_KEY_TYPE,
    anti_join_documents,
)
from layerwise.llm.runtime import map_sliced, stage, to_python_strings
from layerwise.llm.simhash import HammingIndex, compute_window_fingerprints
from layerwise.llm.words import hash_shingles, split_words
from layerwise.operators.ordering import add_running_totals

# Short words tend to be common, so shingles are weighted by letter count, up to a cap.
_LETTERS_PER_WEIGHT, _MAX_WEIGHT = 6, 8
# The window size is the item length rounded down to this many significant bits. A window therefore
# covers over 80% of its item, and doubling the longest item adds only four window sizes.
_SIZE_BITS = 3
_WINDOWS_PER_SEARCH = 2**16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Shingle width, minimum similarity for a leak, and Hamming radius for candidate search.

    Exact leaks are always found. At the `threshold`, fingerprints differ by ten bits on average.
    Items are broadcast in blocks of about `block_bytes` of text, with one corpus scan per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    block_bytes: int = 2**20


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best `similarity` and its `start_word` per matching `document` and `item_id`.

    `items` needs an integer `item_id` and a `text`. Matching ignores case and punctuation. Texts
    that are null or shorter than one shingle never match. Duplicate rows in either input count
    once, and ties go to the earliest position. Long texts are not truncated, other columns are
    ignored, and the result is empty if either input is empty.
    """
    items = items.selectExpr(
        "BIGINT(item_id)", "text", "octet_length(text) + 16 AS bytes"
    )
    items = add_running_totals(
        items.dropna(subset="text").distinct(), "bytes", ["text", "item_id"]
    )
    items = stage(
        items.selectExpr("item_id", "text", f"below DIV {config.block_bytes} AS block")
    )
    blocks = [row["block"] for row in items.select("block").distinct().collect()] or [0]
    leaks = (
        _scan_for_leaks(docs, items.filter(f"block = {block}").collect(), config)
        for block in blocks
    )
    return reduce(DataFrame.union, leaks).distinct()


def flag_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, sorted `item_ids` and best `similarity`."""
    leaks = (
        find_leaks(docs, items, config)
        .groupBy("document")
        .agg(
            collect_set("item_id").alias("items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs.selectExpr(DOCUMENT_KEY_SQL)
        .join(stage(leaks), "document", "left")
        .selectExpr(
            "document.doc_id",
            "similarity IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "coalesce(similarity, 0) AS similarity",
        )
    )


def drop_contaminated_docs(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows matched by `find_leaks`, preserving all columns."""
    return anti_join_documents(docs, find_leaks(docs, items, config))


def _scan_for_leaks(
    docs: DataFrame, items: list, config: LeakSearchConfig
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        [tuple(item[:2]) for item in items]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        index = None
        for batch in batches:
            index = index or _ItemIndex(
                [text for _, text in broadcast_items.value], config
            )
            if matches := list(index.matches(to_python_strings(batch["text"]))):
                row_indices, item_indices, *match_columns = zip(*matches)
                item_ids = [
                    broadcast_items.value[item_index][0] for item_index in item_indices
                ]
                yield [
                    batch["document"].take(list(row_indices)),
                    item_ids,
                    *match_columns,
                ]

    schema = f"document {DOCUMENT_KEY_TYPE}, item_id long, similarity double, start_word long"
    leaks = stage(
        map_sliced(docs.selectExpr(DOCUMENT_KEY_SQL, "text"), scan_partition, schema)
    )
    broadcast_items.unpersist()
    return leaks


class _Shingles(NamedTuple):
    """Shingles of concatenated texts, with the start and end offsets of each text.

    Shingles between one text's end and the next one's start span a boundary and belong to neither.
    """

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> "_Shingles":
        words = split_words(texts)
        hashes = hash_shingles(words.hashes, width)
        letter_offsets = np.cumsum(np.append(0, words.lengths))
        weights = (
            letter_offsets[width:] - letter_offsets[: len(hashes)]
        ) // _LETTERS_PER_WEIGHT
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - width + 1
        return cls(
            hashes, weights.clip(1, _MAX_WEIGHT), starts, np.maximum(starts, ends)
        )

    def bag(self, start: int, end: int) -> Counter:
        bag, window = Counter(), slice(start, end)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag

    def fingerprints(
        self, start: int, end: int, sizes: Sequence[int]
    ) -> dict[int, np.ndarray]:
        return compute_window_fingerprints(
            self.hashes[start:end], self.weights[start:end], sizes
        )


class _ItemIndex:
    """Window fingerprints of benchmark items, with one Hamming index per window size."""

    def __init__(self, texts: Sequence[str], config: LeakSearchConfig):
        items = _Shingles.of(texts, config.shingle_words)
        self._search = config
        self._items = items
        self._origins = defaultdict(list)
        fingerprints = defaultdict(list)
        for item, (start, end) in enumerate(
            zip(items.starts.tolist(), items.ends.tolist())
        ):
            if length := end - start:
                size = length - length % 2 ** max(length.bit_length() - _SIZE_BITS, 0)
                fingerprints[size].append(items.fingerprints(start, end, [size])[size])
                self._origins[size] += [
                    (item, shift) for shift in range(length - size + 1)
                ]
        self._indexes = {
            size: HammingIndex(np.concatenate(arrays), config.radius)
            for size, arrays in fingerprints.items()
        }

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text index, item index, best similarity, start word) for each match."""
        docs = _Shingles.of(texts, self._search.shingle_words)
        for (row, item), starts in self._candidates(docs).items():
            item_start = self._items.starts[item]
            item_end = self._items.ends[item]
            item_bag = self._items.bag(item_start, item_end)
            best_match = (0.0, 0)
            for start in sorted(starts):
                end = min(start + item_end - item_start, docs.ends[row])
                start = max(start, docs.starts[row])
                window_bag = docs.bag(start, end)
                intersection = (item_bag & window_bag).total()
                similarity = intersection / (
                    item_bag.total() + window_bag.total() - intersection
                )
                if similarity > best_match[0]:
                    best_match = similarity, int(start - docs.starts[row])
                if similarity == 1:
                    break
            if best_match[0] >= self._search.threshold:
                yield row, item, *best_match

    def _candidates(self, docs: _Shingles) -> dict[tuple[int, int], set[int]]:
        """Return the item start offsets implied by windows within the radius, per (text, item)."""
        starts = defaultdict(set)
        sizes = list(self._indexes)
        for offset in range(0, len(docs.hashes) if sizes else 0, _WINDOWS_PER_SEARCH):
            fingerprints = docs.fingerprints(
                offset, offset + _WINDOWS_PER_SEARCH + max(sizes), sizes
            )
            for size, index in self._indexes.items():
                for doc_window, item_window in index.search(fingerprints[size]):
                    row = (
                        int(docs.starts.searchsorted(offset + doc_window, side="right"))
                        - 1
                    )
                    if offset + doc_window + size <= docs.ends[row]:
                        item, shift = self._origins[size][item_window]
                        starts[row, item].add(offset + doc_window - shift)
        return starts
