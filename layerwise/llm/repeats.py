"""Exact substring deduplication: find and remove long passages that repeat in a corpus.

A single suffix array would be many times larger than the corpus, so the work is partitioned. Texts
are split into segments such that all copies of a `min_length`-byte window fall in segments with the
same key. A first pass shuffles only the keys and filters out segments whose key is unique.
Identical segments are then deduplicated, and the remaining hot keys are split by hashing
progressively longer substrings of their windows. An enhanced suffix array is built per key, and its
interval tree yields the maximal repeats. No step introduces false negatives.

Texts are treated as UTF-8 bytes, with null as empty. Repeats never cross document boundaries, but
may occur within one document and may overlap. Rows with the same id and text count as repeats.
"""

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    octet_length,
    sort_array,
    struct,
)

from layerwise.llm.documents import DOCUMENT_KEY_SQL, DOCUMENT_KEY_TYPE
from layerwise.llm.minimizers import iter_segments
from layerwise.llm.runtime import map_rows, map_sliced, stage, staged_result
from layerwise.llm.suffix_array import find_maximal_repeats
from layerwise.operators.joins import broadcast_if_small

# Maximum number of distinct segments per suffix array.
GROUP_SEGMENTS = 1024

_DIGEST = "unhex(left(sha2(bytes, 256), 32))"
_BROADCAST_BYTES_PER_KEY = 32
# Document key fields plus the segment index. Flat columns avoid a sort-based aggregation.
_FLAT_LOCATION_COLUMNS = ("unnamed", "doc_id", "text_hash", "number")


@staged_result
def find_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return maximal repeat occurrences: `repeat_id`, `doc_id`, and `start` and `length` in bytes.

    Occurrences with the same `repeat_id` are byte-identical. Repeats stop at segment boundaries,
    so one longer than twice `min_length` is reported as a chain of overlapping repeats.
    """
    matches = _locate_repeats(
        _find_shared_segments(docs, min_length), min_length, _iter_occurrences
    )
    return matches.selectExpr(
        "repeat_id", "document.doc_id", "start", "end - start AS length"
    )


@staged_result
def repeated_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return the merged byte `spans` (`start`, `end`) of repeats for each `document` with any."""
    # Sort starts and ends independently; a gap occurs where an end precedes the next start.
    return (
        _locate_repeats(
            _find_shared_segments(docs, min_length), min_length, _iter_covered_spans
        )
        .select("document", "start", "end")
        .distinct()
        .groupBy("document")
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
        .selectExpr(
            "document",
            """zip_with(
                filter(starts, (start, n) -> n = 0 OR start > ends[n - 1]),
                filter(ends, (end, n) -> n = size(ends) - 1 OR end < starts[n + 1]),
                (start, end) -> named_struct('start', start, 'end', end)) AS spans""",
        )
    )


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` (the text outside those spans) to every row.

    Every occurrence of a repeat in the input is removed, which may split a multi-byte character.
    Nothing is removed from null, empty or short texts, and long texts are searched in full. Ids may
    be null or duplicated. Existing columns with these two names are overwritten and all others are
    preserved. Empty input gives empty output.
    """
    kept_bytes_sql = """BINARY(array_join(zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (first, end) -> STRING(substring(bytes, first + 1, end - first))), ''))"""
    return (
        docs.selectExpr(DOCUMENT_KEY_SQL, "struct(*) AS row")
        .join(repeated_spans(docs, min_length), "document", "left")
        .selectExpr(
            "row", "nvl(spans, array()) AS spans", "BINARY(nvl(row.text, '')) AS bytes"
        )
        .select(
            F.col("row")
            .withField("removed_spans", F.col("spans"))
            .withField("kept_bytes", expr(kept_bytes_sql))
            .alias("row")
        )
        .select("row.*")
    )


def _find_shared_segments(docs: DataFrame, min_length: int) -> DataFrame:
    """Return segments with a non-unique key, at most `GROUP_SEGMENTS` distinct ones per key."""
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = docs.filter(octet_length("text") >= min_length).selectExpr(
        DOCUMENT_KEY_SQL, "BINARY(text)"
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            keys = [
                np.concatenate(
                    [segments.keys for segments in iter_segments(text, min_length)]
                )
                for text in batch["text"].to_pylist()
            ]
            yield [batch["document"], keys]

    def extract_shared_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, text, singleton_indices in rows:
            singleton_indices = set(singleton_indices or ())
            index = 0
            for segments in iter_segments(text, min_length):
                for start, end, anchor_offset, key in zip(
                    *(col.tolist() for col in segments)
                ):
                    if index not in singleton_indices:
                        yield document, start, anchor_offset, key, text[start:end]
                    index += 1

    singletons = stage(
        map_sliced(
            texts, extract_keys, f"document {DOCUMENT_KEY_TYPE}, keys array<long>"
        )
        .selectExpr("document.*", "posexplode(keys) AS (number, key)")
        .groupBy("key")
        .agg(
            *(first(name).alias(name) for name in _FLAT_LOCATION_COLUMNS),
            count("*").alias("size"),
        )
        .filter("size = 1")
        .groupBy(struct(*_FLAT_LOCATION_COLUMNS[:-1]).alias("document"))
        .agg(collect_list("number").alias("lone"))
    )
    segments = map_rows(
        texts.join(singletons, "document", "left"),
        extract_shared_segments,
        f"document {DOCUMENT_KEY_TYPE}, start int, lead int, key long, bytes binary",
    )
    return _split_hot_keys(
        stage(segments.withColumn("digest", expr(_DIGEST))), min_length
    )


def _split_hot_keys(segments: DataFrame, min_length: int) -> DataFrame:
    """Split hot-key segments into short runs of windows, then into single windows if needed."""
    non_skewed = segments.limit(0)
    for width in (isqrt(min_length), 1):
        key_counts = segments.groupBy("key").agg(count_distinct("digest").alias("size"))
        hot_keys = stage(key_counts.filter(f"size > {GROUP_SEGMENTS}").select("key"))
        if not (num_hot_keys := hot_keys.count()):
            break
        hot_keys = broadcast_if_small(hot_keys, num_hot_keys * _BROADCAST_BYTES_PER_KEY)
        non_skewed = non_skewed.unionByName(segments.join(hot_keys, "key", "left_anti"))
        segments = stage(
            _split_segments(
                segments.join(hot_keys, "key", "left_semi"), min_length, width
            )
        )
    return non_skewed.unionByName(segments)


def _split_segments(segments: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split segments into runs of windows with anchor offsets `nearest` to `nearest + width - 1`.

    Each run is keyed by a hash of the bytes common to all such windows, so identical windows get
    the same key.
    """
    return (
        segments.selectExpr("*", f"lead - length(bytes) + {min_length} AS last_lead")
        .selectExpr("*", f"last_lead - last_lead % {width} AS lowest")
        .selectExpr("*", f"explode(sequence(lowest, lead, {width})) AS nearest")
        .selectExpr("*", f"least(nearest + {width - 1}, lead) AS run_lead")
        .selectExpr(
            "document",
            "start + lead - run_lead AS start",
            "run_lead AS lead",
            f"""xxhash64({width}, nearest,
                substring(bytes, lead - nearest + 1, {min_length - width + 1})) AS key""",
            f"""substring(bytes, lead - run_lead + 1,
                run_lead - greatest(nearest, last_lead) + {min_length}) AS bytes""",
        )
        .withColumn("digest", expr(_DIGEST))
    )


def _locate_repeats(
    segments: DataFrame, min_length: int, report: Callable
) -> DataFrame:
    """Find repeats in each key's distinct segments and map `report`'s spans to document offsets."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            key_rows = list(group)
            # Two copies of a duplicated segment are enough to represent all of its occurrences.
            _, digests, anchor_offsets, texts, _ = zip(
                *key_rows, *filter(itemgetter(-1), key_rows)
            )
            for index, *span in report(
                texts, find_maximal_repeats(texts, anchor_offsets, min_length)
            ):
                if index < len(key_rows):
                    yield digests[index], *span

    distinct_segments = (
        segments.groupBy("key", "digest", "lead", "bytes")
        .agg((count("*") > 1).alias("recurs"))
        .repartition("key")
        .sortWithinPartitions("key")
    )
    spans = stage(
        map_rows(
            distinct_segments,
            scan_partition,
            "digest binary, first int, last int, repeat_id binary",
        )
    )
    return segments.join(spans, "digest").selectExpr(
        "document", "start + first AS start", "start + last AS end", "repeat_id"
    )


def _iter_occurrences(texts: tuple[bytes], repeats: Iterable[tuple]) -> Iterator[tuple]:
    for length, occurrences in repeats:
        index, offset = occurrences[0]
        repeat_id = blake2b(
            texts[index][offset : offset + length], digest_size=16
        ).digest()
        yield from (
            (index, offset, offset + length, repeat_id) for index, offset in occurrences
        )


def _iter_covered_spans(
    texts: tuple[bytes], repeats: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge each segment's repeats into one span; they all overlap at the segment's anchor."""
    starts = [len(text) for text in texts]
    ends = [0] * len(texts)
    for length, occurrences in repeats:
        for index, offset in occurrences:
            starts[index] = min(starts[index], offset)
            ends[index] = max(ends[index], offset + length)
    return ((index, starts[index], end, None) for index, end in enumerate(ends) if end)
