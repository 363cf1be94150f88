"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from layerwise.llm import queries, repeats
from layerwise.llm.repeats import find_repeats, remove_repeats
from layerwise.llm.suffix_array import find_maximal_repeats
from tests.helpers import collect_sorted_rows, run_sql
from tests.llm.corpora import make_corpus, random_text


def reference_remove_repeats(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removal_matches_reference(spark, texts, min_length):
    result_df = remove_repeats(make_corpus(spark, enumerate(texts)), min_length)
    assert collect_sorted_rows(result_df, "doc_id", "removed_spans", "kept_bytes") == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(reference_remove_repeats(texts, min_length))
    ]


@pytest.mark.parametrize("seed", range(20))
def test_finds_all_maximal_repeats_and_occurrences(seed):
    rng = random.Random(seed)
    contexts = [
        [bytes(rng.choices(b"ab", k=rng.randrange(4))) for _ in "lr"] for _ in range(25)
    ]
    segments = [left + b"|" + right for left, right in contexts]
    occurrences_by_substring = defaultdict(list)
    for index, text in enumerate(segments):
        for start in range(len(text)):
            for end in range(start + 4, len(text) + 1):
                adjacent_bytes = (
                    text[start - 1 : start] or index,
                    text[end : end + 1] or index,
                )
                occurrences_by_substring[text[start:end]].append(
                    (index, start, *adjacent_bytes)
                )
    expected = [
        (len(substring), [occurrence[:2] for occurrence in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    ]
    actual = find_maximal_repeats(segments, [len(left) for left, _ in contexts], 4)
    assert sorted(
        (length, sorted(occurrences)) for length, occurrences in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("length", "group_segments"), [(1, 9), (14, 1024), (14, 2), (50, 1)]
)
def test_removal_matches_reference_on_repetitive_random_texts(
    spark, monkeypatch, length, group_segments
):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group_segments)
    rng = random.Random(length)
    fragments = (
        ["a", "b"]
        if length < 50
        else ["\0", "é" * 6, *(random_text(n, 3) for n in range(4))]
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(60)]
    assert_removal_matches_reference(spark, [*texts, "xyz"], length)


def test_removal_respects_min_length_and_document_boundaries(spark):
    threshold_text = random_text(1, 99)[:200]
    short_text = random_text(2, 99)[:199]
    long_text = random_text(3, 30_000)
    texts = [
        f"1{threshold_text}2",
        f"3{threshold_text}4",
        f"5{short_text}6",
        f"7{short_text}8",
        long_text[:150],
        long_text[150:300],
    ]
    texts += [
        long_text,
        f"{long_text[32_000:34_000]}!",
        f"<{'ab' * 101}>",
        "c" * 200,
        "d" * 70_000,
        None,
        "",
    ]
    assert_removal_matches_reference(spark, texts, 200)


def test_documents_with_null_or_duplicate_ids_stay_separate(spark):
    shared_text = random_text(1, 50)
    other_texts = [random_text(n, 50) for n in (2, 3, 4)]
    rows = [
        (None, shared_text),
        (None, other_texts[0]),
        (1, f"{shared_text}!"),
        (1, other_texts[1]),
        *[(2, other_texts[2])] * 2,
    ]
    actual = collect_sorted_rows(
        remove_repeats(make_corpus(spark, rows)), "doc_id", "kept_bytes", "spans"
    )
    expected = [
        (None, ""),
        (None, other_texts[0]),
        (1, "!"),
        (1, other_texts[1]),
        (2, ""),
        (2, ""),
    ]
    assert actual == [(doc_id, text.encode(), "extra") for doc_id, text in expected]
    assert remove_repeats(make_corpus(spark, [])).count() == 0


def test_find_repeats_lists_all_occurrences(spark):
    passage = random_text(0, 45)
    texts = [f"{random_text(n, n)}{n}{passage}{n}" for n in range(1, 6)]
    groups = defaultdict(list)
    for repeat_id, doc_id, start, length in find_repeats(
        make_corpus(spark, enumerate(texts))
    ).collect():
        groups[repeat_id].append((doc_id, texts[doc_id][start : start + length]))
    assert groups
    for (_, repeat), *_ in map(sorted, groups.values()):
        assert len(repeat) >= 200 and repeat in passage
    assert all(
        sorted(occurrences) == [(n, occurrences[0][1]) for n in range(5)]
        for occurrences in groups.values()
    )


def test_repeat_removal_query_matches_reference(spark, sample_dir):
    docs = collect_sorted_rows(
        run_sql(sample_dir, "SELECT doc_id, strlen(text), text FROM documents")
    )
    expected = reference_remove_repeats([text for *_, text in docs], 200)
    assert collect_sorted_rows(queries.repeat_removal(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, size, _), (spans, kept_bytes) in zip(docs, expected)
    ]
