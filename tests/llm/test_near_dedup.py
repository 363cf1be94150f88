"""Tests for near deduplication against a brute-force all-pairs edit distance reference."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwise.llm import near_dedup, order_minhash
from layerwise.llm.components import connected_components
from layerwise.llm.documents import build_duplicate_report
from layerwise.llm.near_dedup import drop_near_duplicates, find_near_copies
from layerwise.llm.order_minhash import (
    OrderMinHash,
    banded_edit_distance,
    strip_common_affixes,
)
from layerwise.llm.words import split_words
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import large_data_strategies, collect_sorted_rows
from tests.llm.corpora import make_corpus, random_text, replace_words


def edit_distance(a, b):
    positions = np.arange(len(b) + 1)
    b = np.array(b, np.int64)
    row = positions
    for symbol in a:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != symbol)))
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def brute_force_groups(texts):
    shingle_hashes = [
        [hash(s) for s in zip(*(text.split()[n:] for n in range(5)))] for text in texts
    ]
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_hashes), 2):
        max_edits = max(len(a), len(b)) // 5
        if groups[i] != groups[j] and len(
            set(a) - set(b)
        ) <= max_edits >= edit_distance(a, b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return list(enumerate(groups))


@pytest.fixture(scope="module")
def families():
    """Return borderline, chained, boilerplate-sharing and reordered texts with their expected groups."""
    rng = random.Random(0)
    base = random_text(1, 150)
    boilerplate = random_text(2, 110)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(2, 9)))
        for _ in range(90)
    ]
    texts += [
        replace_words(random_text(3, 200), *range(0, 20 * step, 5))
        for step in range(10)
    ]
    texts += [
        f"{boilerplate} {random_text(10 + n, rng.randint(20, 40))}" for n in range(60)
    ]
    texts += [
        f"{random_text(4, 80)} {random_text(5, 80)}",
        f"{random_text(5, 80)} {random_text(4, 80)}",
    ]
    texts += ["again " * count for count in (50, 55, 100)]
    rng.shuffle(texts)
    return texts, brute_force_groups(texts)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(0, 15))
def test_banded_edit_distance_is_exact_within_band(a, b, band):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_COLUMNS_PER_SHIFT", 3)
        actual = banded_edit_distance(a, b, band)
        exact = edit_distance(a, b)
    assert actual == exact if exact <= band else actual >= exact


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1)), st.lists(st.integers(0, 1)))
def test_stripping_common_affixes_preserves_edit_distance(a, b):
    left, right = strip_common_affixes(np.array(a), np.array(b))
    assert banded_edit_distance(left, right, len(a) + len(b)) == edit_distance(a, b)
    assert not (left and right) or (left[0] != right[0] and left[-1] != right[-1])


def test_chunked_sketch_bounds_memory_and_matches_unchunked(monkeypatch):
    word_hashes = np.random.default_rng(0).integers(2**32, size=10**6, dtype=np.uint32)
    tracemalloc.start()
    buckets = OrderMinHash().buckets(word_hashes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 * len(word_hashes)
    monkeypatch.setattr(order_minhash, "_RANKS_AT_ONCE", 2**30)
    assert OrderMinHash().buckets(word_hashes).tolist() == buckets.tolist()


def test_split_words_ignores_case_and_punctuation_and_splits_ideographs():
    words = split_words(["", "Été, x1!", "été x1", "梦梦 a"])
    assert words.bounds.tolist() == [0, 0, 2, 4, 7]
    assert words.lengths.tolist() == [3, 2, 3, 2, 1, 1, 1]
    assert len(set(words.hashes)) == 4


def test_sketches_are_order_sensitive_with_high_recall_at_threshold():
    def collision_rate(left, right):
        a, b = (
            OrderMinHash().buckets(split_words([text]).hashes) for text in (left, right)
        )
        return np.mean(a == b)

    texts = [random_text(seed, 204) for seed in range(500)]
    assert (
        np.mean(
            [
                collision_rate(text, replace_words(text, *range(9, 169, 20))) > 0
                for text in texts
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [collision_rate(f"{a} {b}", f"{b} {a}") for a, b in zip(texts, texts[1:])]
        )
        < 0.15
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, n) for n in range(1000, 2000)),
        (-5, -7),
        (-7, -5),
    ]
    with large_data_strategies(spark):
        actual = collect_sorted_rows(
            connected_components(create_small_dataframe(spark, edges, "a long, b long"))
        )
    expected = [
        (-5, -7),
        *((n, 0) for n in range(1, 300)),
        *((n, 1000) for n in range(1001, 2000)),
    ]
    assert actual == expected


@pytest.mark.parametrize("block_nodes", [near_dedup.BLOCK_NODES, 4])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, families, block_nodes):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block_nodes)
    texts, expected = families
    report_df = build_duplicate_report(
        find_near_copies(make_corpus(spark, enumerate(texts)))
    )
    assert collect_sorted_rows(report_df, "doc_id", "keep_id") == expected
    assert 40 < len({group for _, group in expected}) < 120


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    unique_rows = [
        (1, None),
        (3, "?!"),
        (4, "Two words"),
        (4, "two more"),
        (5, long_text),
        (None, random_text(1, 9)),
    ]
    duplicate_rows = [
        (2, ""),
        (None, "two, WORDS"),
        (6, replace_words(long_text, *range(0, 100_000, 1000))),
        (5, long_text),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_corpus(spark, unique_rows + duplicate_rows))
    ) == collect_sorted_rows(make_corpus(spark, unique_rows))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
