"""Tests for detecting benchmark contamination in documents."""

import numpy as np
import pytest

from layerwise.llm import queries
from layerwise.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated_docs,
    find_leaks,
    flag_leaks,
)
from layerwise.llm.simhash import HammingIndex, compute_window_fingerprints
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import collect_sorted_rows, run_sql
from tests.llm.corpora import make_corpus, random_text, replace_words


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string").selectExpr(
        "*", "1 AS block"
    )


@pytest.mark.parametrize("sizes", [[1, 2, 13], [5000, 7000]])
def test_window_fingerprints_match_weighted_bit_majority(sizes):
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=6000, dtype=np.uint64) | np.uint64(1)
    weights = rng.integers(1, 9, size=6000)
    votes = (np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1) * weights[
        :, None
    ]
    for size, fingerprints in compute_window_fingerprints(
        hashes, weights, sizes
    ).items():
        assert len(fingerprints) == max(6001 - size, 0)
        for start in range(0, len(fingerprints), 23):
            expected = np.packbits(votes[start : start + size].sum(axis=0) > 0).view(
                np.uint64
            )
            assert fingerprints[start] == expected[0]


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    noise = rng.random((5000, 64)) < rng.random((5000, 1)) / 4
    probes = rng.choice(fingerprints, 5000) ^ np.packbits(noise).view(np.uint64)
    expected_pairs = np.argwhere(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    )
    assert HammingIndex(fingerprints, radius).search(probes) == set(
        map(tuple, expected_pairs.tolist())
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=12_000)]
)
def test_finds_items_of_each_length_at_correct_offset(spark, search):
    items = [
        (num_words, random_text(num_words, num_words)) for num_words in range(5, 101)
    ]
    rows = [
        (n, f"{random_text(1, n % 7)}\n{text.upper()}! {random_text(2, n % 3)}")
        for n, text in items
    ]
    leaks_df = find_leaks(
        make_corpus(spark, rows), make_benchmark(spark, items), search
    )
    assert collect_sorted_rows(
        leaks_df, "document.doc_id", "item_id", "start_word", "similarity"
    ) == [(n, n, n % 7, 1.0) for n, _ in items]


def test_flags_near_duplicates_but_not_half_items_or_clean_text(spark):
    items = [(n, random_text(n, 90)) for n in range(100)]
    rows = [
        (n, f"{random_text(n + 200, 30)} {replace_words(text, 45)}")
        for n, text in items
    ]
    rows += [
        (100 + n, f"{text[: len(text) // 2]} {random_text(n + 300, 90)}")
        for n, text in items
    ]
    flagged_df = flag_leaks(
        make_corpus(spark, rows), make_benchmark(spark, items)
    ).filter("contaminated")
    matches = collect_sorted_rows(flagged_df, "doc_id", "item_ids", "similarity")
    assert len(matches) >= 95
    assert all(
        item_ids == [n] and 0.8 < similarity < 0.95
        for n, item_ids, similarity in matches
    )


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    item = random_text(0, 30)
    benchmark_df = make_benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "too short")]
    )
    half_item_rows = [(4, item[: len(item) // 2]), (5, item[len(item) // 2 :])]
    clean_rows = [
        (None, None),
        (1, ""),
        (2, "too short"),
        (2, "too short"),
        (3, "same id"),
        *half_item_rows,
    ]
    contaminated_rows = [
        (None, item),
        (3, f"{random_text(1, 200_000)} {item}"),
        (6, item),
        (6, item),
    ]
    docs_df = make_corpus(spark, clean_rows + contaminated_rows)
    assert collect_sorted_rows(
        drop_contaminated_docs(docs_df.coalesce(1), benchmark_df)
    ) == collect_sorted_rows(make_corpus(spark, clean_rows))
    assert (
        flag_leaks(docs_df, make_benchmark(spark, []))
        .filter("NOT contaminated")
        .count()
        == 11
    )
    assert flag_leaks(make_corpus(spark, []), benchmark_df).count() == 0


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks_df = queries.benchmark_leaks(spark, sample_dir).selectExpr(
        "doc_id", "explode(item_ids)"
    )
    assert (
        collect_sorted_rows(leaks_df)
        == collect_sorted_rows(run_sql(sample_dir, sql))
        != []
    )
