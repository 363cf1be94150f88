"""Tests for exact deduplication and its perfect hash function."""

import numpy as np
import pytest

from layerwise.llm import exact_dedup, queries
from layerwise.llm.documents import build_duplicate_report
from layerwise.llm.exact_dedup import (
    DedupHistory,
    drop_exact_duplicates,
    find_copies,
    build_history_from_older_half,
)
from layerwise.llm.perfect_hash import PerfectHash
from tests.helpers import large_data_strategies, collect_sorted_rows, run_sql
from tests.llm.corpora import make_corpus, random_text


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )
    keys[:, :3] = 0
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert len(perfect_hash.bits) <= count // 2 + 16


def test_sample_data_duplicate_groups_match_reference_sql(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 8)
    expected = run_sql(sample_dir, queries.EXACT_DUPLICATE_GROUPS_SQL)
    assert collect_sorted_rows(
        queries.exact_dedup(spark, sample_dir)
    ) == collect_sorted_rows(expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        *[(1, None), (9, ""), (2, " "), (8, "\t\n\v\f\r ")],
        *[(3, "a b"), (3, "a b"), (None, "a\nb"), (4, "a b"), (4, "a b ")],
        *[(7, long_text), (6, long_text), (None, long_text + ".")],
    ]
    docs_df = make_corpus(spark, rows)
    history = build_history_from_older_half(docs_df)
    assert collect_sorted_rows(
        build_duplicate_report(find_copies(docs_df, history))
    ) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (4, 4, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 2, 2, False),
        (9, 1, 2, False),
    ]
    with large_data_strategies(spark):
        deduplicated_df = drop_exact_duplicates(docs_df, history)
        assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
            make_corpus(spark, [rows[n] for n in (0, 2, 4, 7, 8, 10, 11)])
        )


def test_persisted_history_takes_precedence_over_new_batch(spark, tmp_path):
    existing_df = make_corpus(spark, [(50, "known"), (60, "known"), (70, "other")])
    DedupHistory.build(existing_df, str(tmp_path / "index"))
    batch_df = make_corpus(spark, [(1, "known"), (2, "new"), (3, "new")])
    duplicates = find_copies(
        batch_df, DedupHistory.load(existing_df, str(tmp_path / "index"))
    )
    assert collect_sorted_rows(
        build_duplicate_report(duplicates), "doc_id", "keep_id"
    ) == [(1, 50), (2, 2), (3, 2)]


def test_extending_history_does_not_reread_existing_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 4)
    existing_df = make_corpus(spark, [(100 + n, f"text {n}") for n in range(20)])
    batch_df = make_corpus(
        spark, [*((n, f"text {n}") for n in range(10, 30)), (None, None)]
    )
    DedupHistory.build(existing_df, f"{tmp_path}/first")
    unreadable_df = existing_df.selectExpr(
        "doc_id", "STRING(raise_error('read again')) AS text"
    )
    DedupHistory.load(unreadable_df, f"{tmp_path}/first").extended(
        batch_df, f"{tmp_path}/second"
    )
    history = DedupHistory.load(existing_df.union(batch_df), f"{tmp_path}/second")
    next_batch_df = make_corpus(
        spark, [*((200 + n, f"text {n}") for n in range(31)), (300, "")]
    )
    report_rows = collect_sorted_rows(
        build_duplicate_report(find_copies(next_batch_df, history)), "doc_id", "keep_id"
    )
    assert [keep_id for _, keep_id in report_rows] == [
        *range(100, 120),
        *range(20, 30),
        230,
        None,
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_DIGEST", "unhex(sha2(left(text, 1), 256)) AS digest"
    )
    docs_df = make_corpus(spark, enumerate(["aa", "ab", "aa", "ab", "ba", "bb", "bb"]))
    report_df = build_duplicate_report(
        find_copies(docs_df, build_history_from_older_half(docs_df))
    )
    expected = [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (3, 1, 2),
        (4, 4, 1),
        (5, 5, 2),
        (6, 5, 2),
    ]
    assert collect_sorted_rows(report_df, "doc_id", "keep_id", "group_size") == expected


def test_handles_empty_input_and_empty_history(spark):
    empty_df = make_corpus(spark, [])
    docs_df = make_corpus(spark, [(2, "a"), (1, "a")])
    history = build_history_from_older_half(empty_df)
    assert drop_exact_duplicates(empty_df, history).count() == 0
    assert collect_sorted_rows(drop_exact_duplicates(docs_df, history), "doc_id") == [
        (1,)
    ]
    assert (
        drop_exact_duplicates(
            make_corpus(spark, [(0, "a")]), history.extended(docs_df)
        ).count()
        == 0
    )
