"""Tests for shuffling rows into shards."""

from collections import Counter

import numpy as np
import pytest

from layerwise.llm import queries, sharding
from layerwise.llm.sharding import add_fisher_yates_permutation, write_shards
from tests.helpers import collect_sorted_rows, run_sql
from tests.llm.corpora import make_corpus, random_text


def assert_shards_balanced_and_contiguous(sharded_df, shard_count):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(shard_count) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(shard_count)]) <= 1


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets_df = spark.sql(
        "SELECT id AS bucket, IF(id = 0, 5000, id) AS size FROM range(40)"
    )
    swap_indices_expr = "transform(sequence(0, INT(size) - 1), i -> pmod(xxhash64(3L, bucket, i), i + 1))"
    for positions, swap_indices in (
        add_fisher_yates_permutation(buckets_df, 3)
        .selectExpr("places", swap_indices_expr)
        .collect()
    ):
        order = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            order[i], order[j] = order[j], order[i]
        assert positions == np.argsort(order).tolist()


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.sql("SELECT id AS bucket, 4L AS size FROM range(12000)")
    counts = [
        row[1]
        for row in add_fisher_yates_permutation(buckets_df, 0)
        .groupBy("places")
        .count()
        .collect()
    ]
    assert len(counts) == 24 and 420 < min(counts) <= max(counts) < 580


def test_order_depends_on_seed_but_not_partitioning(spark, tmp_path):
    def get_shuffled_ids(num_partitions, seed):
        df = spark.range(0, 3000, 1, num_partitions)
        path = str(tmp_path / f"{num_partitions}-{seed}")
        sharded_df = write_shards(df, path, 7, seed=seed, bucket_bytes=5000)
        assert_shards_balanced_and_contiguous(sharded_df, 7)
        return [
            row[2] for row in collect_sorted_rows(sharded_df, "shard", "slot", "id")
        ]

    order = get_shuffled_ids(1, seed=0)
    assert sorted(order) == list(range(3000))
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.06
    assert order == get_shuffled_ids(5, seed=0) != get_shuffled_ids(5, seed=-1)


def test_preserves_edge_case_rows_and_distributes_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 16)
    rows = [
        (None, None),
        (1, ""),
        (1, None),
        (2, random_text(0, 200_000)),
        *[(3, "same")] * 200,
    ]
    docs_df = make_corpus(spark, [*rows, *((n, "other") for n in range(4, 204))])
    docs_df = docs_df.selectExpr(
        "*", "map(1, doc_id) AS `a.map`", "'old' AS shard", "'old' AS slot"
    )
    sharded_df = write_shards(docs_df, str(tmp_path / "shards"), 4)
    assert_shards_balanced_and_contiguous(sharded_df, 4)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert (
        min(
            Counter(
                collect_sorted_rows(sharded_df.filter("doc_id = 3"), "shard")
            ).values()
        )
        > 30
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = write_shards(spark.range(count), str(tmp_path / "shards"), 40)
    assert sharded_df.count() == count
    assert_shards_balanced_and_contiguous(sharded_df, 40)


def test_shuffled_shards_query_lists_every_document(spark, sample_dir):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    assert_shards_balanced_and_contiguous(manifest_df, queries.SHARD_COUNT)
    expected = run_sql(sample_dir, "SELECT doc_id, strlen(text) + 16 FROM documents")
    assert collect_sorted_rows(manifest_df, "doc_id", "size") == collect_sorted_rows(
        expected
    )
