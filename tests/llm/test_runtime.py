"""Tests for shared corpus job utilities: batch slicing, skew joins and staged intermediate tables."""

from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from layerwise.llm import runtime
from layerwise.llm.documents import build_duplicate_report
from layerwise.llm.near_dedup import find_near_copies
from layerwise.session import default_settings
from tests.helpers import large_data_strategies, collect_sorted_rows
from tests.llm.corpora import make_corpus, random_text, replace_words


def test_batches_are_processed_in_bounded_slices(spark):
    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "IF(id % 9 = 0, NULL, repeat('x', 1000)) AS text"
    )
    slice_bytes = runtime.apply_sliced(
        lambda batch_slice: [batch_slice.nbytes] * len(batch_slice), "text", "long"
    )
    assert (
        runtime.SLICE_SIZE / 2
        < texts_df.agg(F.max(slice_bytes)).first()[0]
        < 1.1 * runtime.SLICE_SIZE
    )


def test_skew_join_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS x", "least(id % 900, 600) key"
    )
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with large_data_strategies(spark), default_settings(spark, skew_settings):
        joined_df = runtime.join_aggregate_with_skew(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("x"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 15_000


def test_job_recovers_from_shuffle_loss_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def write_after_shuffle_loss(writer, *args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_shuffle_loss)
    runtime.prepare_executors(spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    docs_df = make_corpus(
        spark,
        enumerate(
            [
                random_text(0, 99),
                random_text(1, 99),
                replace_words(random_text(0, 99), 50),
            ]
        ),
    )
    report_df = build_duplicate_report(find_near_copies(docs_df))
    assert collect_sorted_rows(report_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
