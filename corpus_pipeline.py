"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages but
the last return a subset of their input rows with every column unchanged. No stage requires unique
or non-null ids, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from layerwise.llm.decontamination import drop_contaminated_docs
from layerwise.llm.exact_dedup import (
    drop_exact_duplicates,
    build_history_from_older_half,
)
from layerwise.llm.language import filter_by_language, train_language_model
from layerwise.llm.near_dedup import drop_near_duplicates
from layerwise.llm.queries import IS_HELD_OUT_SQL, tokenize_and_verify
from layerwise.llm.runtime import stage
from layerwise.queries.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match."""
    return filter_by_language(
        docs, train_language_model(docs.filter(f"NOT ({IS_HELD_OUT_SQL})"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences; keep one row with the smallest id."""
    return drop_exact_duplicates(docs, build_history_from_older_half(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def piece_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that its token ids decode to the original text."""
    return tokenize_and_verify(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_tokens", piece_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
