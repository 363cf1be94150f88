"""Predefined corpus queries over the `documents` and `benchmark` tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from layerwise.llm.decontamination import flag_leaks
from layerwise.llm.documents import build_duplicate_report
from layerwise.llm.exact_dedup import find_copies, build_history_from_older_half
from layerwise.llm.language import identify_language, train_language_model
from layerwise.llm.near_dedup import find_near_copies
from layerwise.llm.pieces import Tokenizer, add_tokens
from layerwise.llm.repeats import remove_repeats
from layerwise.llm.sharding import write_shards
from layerwise.queries.tables import read_table
from layerwise.sources.scratch import scratch_folder

SHARD_COUNT = 40
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Hold out a third of the documents from training to measure the language model's accuracy.
IS_HELD_OUT_SQL = "crc32(BINARY(STRING(doc_id))) % 3 <=> 1"

# DuckDB reference query for `exact_dedup`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, using the corpus's older half as history."""
    docs = read_table(spark, data_dir, "documents")
    return build_duplicate_report(
        find_copies(docs, build_history_from_older_half(docs)),
        "lower(hex(digest)) AS text_sha256",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest."""
    path = f"{scratch_folder(spark, 'shards')}/documents"
    return write_shards(
        read_table(spark, data_dir, "documents"), path, SHARD_COUNT
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(BINARY(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to its text."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the retained document."""
    return build_duplicate_report(
        find_near_copies(read_table(spark, data_dir, "documents"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_leaks(docs, items)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({IS_HELD_OUT_SQL})"))
    predictions = identify_language(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT_SQL} AS held_out", "lang_pred", "score"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "BIGINT(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def tokenize_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and `round_trip` (true if lossless).

    The model defaults to `SENTENCEPIECE_MODEL_FILE` in the directory given by $TOKENIZER_DIR.
    """
    path = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )
    tokenizer = Tokenizer(docs.sparkSession, path.read_bytes())
    return add_tokens(docs, tokenizer).select(
        "doc_id", "token_ids", "n_tokens", "round_trip"
    )
