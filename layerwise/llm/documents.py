"""Document keys, and helpers that join per-document results back to corpus rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json

from layerwise.operators.joins import broadcast_if_small

# The key combines the id with a text hash, so null or reused ids never conflate different texts.
# Keys sort by id, nulls last.
DOCUMENT_KEY_SQL = """named_struct(
    'unnamed', doc_id IS NULL, 'doc_id', BIGINT(doc_id), 'text_hash', xxhash64(text)
) AS document"""
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

_BROADCAST_BYTES_PER_KEY = 96


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose key is in the `document` column of the materialised `doc_keys` table."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in the `document` column of the materialised `doc_keys` table."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def keep_canonical_docs(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per duplicate group.

    `groups` maps each `document` to its row count (`copies`) and canonical document (`winner`).
    """
    unique_docs = anti_join_documents(
        docs, groups.filter("document <> winner OR copies > 1")
    )
    duplicate_keys = groups.filter("document = winner AND copies > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(to_json("row"))
    )
    deduplicated = (
        semi_join_documents(docs, duplicate_keys)
        .selectExpr(DOCUMENT_KEY_SQL, "struct(*) AS row")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def build_duplicate_report(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's `doc_id`, canonical id (`keep_id`), `group_size` and `kept` flag."""
    return groups.selectExpr(
        "document.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "document = winner AS kept",
        *extra_columns,
    )


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key, broadcasting small key sets to avoid shuffling the text."""
    keys = doc_keys.select("document")
    keys = broadcast_if_small(keys, keys.count() * _BROADCAST_BYTES_PER_KEY)
    return (
        docs.selectExpr(DOCUMENT_KEY_SQL, "struct(*) AS row")
        .join(keys, "document", how)
        .select("row.*")
    )
