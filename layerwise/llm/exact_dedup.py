"""Exact deduplication against a corpus history, using a minimal perfect hash.

The distinct digests of historical documents are hash-partitioned into small shards. Each shard has
a perfect hash function whose slots store the full digest and the canonical document's key. A lookup
reads one slot and compares digests; candidate duplicates are then verified byte by byte against
their canonical text. Texts not found in the history are deduplicated against each other.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, size, xxhash64

from layerwise.llm.documents import (
    DOCUMENT_KEY_SQL,
    DOCUMENT_KEY_TYPE,
    keep_canonical_docs,
    semi_join_documents,
)
from layerwise.llm.perfect_hash import PerfectHash
from layerwise.llm.runtime import prepare_executors, stage, staged_result

SHARD_KEYS = 4096

# Collapse each run of ASCII whitespace to one space. Literal replace is much faster than a regex.
_WHITESPACE_TO_SPACES_SQL = reduce(
    "replace({}, '{}', ' ')".format, "\t\n\v\f\r", "coalesce(text, '')"
)
_NORMALISED_TEXT_SQL = f"IF(contains({_WHITESPACE_TO_SPACES_SQL}, '  '), regexp_replace({_WHITESPACE_TO_SPACES_SQL}, '  +', ' '), {_WHITESPACE_TO_SPACES_SQL})"
_DIGEST = f"unhex(sha2({_NORMALISED_TEXT_SQL}, 256)) AS digest"
_DIGEST_BYTES = 32
_SHARD_SCHEMA = f"""shard long, level_sizes array<long>, bits binary, digests binary,
    winners array<{DOCUMENT_KEY_TYPE}>"""


@dataclass(frozen=True)
class DedupHistory:
    """Historical documents and their persisted index, which has one row per shard."""

    docs: DataFrame
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Index `docs` and write the index to `path`.

        Without a path, the index is kept in the shared directory until the application ends.
        """
        return cls(
            docs, *_write_index(_select_canonical_by_digest(docs), docs.count(), path)
        )

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> Self:
        """Load the index that `build` wrote for these documents."""
        shards = docs.sparkSession.read.parquet(path)
        return cls(docs, shards, shards.agg(F.max("shard_count")).first()[0] or 1)

    def extended(self, docs: DataFrame, path: str | None = None) -> Self:
        """Return a new history that also indexes the incoming batch `docs`.

        Existing canonical documents take precedence regardless of id. Only the incoming texts are
        read; existing digests come from the index slots.
        """
        existing = self.shards.selectExpr(
            "digests", "posexplode(winners) AS (slot, winner)"
        )
        digest_sql = (
            f"substring(digests, slot * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES}) AS digest"
        )
        winners = (
            existing.selectExpr(digest_sql, "winner", "false AS is_new")
            .union(_select_canonical_by_digest(docs).selectExpr("*", "true AS is_new"))
            .groupBy("digest")
            .agg(min_by("winner", "is_new").alias("winner"))
        )
        count = (self.shards.agg(F.sum(size("winners"))).first()[0] or 0) + docs.count()
        return type(self)(
            _union_texts(self.docs, docs), *_write_index(winners, count, path)
        )

    def look_up(self, groups: DataFrame, count: int) -> DataFrame:
        """Replace `winner` with the historical canonical document for each indexed `digest`.

        `groups` must be unique by `digest` and have at most `count` rows.
        """
        prepare_executors(groups.sparkSession)
        # Salt the probes and replicate the shards when the batch is much larger than the history.
        num_salts = max(count // (self.shard_count * SHARD_KEYS), 1)
        probes = groups.selectExpr(
            f"pmod(xxhash64(digest), {self.shard_count}) AS shard",
            f"pmod(hash(digest), {num_salts}) AS lane",
            "*",
        )
        shards = self.shards.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
        )
        return (
            probes.groupBy("shard", "lane")
            .cogroup(shards.groupBy("shard", "lane"))
            .applyInArrow(
                _probe_shard,
                f"digest binary, winner {DOCUMENT_KEY_TYPE}, group_size long",
            )
        )


def build_history_from_older_half(docs: DataFrame) -> DedupHistory:
    """Bootstrap a history from the documents in the lower half of the corpus's id range.

    These have the smallest ids, so looking up the full corpus changes no canonical document.
    """
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return DedupHistory.build(
        docs.filter(col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2)
    )


@staged_result
def find_copies(docs: DataFrame, history: DedupHistory) -> DataFrame:
    """Return each `document` with its `digest`, canonical `winner` and `group_size` in `docs`.

    Texts are compared after collapsing runs of ASCII whitespace; null is treated as empty. The
    canonical document comes from the history if present, otherwise it has the smallest id (nulls
    last, ties broken by text hash). Rows with the same id and text form one document with multiple
    `copies`, all counted in `group_size`. Either corpus may be empty, and the two may overlap.
    """
    members = stage(
        docs.selectExpr(DOCUMENT_KEY_SQL, _DIGEST)
        .groupBy("document", "digest")
        .agg(F.count("*").alias("copies"))
    )
    groups = history.look_up(
        _select_canonical_by_key(members, "digest"), members.count()
    )
    candidates = stage(members.join(groups, "digest"))
    mismatches = stage(_find_text_mismatches(candidates, docs, history))
    return (
        candidates
        if mismatches.isEmpty()
        else _regroup_mismatches(candidates, mismatches.distinct())
    )


def drop_exact_duplicates(docs: DataFrame, history: DedupHistory) -> DataFrame:
    """Keep one row per canonical document from `find_copies`, preserving all columns."""
    return keep_canonical_docs(docs, find_copies(docs, history))


def _union_texts(docs: DataFrame, other_docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").union(other_docs.select("doc_id", "text"))


def _select_canonical_by_digest(docs: DataFrame) -> DataFrame:
    digests = docs.selectExpr(DOCUMENT_KEY_SQL, _DIGEST)
    return digests.groupBy("digest").agg(F.min("document").alias("winner"))


def _write_index(
    winners: DataFrame, count: int, path: str | None
) -> tuple[DataFrame, int]:
    """Write an index of at most `count` distinct digests; return the shards and the shard count."""
    prepare_executors(winners.sparkSession)
    shard_count = max(ceil(count / SHARD_KEYS), 1)
    shards = (
        winners.withColumn("shard", pmod(xxhash64("digest"), shard_count))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
        .withColumn("shard_count", lit(shard_count))
    )
    return stage(shards, path), shard_count


def _select_canonical_by_key(members: DataFrame, key: str) -> DataFrame:
    return members.groupBy(key).agg(
        F.min("document").alias("winner"), F.sum("copies").alias("group_size")
    )


def _find_text_mismatches(
    candidates: DataFrame, docs: DataFrame, history: DedupHistory
) -> DataFrame:
    """Return candidate duplicates whose normalised text does not match their canonical text.

    This happens on a digest collision, or when the canonical text is missing from the history.
    """
    duplicates = candidates.filter("document <> winner")
    doc_keys = duplicates.selectExpr(
        "explode(array(document, winner)) AS document"
    ).distinct()
    corpus = _union_texts(docs, history.docs)
    texts = stage(
        semi_join_documents(corpus, doc_keys).selectExpr(
            DOCUMENT_KEY_SQL, f"{_NORMALISED_TEXT_SQL} AS text"
        )
    )
    winner_texts = texts.withColumnRenamed("document", "winner")
    return duplicates.join(texts, "document").join(
        winner_texts, ["winner", "text"], "left_anti"
    )


def _regroup_mismatches(candidates: DataFrame, mismatches: DataFrame) -> DataFrame:
    columns = ["document", "digest", "copies", "winner"]
    regrouped = (
        mismatches.drop("winner")
        .join(stage(_select_canonical_by_key(mismatches, "text")), "text")
        .select(columns)
    )
    members = (
        candidates.join(mismatches, "document", "left_anti")
        .select(columns)
        .union(regrouped)
    )
    group_sizes = members.groupBy("winner").agg(F.sum("copies").alias("group_size"))
    return members.join(stage(group_sizes), "winner").select(candidates.columns)


def _keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _keys(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    winners = entries["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(keys)], _make_fields_nullable(winners)
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    winners = _make_fields_nullable(probes["winner"].combine_chunks())
    if len(shard) and len(probes):
        perfect_hash = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        )
        keys = _keys(b"".join(probes["digest"].to_pylist()))
        slots = perfect_hash.slots(keys).clip(min=0)
        is_match = (_keys(shard["digests"][0].as_py())[slots] == keys).all(axis=1)
        winners = pc.if_else(
            is_match,
            _make_fields_nullable(shard["winners"][0].values.take(slots)),
            winners,
        )
    return probes.select(["digest", "group_size"]).add_column(1, "winner", winners)


def _make_fields_nullable(structs: pa.StructArray) -> pa.StructArray:
    return pa.StructArray.from_arrays(structs.flatten(), structs.type.names)
