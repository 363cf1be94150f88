"""Group near-duplicate documents using Order MinHash, verified by banded alignment.

Groups are connected components of similar pairs. Every similar pair that shares a bucket ends up in
the same group, without enumerating all pairs in the bucket:

1. Documents with the same words are collapsed into one node.
2. Each node is aligned with the pivot (smallest document id) of each of its buckets. This links a
   cluster of near duplicates of any size in linear time.
3. Only buckets that still span multiple groups remain unresolved. Nodes in oversized buckets are
   rebucketed by their rarest shingles, which preserves all similar pairs and separates nodes that
   only share boilerplate.
4. The remaining buckets are split into bounded tiles, skipping pairs within the largest group. A
   lower bound on edit distance prunes cross-group pairs before alignment.
"""

from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from layerwise.llm.components import connected_components
from layerwise.llm.documents import (
    DOCUMENT_KEY_SQL,
    keep_canonical_docs,
    semi_join_documents,
)
from layerwise.llm.order_minhash import OrderMinHash
from layerwise.llm.runtime import (
    apply_sliced,
    join_aggregate_with_skew,
    map_rows,
    stage,
    staged_result,
    to_python_strings,
)
from layerwise.llm.words import split_words

# A tile compares two blocks of about this many nodes. Larger buckets are considered oversized.
BLOCK_NODES = 256


@staged_result
def find_near_copies(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each `document` with its near-duplicate group's canonical `winner` and `group_size`.

    Full texts are compared by their words, ignoring case and punctuation. Texts shorter than one
    shingle only match texts with the same words, and texts with no words only match identical
    texts; null is treated as empty. The canonical document has the smallest id (nulls last, ties
    broken by text hash). Rows with the same id and text form one document with multiple `copies`,
    all counted in `group_size`. Empty input returns no rows.
    """
    sketch_col = apply_sliced(
        lambda texts: _compute_sketches(texts, method),
        "text",
        "struct<digest: binary, buckets: array<long>>",
    )
    sketches = stage(
        docs.select(expr(DOCUMENT_KEY_SQL), sketch_col.alias("of")).select(
            "document", "of.*"
        )
    )
    # Node ids are arbitrary but stable once materialised, and do not affect the result.
    nodes = stage(
        sketches.groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            first("buckets").alias("buckets"),
            count("*").alias("rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    node_roots = reduce(
        _update_roots,
        _iter_duplicate_components(nodes, docs, method),
        nodes.selectExpr("*", "node AS root"),
    )
    groups = node_roots.groupBy("root").agg(
        F.min("document").alias("winner"), F.sum("rows").alias("group_size")
    )
    assignments = join_aggregate_with_skew(node_roots, groups, "root").select(
        "digest", "winner", "group_size"
    )
    doc_counts = sketches.groupBy("document", "digest").agg(count("*").alias("copies"))
    return doc_counts.join(assignments, "digest").drop("digest")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per group from `find_near_copies`, preserving all columns."""
    return keep_canonical_docs(docs, find_near_copies(docs, method))


def _iter_duplicate_components(
    nodes: DataFrame, docs: DataFrame, method: OrderMinHash
) -> Iterator[DataFrame]:
    """Yield the components from pivot matches, then the root merges from the remaining pairs."""
    entries = nodes.selectExpr(
        "node", "nvl(document.doc_id, 0) AS age", "explode(buckets) bucket"
    )
    pivots = entries.groupBy("bucket").agg(
        min_by("node", "age").alias("pivot"), count("*").alias("size")
    )
    members = stage(
        join_aggregate_with_skew(entries, pivots.filter("size > 1"), "bucket").drop(
            "age", "size"
        )
    )
    features = _compute_word_features(
        stage(nodes.drop("buckets").join(members, "node", "left_semi")), docs, method
    )

    members = members.filter("node <> pivot").selectExpr("*", "node AS root")
    edges = _verify_candidate_pairs(
        members.selectExpr("node", "pivot", "root", "pivot"), features, method
    )
    yield (roots := connected_components(edges))
    candidates = _find_remaining_candidates(
        _update_roots(members, roots), features, method
    )
    yield connected_components(_verify_candidate_pairs(candidates, features, method))


def _update_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.toDF("root", "new_root"), "root", "left")
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _verify_candidate_pairs(
    pairs: DataFrame, features: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the roots of similar pairs, given rows of (node, other node, root, other root)."""

    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *roots, words, other_words in rows:
            if method.are_similar(
                _unpack_word_hashes(words), _unpack_word_hashes(other_words)
            ):
                yield roots

    features = features.select("node", "words")
    pairs_with_words = (
        pairs.toDF("node", "other", "root", "other_root")
        .distinct()
        .join(features.toDF("other", "others"), "other")
        .join(features, "node")
        .select("root", "other_root", "words", "others")
    )
    return stage(map_rows(pairs_with_words, verify, "root long, other_root long"))


def _find_remaining_candidates(
    members: DataFrame, features: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return all cross-group pairs that share a bucket and could still be similar."""
    members = stage(_get_unresolved_bucket_members(members))
    oversized = members.filter(f"size > {BLOCK_NODES}")
    if not oversized.isEmpty():
        rebucketed = _bucket_by_rarest_shingles(
            oversized.select("node", "root").distinct(), features, method
        )
        small_bucket_members = members.filter(f"size <= {BLOCK_NODES}").select(
            rebucketed.columns
        )
        members = _get_unresolved_bucket_members(
            stage(small_bucket_members.union(rebucketed))
        )
    # An oversized bucket's largest group takes the last blocks, which need no mutual comparison.
    tiles_df = (
        members.join(features.drop("words"), "node")
        .selectExpr("*", f"IF(size > {BLOCK_NODES}, largest.size, 0) AS settled")
        .selectExpr(
            "*",
            f"ceil((size - settled) / {BLOCK_NODES}) AS open_blocks",
            f"ceil(settled / {BLOCK_NODES}) AS settled_blocks",
        )
        .selectExpr(
            "*",
            """IF(settled > 0 AND root = largest.root,
                open_blocks + pmod(hash(node), settled_blocks), pmod(hash(node), open_blocks)
            ) AS block""",
        )
        .selectExpr(
            "*", "open_blocks + IF(block < open_blocks, settled_blocks, 0) AS to_meet"
        )
        .selectExpr("*", "explode(sequence(0, to_meet - 1)) AS met")
        .groupBy("bucket", least("block", "met"), greatest("block", "met"))
        .agg(
            expr("any(block = met) AS is_diagonal"),
            expr("collect_list(struct(length, parity, node, root, block)) AS members"),
        )
    )
    return map_rows(
        tiles_df.select("is_diagonal", "members"),
        lambda tiles: (
            pair for tile in tiles for pair in _prefilter_tile_pairs(*tile, method)
        ),
        "node long, other long, root long, other_root long",
    )


def _get_unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-group buckets, with each bucket's `size` and `largest` group.

    Buckets with identical members are deduplicated.
    """
    members = members.select("bucket", "node", "root")
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("content"))
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "root")).alias("largest"),
            bit_xor("content").alias("content"),
        )
    )
    members = join_aggregate_with_skew(
        members, bucket_stats.filter("size > largest.size"), "bucket"
    )
    return members.selectExpr(
        "content AS bucket", "node", "root", "size", "largest"
    ).distinct()


def _bucket_by_rarest_shingles(
    nodes: DataFrame, features: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Apply a prefix filter: use each of a node's shingles as a `bucket`, except the most frequent.

    Similar texts share at least a `threshold` fraction of their shingles, so their rarest shared
    shingle is a bucket for both. A node that shares less than that with all other groups combined
    gets no bucket.
    """
    shingles_col = apply_sliced(
        lambda packed: [
            method.labelled_shingles(_unpack_word_hashes(words)).view(np.int64)
            for words in packed.to_pylist()
        ],
        "words",
        "array<long>",
    )
    shingles = stage(
        nodes.join(features, "node").select(
            "node", "root", "length", shingles_col.alias("all")
        )
    )
    shingles = shingles.selectExpr("node", "root", "length", "explode(all) AS shingle")
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(root) <> max(root) AS is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        join_aggregate_with_skew(shingles, shingle_stats.filter("is_shared"), "shingle")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= ceil(F.round(col("length") * method.threshold, 6)))
        .selectExpr("shingle AS bucket", "node", "root")
    )


def _prefilter_tile_pairs(
    is_diagonal: bool, members: list[dict], method: OrderMinHash
) -> Iterator[tuple]:
    """Yield a tile's cross-group pairs that pass the parity lower bound on edit distance.

    Each differing parity bit implies a shingle found in only one of the texts, and one edit
    removes at most two such shingles.
    """
    longer_members, width = [], 0
    for member in sorted(members, key=itemgetter("length", "node"), reverse=True):
        length, parity, node, root, block = member.values()
        while width > 8 * len(parity):
            width //= 2
            longer_members = [
                (bits >> width ^ bits % 2**width, *rest)
                for bits, *rest in longer_members
            ]
        node_bits, width = int.from_bytes(parity, "little"), 8 * len(parity)
        for other_bits, margin, other_node, other_root, other_block in longer_members:
            if other_root != root and (is_diagonal or other_block != block):
                if (node_bits ^ other_bits).bit_count() <= margin + length:
                    yield node, other_node, root, other_root
        longer_members.append(
            (node_bits, 2 * method.allowed_edits(length) - length, node, root, block)
        )


def _compute_word_features(
    nodes: DataFrame, docs: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return each node's packed word hashes (`words`), `length` in shingles and `parity` bits."""

    def extract_features(texts: pa.Array) -> list[tuple]:
        return [
            (
                words.tobytes(),
                len(words) - method.shingle_words + 1,
                method.parity(words),
            )
            for words in map(np.uint32, _hash_words(to_python_strings(texts)))
        ]

    features_col = apply_sliced(
        extract_features, "text", "struct<words: binary, length: int, parity: binary>"
    )
    return stage(
        semi_join_documents(docs.select("doc_id", "text"), nodes)
        .select(expr(DOCUMENT_KEY_SQL), features_col.alias("prepared"))
        .dropDuplicates(["document"])
        .join(nodes, "document")
        .select("node", "prepared.*")
    )


def _compute_sketches(texts: pa.Array, method: OrderMinHash) -> list[tuple]:
    strings = to_python_strings(texts)
    return [
        (
            xxh3_128_digest(words if len(words) else text),
            method.buckets(np.uint32(words)),
        )
        for text, words in zip(strings, _hash_words(strings))
    ]


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(words.hashes, words.bounds[1:-1])


def _unpack_word_hashes(packed_words: bytes) -> np.ndarray:
    return np.frombuffer(packed_words, np.uint32)
