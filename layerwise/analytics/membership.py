"""A Bloom filter stored as a table, to cheaply identify new records that cannot be duplicates.

Each key sets a few bits in one 64-bit word (a register-blocked filter; Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). Each row stores a block of many words, so
the filter stays compact when broadcast. It is built with an aggregation and probed with an
equi-join, so it does not have to fit in the memory of a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit

from layerwise.functions.keys import fingerprint
from layerwise.functions.sql import quoted
from layerwise.operators.joins import broadcast_if_small

# Two bytes per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_WORDS_PER_BLOCK = 256
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK + 96


def build_bloom_filter(known_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys in `known_df`, with one `words` array per `block`."""
    word_count = (
        known_df.count() // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1
    ) * _WORDS_PER_BLOCK
    return (
        _add_bit_positions(known_df, keys, word_count)
        .select("_word", "_mask")
        .union(known_df.sparkSession.range(word_count).withColumn("_mask", lit(0)))
        .groupBy("_word")
        .agg(bit_or("_mask").alias("bits"))
        .groupBy(expr(f"_word DIV {_WORDS_PER_BLOCK} AS block"))
        .agg(expr("sort_array(collect_list(struct(_word, bits))).bits AS words"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Add `maybe_known`, which has no false negatives. Key types must match those at build time.

    A higher approximate `row_count` raises the size threshold for broadcasting the filter.
    """
    block_count = bloom_filter.count()
    blocks_df = bloom_filter.selectExpr("block AS _block", "words AS _words")
    all_bits_set = f"(_words[INT(_word % {_WORDS_PER_BLOCK})] & _mask) = _mask"
    return (
        _add_bit_positions(df, keys, block_count * _WORDS_PER_BLOCK)
        .selectExpr("*", f"_word DIV {_WORDS_PER_BLOCK} AS _block")
        .join(
            broadcast_if_small(blocks_df, block_count * _BYTES_PER_BLOCK, row_count),
            "_block",
        )
        .selectExpr(*map(quoted, df.columns), f"{all_bits_set} AS maybe_known")
    )


def _add_bit_positions(
    df: DataFrame, keys: Sequence[str], word_count: int
) -> DataFrame:
    bit_masks = [
        f"shiftleft(1L, INT(shiftright(_bits, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    ]
    return (
        df.selectExpr("*", f"{fingerprint(keys)} AS _hash")
        .selectExpr(
            "*", f"pmod(_hash, {word_count}L) AS _word", "xxhash64(_hash) AS _bits"
        )
        .selectExpr("*", f"{' | '.join(bit_masks)} AS _mask")
    )
