"""Shuffle a table into training shards in two passes, using only built-in Spark functions.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniformly
random permutation of all rows, which is split into equal-sized shards.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, pmod, row_number, xxhash64

from layerwise.functions.sql import quoted
from layerwise.llm.runtime import stage
from layerwise.operators.joins import estimate_row_bytes
from layerwise.operators.ordering import add_running_totals
from layerwise.sources.scratch import scratch_scope

# Limits the size of each bucket's permutation arrays, even when rows are very small.
BUCKET_ROWS = 2**15

# A row is displaced at most about ln(bucket size) times; 64 moves has a probability below 1e-20.
_MOVES = 64


def write_shards(
    rows: DataFrame,
    path: str,
    shard_count: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write `rows` in random order to a new Parquet directory at `path` and read them back.

    Adds the partition column `shard` and `slot`, a consecutive zero-based index within the shard,
    replacing any columns with those names. Shard sizes differ by at most one, so small inputs may
    leave some shards empty. The order depends only on the row values, `seed` and `bucket_bytes`.
    Nulls and empty or long texts get no special treatment, duplicate rows are preserved, and empty
    input produces an empty directory.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    rows = rows.drop("shard", "slot")
    with scratch_scope():
        bucketed, bucket_sizes = _assign_random_buckets(rows, seed, bucket_bytes)
        buckets = add_fisher_yates_permutation(
            add_running_totals(bucket_sizes, "size", ["bucket"]), seed
        )
        bucket_window = Window.partitionBy("bucket").orderBy("draw", "tie_break")
        shuffled = (
            bucketed.withColumn("arrival", row_number().over(bucket_window) - 1)
            .join(buckets.hint("merge"), "bucket")
            .selectExpr("row", "total", "below + places[arrival] AS place")
            .selectExpr("*", f"INT(place * {shard_count} DIV total) AS shard")
            .selectExpr(
                "row.*",
                "shard",
                f"place - (shard * total + {shard_count - 1}) DIV {shard_count} AS slot",
            )
        )
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    output_df = rows.sparkSession.read.schema(shuffled.schema).parquet(path)
    return output_df.select(*map(quoted, shuffled.columns))


def add_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places`, the positions of each `bucket`'s `size` rows after a Fisher-Yates shuffle.

    Step i swaps position i with a random position in [0, i]. SQL arrays are immutable, so each row
    is traced through the swaps to avoid copying the array every time. A row first moves to its own
    step's swap target, then to position j whenever a later step j targets its current position.
    """
    swap_targets_sql = f"""transform(sequence(0, INT(size) - 1),
        step -> INT(pmod(xxhash64({seed}L, bucket, step), step + 1)))"""
    placements_sql = """sort_array(flatten(transform(draws, (drawn, step) -> array(
        named_struct('place', step, 'step', step, 'is_new', false),
        named_struct('place', drawn, 'step', step, 'is_new', true)))))"""
    # The step that overwrites each placement: displaced rows first, then newly inserted rows.
    next_steps_sql = """sort_array(transform(landings, (landing, index) -> named_struct(
        'is_new', landing.is_new, 'step', landing.step, 'next',
        IF(get(landings, index + 1).place = landing.place, get(landings, index + 1).step, NULL)
    ))).next"""
    final_positions_sql = f"""transform(draws, (drawn, step) -> IF(ended_by[INT(size) + step] IS NULL, drawn,
        aggregate(sequence(1, {_MOVES}), ended_by[INT(size) + step],
            (place, move) -> coalesce(ended_by[place], place),
            place -> IF(ended_by[place] IS NULL, place, raise_error('Choose another seed.')))))"""
    return (
        buckets.repartition("bucket")
        .withColumn("draws", expr(swap_targets_sql))
        .withColumn("landings", expr(placements_sql))
        .withColumn("ended_by", expr(next_steps_sql))
        .withColumn("places", expr(final_positions_sql))
        .drop("draws", "landings", "ended_by")
    )


def _assign_random_buckets(
    rows: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each `row` a `bucket` and compute each bucket's `size` without another input scan."""
    hashed = _add_shuffle_hashes(rows, seed)
    hash_stats = stage(
        hashed.groupBy("draw", "tie_break").agg(
            count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    row_count, byte_count, max_copies = hash_stats.agg(
        F.sum("copies"), F.sum("bytes"), F.max("copies")
    ).first()
    bucket_count = (
        ceil(max(byte_count / bucket_bytes, row_count / BUCKET_ROWS))
        if row_count
        else 1
    )
    if row_count and max_copies > 1:
        # Duplicate rows share a hash, so rehash them to avoid skewing a single bucket.
        deduplicated = hashed.groupBy("draw", "tie_break").agg(
            first("row").alias("row"), count("*").alias("copies")
        )
        hashed = _explode_and_rehash_duplicates(deduplicated)
        hash_stats = _explode_and_rehash_duplicates(hash_stats)
    bucket = pmod("draw", bucket_count).alias("bucket")
    return hashed.select("*", bucket), hash_stats.groupBy(bucket).agg(
        count("*").alias("size")
    )


def _add_shuffle_hashes(rows: DataFrame, seed: int) -> DataFrame:
    value_exprs = [
        (
            f"to_json({quoted(name)})"
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in rows.dtypes
    ]
    # Spark's hash ignores nulls and nested value boundaries, so also hash a string encoding them.
    structure_exprs = [
        f"STRING({quoted(name)})" if "<" in dtype else f"{quoted(name)} IS NULL"
        for name, dtype in rows.dtypes
    ]
    hash_args = ", ".join(
        [*value_exprs, f"to_json(struct({', '.join(structure_exprs)}))"]
    )
    return rows.selectExpr(
        "struct(*) AS row",
        f"xxhash64({seed}L, {hash_args}) AS draw",
        f"xxhash64(~({seed}L), {hash_args}) AS tie_break",
        f"{estimate_row_bytes(rows)} AS bytes",
    )


def _explode_and_rehash_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and rehash each copy, spreading big groups over partitions."""
    return (
        deduplicated.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {BUCKET_ROWS})) AS run"
        )
        .repartition("draw", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {BUCKET_ROWS}, copies) - 1)) AS copy",
        )
        .withColumn("draw", xxhash64("draw", "copy"))
    )
