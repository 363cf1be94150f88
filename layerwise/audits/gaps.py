"""Match rows with exactly one missing value to known records and suggest imputations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from layerwise.contract import TableContract
from layerwise.functions.sql import array_literal, count_true, quoted
from layerwise.lineage import SOURCE_ORDER
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import is_missing
from layerwise.operators.joins import GroupTable, can_broadcast_keys
from layerwise.operators.rules import filter_valid
from layerwise.sources.scratch import stage


def match_incomplete_rows(
    typed: DataFrame, known_df: DataFrame, contract: TableContract
) -> DataFrame:
    """For each row missing exactly one value, count the known records matching its other columns.

    Known records are the distinct valid records of `known_df` and `typed`, all numeric. If exactly
    one matches, its value in the `missing_column` becomes the `suggested_value`.

    A known record matches a row if nulling one of its columns yields that row's values. Matching is
    thus an equi-join on those masked patterns, and row-candidate pairs are never materialized.
    """
    columns = contract.columns
    missing_flags = [is_missing(typed, name) for name in columns]
    incomplete_df = typed.filter(f"{count_true(missing_flags)} = 1").selectExpr(
        *SOURCE_ORDER,
        *map(quoted, columns),
        f"INT(array_position(array({', '.join(missing_flags)}), true)) - 1 AS gap",
    )
    incomplete_df = stage(coerce_numbers(incomplete_df, contract))
    valid_df = filter_valid(typed, contract.rules).select(*columns)
    valid_df = valid_df.union(filter_valid(known_df, contract.rules).select(*columns))
    candidates_df = _find_imputation_candidates(
        coerce_numbers(valid_df, contract), incomplete_df, columns
    )

    patterns_df = (
        incomplete_df.select(*columns)
        .unionByName(candidates_df, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            expr("count_if(filler IS NULL) AS rows"),
            expr("count(filler) AS match_count"),
            expr("IF(count(filler) = 1, min(filler), NULL) AS suggested_value"),
        )
        .filter("rows > 0")
    )
    return (
        GroupTable(patterns_df, columns, weight="rows")
        .attach_to(incomplete_df, spread=SOURCE_ORDER)
        .selectExpr(
            *SOURCE_ORDER,
            f"{array_literal(columns)}[gap] AS missing_column",
            "match_count",
            "suggested_value",
        )
    )


def _find_imputation_candidates(
    valid_df: DataFrame, incomplete_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return distinct candidate matches, each with one column nulled and its value in `filler`.

    A pattern's signature is the XOR of its column hashes, so one set of hashes yields all of a
    record's signatures. Patterns matching no incomplete row's signature are pruned before being built.
    """
    column_hashes = [
        f"IF({quoted(name)} IS NULL, 0L, xxhash64({index}, {quoted(name)}))"
        for index, name in enumerate(columns)
    ]
    row_hash_sql = " ^ ".join(column_hashes)
    signatures_df = incomplete_df.selectExpr(f"{row_hash_sql} AS signature").distinct()

    def explode_signatures(df: DataFrame) -> DataFrame:
        exploded_df = df.selectExpr(
            "*", f"posexplode(array({', '.join(column_hashes)})) AS (gap, cell)"
        )
        return exploded_df.selectExpr("*", "whole ^ cell AS signature")

    if can_broadcast_keys(incomplete_df):
        hashed_df = valid_df.selectExpr("*", f"{row_hash_sql} AS whole")
        candidates_df = explode_signatures(hashed_df).join(
            broadcast(signatures_df), "signature", "left_semi"
        )
    else:
        # Only hashes are shuffled once per column; values are joined to the matches afterwards.
        hashed_df = valid_df.distinct().selectExpr("*", f"{row_hash_sql} AS whole")
        matches_df = (
            explode_signatures(hashed_df)
            .join(signatures_df, "signature", "left_semi")
            .select("whole", "gap")
        )
        candidates_df = hashed_df.join(matches_df, "whole")

    values_sql = ", ".join(f"DOUBLE({quoted(name)})" for name in columns)
    masked_exprs = [
        f"IF(gap = {i}, NULL, {quoted(c)}) AS {quoted(c)}"
        for i, c in enumerate(columns)
    ]
    return candidates_df.selectExpr(
        *masked_exprs, f"array({values_sql})[gap] AS filler"
    ).distinct()
