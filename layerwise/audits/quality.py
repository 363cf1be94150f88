"""Data quality audits: rejected rows by rule, file, ingestion day and unparseable value.

The `typed` argument is a Bronze DataFrame after `coerce_numbers`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    isnull,
    row_number,
)

from layerwise.contract import Between, Kind, OneOf, Required, TableContract
from layerwise.functions.keys import utc_date
from layerwise.functions.numbers import lenient_integer, lenient_real
from layerwise.functions.sql import (
    isolate_codegen,
    count_true,
    literal,
    quoted,
    stack_rows,
)
from layerwise.lineage import INGESTED_AT, REJECTION_REASON, SOURCE_FILE, SOURCE_ORDER
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.columns import is_missing, nan_to_null
from layerwise.operators.dedup import COPY_COUNT, count_rows_by_key, keep_first
from layerwise.operators.rules import (
    violates_rule,
    violates_any_rule,
    filter_rejected,
    passes_all_rules,
)
from layerwise.sources.layers import create_small_dataframe


def count_rule_violations(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Count the rows, files and distinct records that violate each rule.

    `sole_cause_count` is the number of those records that violate no other rule.
    """
    file_keys = [REJECTION_REASON, SOURCE_FILE]
    record_keys = [REJECTION_REASON, *contract.columns]
    # One row per (reason, file), plus a null-file row per reason with its distinct record count.
    reason_counts_df = (
        filter_rejected(typed, contract.rules)
        .groupingSets([file_keys, record_keys], SOURCE_FILE, *record_keys)
        .agg(count("*").alias("rows"))
        .groupBy(*file_keys)
        .agg(
            F.sum("rows").alias("rows"), count_if(isnull(SOURCE_FILE)).alias("records")
        )
    )
    rule_counts_df = (
        reason_counts_df.selectExpr(
            "*", f"split(rtrim(';', {REJECTION_REASON}), ';') AS tags"
        )
        .selectExpr("*", "explode(tags) AS rule_tag")
        .groupBy("rule_tag")
        .agg(
            expr(f"sum(IF({SOURCE_FILE} IS NULL, rows, 0)) AS row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.sum("records").alias("record_count"),
            expr("sum(IF(size(tags) = 1, records, 0)) AS sole_cause_count"),
        )
    )
    tags = [(rule.tag,) for rule in contract.rules]
    all_rules_df = create_small_dataframe(typed.sparkSession, tags, "rule_tag string")
    return all_rules_df.join(rule_counts_df, "rule_tag", "left").fillna(0)


def score_files(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Return each file's row counts by outcome, missing cell count and most common rejection tag.

    A record counts as valid or rejected in the first file that contains it. All other occurrences
    count as duplicates.
    """
    missing_count = count_true(is_missing(typed, name) for name in contract.columns)
    bronze_counts_df = typed.groupBy(SOURCE_FILE).agg(
        count("*").alias("bronze_rows"), expr(f"sum({missing_count}) AS missing_cells")
    )
    deduped_df = keep_first(
        typed.select(*contract.columns, SOURCE_FILE), contract.fields, [SOURCE_FILE]
    )
    tag_counts = ", ".join(
        f"struct(-count_if({violates_rule(deduped_df, rule)}) AS rank, {literal(rule.tag)} AS tag)"
        for rule in contract.rules
    )
    validation_stats_df = deduped_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("kept_rows"),
        expr(f"count_if({passes_all_rules(deduped_df, contract.rules)}) AS valid_rows"),
        expr(f"array_min(array({tag_counts})).tag AS top_tag"),
    )
    return (
        bronze_counts_df.join(validation_stats_df, SOURCE_FILE, "left")
        .fillna(0)
        .selectExpr(
            *bronze_counts_df.columns,
            "bronze_rows - kept_rows AS duplicate_rows",
            "valid_rows",
            "kept_rows - valid_rows AS rejected_rows",
            "try_divide(kept_rows - valid_rows, kept_rows) AS rejected_share",
            "IF(kept_rows > valid_rows, top_tag, NULL) AS top_tag",
        )
    )


def follow_funnel_by_day(bronze: DataFrame, contract: TableContract) -> DataFrame:
    """Return row counts by outcome and the rolling 7-day rejection rate per UTC ingestion day."""
    dated_df = bronze.selectExpr(
        *map(quoted, contract.columns),
        *SOURCE_ORDER,
        f"{utc_date(INGESTED_AT)} AS ingestion_day",
    )
    deduped_df = keep_first(
        coerce_numbers(dated_df, contract), contract.fields, SOURCE_ORDER
    )
    # Union all Bronze rows (null is_valid) with the deduplicated rows and their validation result.
    daily_counts_df = (
        dated_df.selectExpr("ingestion_day", "BOOLEAN(NULL) AS is_valid")
        .union(
            deduped_df.selectExpr(
                "ingestion_day", passes_all_rules(deduped_df, contract.rules)
            )
        )
        .groupBy("ingestion_day")
        .agg(
            expr("count_if(is_valid IS NULL) AS bronze_rows"),
            expr("count_if(is_valid) AS valid_rows"),
            expr("count_if(NOT is_valid) AS rejected_rows"),
        )
    )
    same_day_counts = [
        expr(f"sum(IF(lag = 0, {name}, 0)) AS {name}")
        for name in daily_counts_df.columns[1:]
    ]
    rejection_rate = "try_divide(sum(rejected_rows), sum(valid_rows + rejected_rows))"
    return (
        daily_counts_df.selectExpr("*", "explode(sequence(0, 6)) AS lag")
        .groupBy(date_add("ingestion_day", "lag").alias("ingestion_day"))
        .agg(*same_day_counts, expr(f"{rejection_rate} AS rejected_share_7d"))
        .filter("bronze_rows > 0")
        .selectExpr(
            "ingestion_day",
            "bronze_rows",
            "bronze_rows - valid_rows - rejected_rows AS duplicate_rows",
            "valid_rows",
            "rejected_rows",
            "rejected_share_7d",
        )
    )


def rank_unreadable_texts(
    bronze: DataFrame, contract: TableContract, top: int = 10
) -> DataFrame:
    """Return the `top` most frequent unparseable raw values in each numeric column."""
    parsers = {Kind.INTEGER: lenient_integer, Kind.REAL: lenient_real}
    unparseable_exprs = {
        field.name: isolate_codegen(
            f"IF({parsers[field.kind](quoted(field.name))} IS NULL, {quoted(field.name)}, NULL)"
        )
        for field in contract.fields
        if field.kind in parsers
    }
    unpivot_pairs = [(literal(name), quoted(name)) for name in unparseable_exprs]
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("cell_count"), "raw_text"
    )
    return (
        bronze.selectExpr(
            SOURCE_FILE,
            *(f"{sql} AS {quoted(name)}" for name, sql in unparseable_exprs.items()),
        )
        .selectExpr(SOURCE_FILE, stack_rows(unpivot_pairs, "column_name", "raw_text"))
        .filter("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("cell_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
        )
        .withColumn("text_rank", row_number().over(frequency_window))
        .filter(col("text_rank") <= top)
        .select("column_name", "text_rank", "raw_text", "cell_count", "file_count")
    )


def count_lean_drops_by_step(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Count the rows that each lean cleaning step silently drops, and the rows remaining after it.

    Each row is attributed to the first step that drops it: duplicates, then missing values,
    out-of-range values and invalid codes.
    """
    record_counts_df = count_rows_by_key(
        nan_to_null(typed, contract.columns), contract.fields
    )
    rule_type_by_step = {
        "incomplete": Required,
        "out_of_range": Between,
        "wrong_code": OneOf,
    }
    when_clauses = " ".join(
        f"WHEN {violates_any_rule(record_counts_df, contract.rules, rule_type)} THEN '{step}'"
        for step, rule_type in rule_type_by_step.items()
    )
    drop_counts_df = record_counts_df.selectExpr(
        COPY_COUNT, f"CASE {when_clauses} END AS fault"
    ).selectExpr(
        f"coalesce(sum({COPY_COUNT}), 0) AS all_rows",
        f"coalesce(sum({COPY_COUNT} - 1), 0) AS duplicate",
        *(f"count_if(fault = '{step}') AS {step}" for step in rule_type_by_step),
    )
    steps = drop_counts_df.columns[1:]
    report_rows = [
        (
            str(step_number),
            literal(step),
            step,
            " - ".join(["all_rows", *steps[:step_number]]),
        )
        for step_number, step in enumerate(steps, start=1)
    ]
    return drop_counts_df.selectExpr(
        stack_rows(report_rows, "step_number", "step", "dropped_rows", "rows_left")
    )
