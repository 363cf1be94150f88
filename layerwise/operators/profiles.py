"""Table-level profiling and summary reports. Each is a single aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerwise.contract import TableContract
from layerwise.functions.numbers import round_hundredths_half_even
from layerwise.functions.sql import literal, quoted, stack_rows
from layerwise.operators.columns import is_missing
from layerwise.operators.dedup import COPY_COUNT, count_rows_by_key
from layerwise.operators.rules import passes_all_rules


def profile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per layer and column, with its data type, null count and the layer's size."""
    return reduce(
        DataFrame.union, (_profile_layer(name, df) for name, df in layers.items())
    )


def _profile_layer(layer: str, df: DataFrame) -> DataFrame:
    non_null_counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    columns = [
        (str(position), literal(name), literal(sql_type))
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.selectExpr("count(*) AS row_count", f"array({non_null_counts}) AS filled")
        .selectExpr(
            "*", stack_rows(columns, "column_position", "column_name", "data_type")
        )
        .selectExpr(
            f"{literal(layer)} AS layer",
            "column_position",
            "column_name",
            "data_type",
            "row_count",
            f"{len(columns)} AS column_count",
            "row_count - element_at(filled, column_position) AS null_count",
        )
    )


def profile_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing values in each column, and add a `total` row."""
    counts = {name: f"missing[{index}]" for index, name in enumerate(columns)}
    report_rows = [*counts.items(), ("total", " + ".join(counts.values()))]
    missing_counts = ", ".join(f"count_if({is_missing(df, name)})" for name in columns)
    return df.selectExpr(f"array({missing_counts}) AS missing").selectExpr(
        stack_rows(
            ((literal(name), count) for name, count in report_rows),
            "column_name",
            "missing_count",
        )
    )


def funnel(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Return one row that breaks the input row count down into duplicate, valid and rejected."""
    records = count_rows_by_key(typed, contract.fields)
    return records.selectExpr(*funnel_aggregates(records, contract))


def funnel_aggregates(records: DataFrame, contract: TableContract) -> list[str]:
    """Return the aggregate expressions for `funnel`, over distinct records with a `COPY_COUNT`."""
    valid_count = f"count_if({passes_all_rules(records, contract.rules)})"
    return [
        f"coalesce(sum({COPY_COUNT}), 0) AS bronze_rows",
        f"coalesce(sum({COPY_COUNT}), 0) - count(*) AS duplicate_rows",
        f"{valid_count} AS valid_rows",
        f"count(*) - {valid_count} AS rejected_rows",
    ]


def summarise_long(gold: DataFrame, contract: TableContract) -> DataFrame:
    """Return the summary report as rows of `metric` and `value`; means are rounded half to even."""
    return unpivot_metrics(compute_metrics(gold, contract))


def compute_metrics(
    gold: DataFrame, contract: TableContract, *groups: str
) -> DataFrame:
    """Compute the summary metrics as columns, with one row per group."""
    metrics = {
        "number_of_records": "count(*)",
        "number_of_features": str(len(contract.features)),
    }
    if contract.label:
        for value in (0, 1):
            has_value = f"{quoted(contract.label)} = {value}"
            metrics[f"{contract.label}_{value}_count"] = f"count_if({has_value})"
    for metric, mean in mean_aggregates(contract).items():
        metrics[metric] = round_hundredths_half_even(mean)
    columns = (expr(f"DOUBLE({sql})").alias(metric) for metric, sql in metrics.items())
    return gold.groupBy(*groups).agg(*columns)


def unpivot_metrics(metrics: DataFrame, *groups: str) -> DataFrame:
    """Unpivot the output of `compute_metrics` into rows of `metric` and `value`."""
    report_rows = [
        (literal(name), quoted(name)) for name in metrics.columns if name not in groups
    ]
    return metrics.selectExpr(*groups, stack_rows(report_rows, "metric", "value"))


def mean_aggregates(contract: TableContract) -> dict[str, str]:
    """Return the SQL expressions for the summary report's means, keyed by metric name."""
    return _positive_percentage(contract) | _averages(contract)


def summarise_wide(gold: DataFrame, contract: TableContract) -> DataFrame:
    """Return the summary as one row; means are rounded half up, and null for empty input."""
    means = _averages(contract) | _positive_percentage(contract)
    return gold.selectExpr(
        "count(*) AS number_of_records",
        *(f"round({mean}, 2) AS {quoted(metric)}" for metric, mean in means.items()),
    )


def _averages(contract: TableContract) -> dict[str, str]:
    return {
        metric: f"avg({quoted(column)})" for metric, column in contract.averages.items()
    }


def _positive_percentage(contract: TableContract) -> dict[str, str]:
    if not contract.label:
        return {}
    return {f"{contract.label}_1_percentage": f"avg({quoted(contract.label)}) * 100"}
