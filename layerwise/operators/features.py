"""Derived columns: bands, flags and scores."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from layerwise.contract import Banding, Score
from layerwise.functions.sql import literal, quoted, stack_rows
from layerwise.operators.joins import apply_join_hint


def add_features(df: DataFrame, features: Iterable[Banding | Score]) -> DataFrame:
    """Add the derived features in one projection. Also works on unvalidated rows."""
    return df.selectExpr(
        "*",
        *(f"{feature.expression} AS {quoted(feature.name)}" for feature in features),
    )


def melt(
    df: DataFrame, columns: Sequence[str], var_name: str, *id_cols: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, column name (`var_name`) and a double `value`."""
    name_value_pairs = [
        (literal(column), f"DOUBLE({quoted(column)})") for column in columns
    ]
    return df.selectExpr(
        *map(quoted, id_cols), stack_rows(name_value_pairs, var_name, "value")
    )


def count_by_band_table(
    df: DataFrame, bands: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Count the total and positive rows for each band in the `bands` table.

    A band covers the values of its `column_name` in (`lower_edge`, `upper_edge`]; a null or NaN
    edge is unbounded. Bands may overlap. Rows are pre-aggregated by value, so the range join only
    processes distinct values.
    """
    names_df = (
        bands.filter(col("column_name").isin(*columns)).select("column_name").distinct()
    )
    banded_columns = [row.column_name for row in names_df.collect()] or columns[:1]
    value_counts = (
        melt(df, sorted(banded_columns), "column_name", label)
        .groupBy("column_name", "value")
        .agg(count("*").alias("records"), count_if(col(label) == 1).alias("positives"))
    )
    band_counts = (
        value_counts.join(apply_join_hint(bands), "column_name")
        .filter("(value > nanvl(lower_edge, NULL)) IS NOT FALSE")
        .filter("(value <= nanvl(upper_edge, NULL)) IS NOT FALSE")
        .groupBy("band_id")
        .agg(F.sum("records").alias("records"), F.sum("positives").alias("positives"))
    )
    return bands.join(band_counts, "band_id", "left").selectExpr(
        "band_id",
        "scheme",
        "band_name",
        "coalesce(records, 0) AS record_count",
        "coalesce(positives, 0) AS positive_count",
        "positives / records AS positive_share",
    )
