"""Correlations, principal component analysis (PCA) and outlier detection.

Spark aggregates the records into a covariance matrix with one row per column. Parameters derived
from that matrix are inlined into SQL expressions, so scoring the records is a plain projection.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from layerwise.analytics.distributions import (
    MEASURE,
    add_cumulative_counts,
    count_values,
    join_value_counts,
)
from layerwise.analytics.moments import Moments, compute_moments
from layerwise.functions.sql import array_literal, literal, quoted
from layerwise.operators.joins import GroupTable
from layerwise.sources.layers import create_small_dataframe

# Maximum number of integer-column ranks to inline in the plan as literals. Other ranks are joined.
MAX_INDEXED_VALUES = 4096

# Magnitudes below these tolerances are treated as floating-point noise.
_ZERO_TOLERANCE = 1e-9
_SINGULARITY_TOLERANCE = 1e-12


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair; null if either is constant."""
    value_moments = compute_moments(df, columns)
    rank_moments = compute_moments(
        _add_average_ranks(df, columns), [f"{name}_rank" for name in columns]
    )
    pairs = [
        (
            columns[i],
            columns[j],
            _correlation(value_moments, i, j),
            _correlation(rank_moments, i, j),
        )
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, pearson double, spearman double"
    return create_small_dataframe(df.sparkSession, pairs, schema)


def _add_average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_rank`, assigning tied values their average rank."""
    ranks_df = add_cumulative_counts(count_values(df, columns)).selectExpr(
        "* EXCEPT (below, total)", "below + (frequency + 1) / 2 AS rank"
    )
    rank_lookup = GroupTable(ranks_df, [MEASURE, "value"], weight="frequency")
    rank_exprs = _build_rank_lookup_sql(df, rank_lookup.rows)
    result_df = df
    for name in columns:
        if name not in rank_exprs:
            result_df = join_value_counts(
                result_df, name, rank_lookup, spread=df.columns
            )
            result_df = result_df.withColumnRenamed("rank", f"{name}_rank")
    return result_df.withColumns(
        {f"{name}_rank": expr(sql) for name, sql in rank_exprs.items()}
    )


def _build_rank_lookup_sql(df: DataFrame, ranks_df: DataFrame) -> dict[str, str]:
    """Build SQL that looks up ranks in an array literal, for integer columns with a small range."""
    integer_cols = [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
    rows = ranks_df.filter(col(MEASURE).isin(integer_cols)).take(MAX_INDEXED_VALUES + 1)
    if len(rows) > MAX_INDEXED_VALUES:
        return {}
    ranks_by_column = defaultdict(dict)
    for row in rows:
        ranks_by_column[row[MEASURE]][int(row.value)] = row.rank
    rank_exprs = {}
    for name, ranks in ranks_by_column.items():
        if max(ranks) - min(ranks) < MAX_INDEXED_VALUES:
            array_sql = array_literal(
                ranks.get(v, 0.0) for v in range(min(ranks), max(ranks) + 1)
            )
            rank_exprs[name] = f"get({array_sql}, INT({quoted(name)} - {min(ranks)}))"
    return rank_exprs


def _correlation(moments: Moments, i: int, j: int) -> float | None:
    if not moments.deviations[[i, j]].all():
        return None
    value = float(np.clip(moments.correlation[i, j], -1, 1))
    return value if abs(value) >= _ZERO_TOLERANCE else 0.0


def add_principal_components(
    df: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Add the principal component scores `pc1`, `pc2`, ... of the standardised columns.

    Each component's sign is chosen so that its largest-magnitude loading (first on ties) is positive.
    """
    moments = compute_moments(df, columns)
    _, eigenvectors = np.linalg.eigh(moments.correlation)
    score_exprs = []
    for number, component in enumerate(eigenvectors.T[::-1][:count], start=1):
        magnitudes = np.abs(component)
        sign = np.sign(
            component[np.argmax(magnitudes > magnitudes.max() - _ZERO_TOLERANCE)]
        )
        score_exprs.append(f"{moments.projection(sign * component)} AS pc{number}")
    return df.selectExpr("*", *score_exprs)


def find_outliers(df: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    """Return rows whose squared Mahalanobis distance, added as `squared_distance`, exceeds `limit`.

    The result is empty if the covariance matrix is singular.
    """
    moments = compute_moments(df, columns)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    if moments.count <= len(columns) or eigenvalues[0] < _SINGULARITY_TOLERANCE:
        return df.selectExpr("*", "DOUBLE(NULL) AS squared_distance").filter("false")
    squared_terms = [
        f"pow({moments.projection(axis)}, 2)"
        for axis in (eigenvectors / np.sqrt(eigenvalues)).T
    ]
    scored_df = df.selectExpr("*", f"{' + '.join(squared_terms)} AS squared_distance")
    return scored_df.filter(f"squared_distance > {literal(limit)}")
