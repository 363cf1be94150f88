"""Single-pass means and covariances of many columns, returned as small NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from layerwise.functions.sql import literal, quoted
from layerwise.session import default_settings

# The sums for 13 columns already exceed Spark's default whole-stage codegen limit of 100 fields.
_WIDE_CODEGEN_SETTINGS = {"spark.sql.codegen.maxFields": "256"}


@dataclass(frozen=True)
class Moments:
    """The count, means and sample covariance matrix of `columns`. Undefined statistics are 0."""

    columns: Sequence[str]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    @property
    def scales(self) -> np.ndarray:
        """The scale factors (1 / stddev) that standardise centred columns; 0 for constant ones."""
        std_devs = self.deviations
        return np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, i.e. the covariance matrix of the standardised columns."""
        return self.covariance * np.outer(self.scales, self.scales)

    def standardised(self) -> list[str]:
        """Build a SQL expression for each column's z-score."""
        return [
            f"(({quoted(name)} - {literal(mean)}) * {literal(scale)})"
            for name, mean, scale in zip(
                self.columns, self.means, self.scales, strict=True
            )
        ]

    def projection(self, weights: Sequence[float]) -> str:
        """Build SQL for the weighted sum of the z-scores. Zero-weight columns are not read."""
        terms = zip(weights, self.standardised(), strict=True)
        products = [
            f"{literal(float(weight))} * {z_score}"
            for weight, z_score in terms
            if weight
        ]
        return f"({' + '.join(products) or '0D'})"


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments from sums of the columns and their products. Values must not be missing.

    Values are shifted by an arbitrary record before summing, which avoids catastrophic cancellation
    and gives a constant column a variance of exactly 0.
    """
    n_cols = len(columns)
    values_df = df.selectExpr(
        *(f"DOUBLE({quoted(c)}) AS x{i}" for i, c in enumerate(columns))
    )
    offsets = values_df.first()
    if offsets is None:
        return Moments(columns, 0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    pairs = list(combinations_with_replacement(range(n_cols), 2))
    shifted_df = values_df.selectExpr(
        *(f"x{i} - {literal(offsets[i])} AS x{i}" for i in range(n_cols))
    )
    with default_settings(df.sparkSession, _WIDE_CODEGEN_SETTINGS):
        count, sums, products = shifted_df.selectExpr(
            "count(*)",
            f"array({', '.join(f'sum(x{i})' for i in range(n_cols))}) AS sums",
            f"array({', '.join(f'sum(x{i} * x{j})' for i, j in pairs)}) AS products",
        ).first()
    scatter = np.zeros((n_cols, n_cols))
    for (i, j), product in zip(pairs, products, strict=True):
        scatter[i, j] = scatter[j, i] = product - sums[i] * sums[j] / count
    means = np.array(offsets) + np.array(sums) / count
    return Moments(columns, count, means, scatter / max(count - 1, 1))
