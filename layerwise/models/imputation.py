"""Regression imputation of a missing measure from a record's other features."""

import numpy as np
from pyspark.sql import DataFrame

from layerwise.analytics.moments import compute_moments
from layerwise.contract import TableContract
from layerwise.functions.sql import literal, quoted


def impute_measure(
    df: DataFrame, train_df: DataFrame, contract: TableContract, measure: str
) -> DataFrame:
    """Add `estimated_<measure>`, a least-squares fit on the other features, clipped to its bounds.

    The normal equations need only the covariances of the complete records in `train_df`, which are
    computed in one pass. The estimate is null if there are no training records.
    """
    predictors = [name for name in contract.features if name != measure]
    moments = compute_moments(train_df, [*predictors, measure])
    estimate_sql = "DOUBLE(NULL)"
    if moments.count:
        correlation = moments.correlation
        weights, *_ = np.linalg.lstsq(
            correlation[:-1, :-1], correlation[:-1, -1], rcond=1e-12
        )
        offset = moments.projection([*weights * moments.deviations[-1], 0])
        low, high = contract.bounds(measure)
        prediction_sql = f"{literal(moments.means[-1])} + {offset}"
        estimate_sql = (
            f"least(greatest({prediction_sql}, {literal(low)}), {literal(high)})"
        )
    return df.selectExpr("*", f"{estimate_sql} AS {quoted(f'estimated_{measure}')}")
