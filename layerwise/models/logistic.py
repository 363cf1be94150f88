"""Logistic regression of a contract's label on its standardised features."""

import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from layerwise.contract import TableContract
from layerwise.functions.keys import fingerprint
from layerwise.functions.sql import literal, quoted
from layerwise.sources.layers import create_small_dataframe

# L2 regularisation: loss = mean log loss + REG_PARAM / 2 * sum of squared standardised weights.
REG_PARAM = 0.001


def fit_model(df: DataFrame, contract: TableContract) -> PipelineModel | None:
    """Fit a standardisation and regression pipeline. Return None unless both classes occur."""
    label = quoted(contract.label)
    features = list(map(quoted, contract.features))
    has_both_classes, *feature_stats = df.selectExpr(
        f"min({label}) < max({label})",
        *(f"struct(avg({x}), stddev({x}), min({x}) = max({x}))" for x in features),
    ).first()
    if not has_both_classes:
        return None
    standardised = {}
    for index, (mean, stddev, is_constant) in enumerate(feature_stats):
        scale = 0.0 if is_constant else 1 / stddev
        centred = f"{features[index]} - {literal(mean)}"
        standardised[f"_standard_{index}"] = f"({centred}) * {literal(scale)}"
    columns = ", ".join(f"{sql} AS {name}" for name, sql in standardised.items())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(standardised), outputCol="_features"),
    ]
    train_df = _add_feature_vector(df, standardised.values())
    return PipelineModel(
        [
            *feature_stages,
            _build_logistic_regression(contract, tolerance=1e-12).fit(train_df),
        ]
    )


def compute_odds_ratios(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return each feature's odds ratio per standard deviation, and the odds at the means."""
    terms = []
    if model := fit_model(df, contract):
        lr_model = model.stages[-1]
        weights = dict(
            zip(contract.features, lr_model.coefficients.toArray(), strict=True)
        )
        weights["intercept"] = lr_model.intercept
        terms = [(term, math.exp(weight)) for term, weight in weights.items()]
    return create_small_dataframe(
        df.sparkSession, terms, "term string, odds_ratio double"
    )


def train_and_save_model(
    df: DataFrame, contract: TableContract, model_path: str
) -> bool:
    """Train and save a model to a new path. Return False without saving if a class is missing."""
    model = fit_model(df, contract)
    if model:
        model.save(model_path)
    return model is not None


def score_with_saved_model(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's positive-class `probability`. Features must not be missing."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("_probabilities")[1].alias("probability")
    )


def cross_validate(
    df: DataFrame, contract: TableContract, num_folds: int = 5
) -> DataFrame:
    """Add each record's `fold` and its out-of-fold predicted `probability`.

    Folds are assigned by a hash of the features, so the assignment is deterministic and duplicates
    of a record cannot leak into its training data.
    """
    folds_df = df.selectExpr(
        "*", f"INT(pmod({fingerprint(contract.features)}, {num_folds})) AS fold"
    )
    count_exprs = count("*").alias("rows"), F.sum(contract.label).alias("positives")
    fold_counts = folds_df.groupBy("fold").agg(*count_exprs).collect()
    assembled_df = _add_feature_vector(folds_df, map(quoted, contract.features))

    def fit_out_of_fold(fold: int) -> str:
        row_count = sum(other.rows for other in fold_counts if other.fold != fold)
        positives = sum(other.positives for other in fold_counts if other.fold != fold)
        if positives in (
            0,
            row_count,
        ):  # Fitting needs both classes; use the smoothed base rate
            return literal((positives + 1) / (row_count + 2))
        model = _build_logistic_regression(contract, tolerance=1e-5).fit(
            assembled_df.filter(f"fold <> {fold}")
        )
        weights = zip(model.coefficients.toArray(), contract.features, strict=True)
        margin = " + ".join(
            f"{literal(weight)} * {quoted(name)}" for weight, name in weights
        )
        return f"1 / (1 + exp(-({literal(model.intercept)} + {margin})))"

    with ThreadPoolExecutor(num_folds) as pool:
        thread_target = inheritable_thread_target(df.sparkSession)(fit_out_of_fold)
        probability_exprs = list(pool.map(thread_target, range(num_folds)))
    when_clauses = " ".join(
        f"WHEN {fold} THEN {sql}" for fold, sql in enumerate(probability_exprs)
    )
    return folds_df.selectExpr("*", f"CASE fold {when_clauses} END AS probability")


def _add_feature_vector(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    doubles = ", ".join(f"DOUBLE({sql})" for sql in feature_exprs)
    return df.withColumn("_features", array_to_vector(expr(f"array({doubles})")))


def _build_logistic_regression(
    contract: TableContract, tolerance: float
) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="_features",
        labelCol=contract.label,
        probabilityCol="_probabilities",
        regParam=REG_PARAM,
        tol=tolerance,
        maxIter=300,
    )
