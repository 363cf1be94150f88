"""Non-linear feature importance from a tuned random forest."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from layerwise.contract import Banding, TableContract
from layerwise.functions.keys import fingerprint
from layerwise.functions.sql import array_literal, quoted
from layerwise.sources.layers import create_small_dataframe
from layerwise.sources.scratch import cached

log = logging.getLogger(__name__)

_NUM_TREES = 16
# One in this many feature combinations is held out to tune the depth.
_HOLDOUT_MODULUS = 5
# Target rows per partition: the lower size applies to the first few partitions, then the upper.
_FEWEST_ROWS, _MOST_ROWS = 5_000, 2_000_000
_SCHEMA = """feature_rank int, feature_name string, is_derived boolean, importance double,
    max_depth int, held_out_brier_score double"""


def rank_features(
    gold_df: DataFrame, contract: TableContract, depths: Sequence[int] = (4, 7)
) -> DataFrame:
    """Rank the raw and derived features by impurity-based importance in the best forest.

    The best forest has the lowest Brier score on the holdout set. Duplicate records always fall in
    the same split. The result is empty unless the training set has both classes and the holdout
    set has at least one record.
    """
    exprs = _build_numeric_feature_sql(contract)
    examples = gold_df.selectExpr(
        f"array({', '.join(f'DOUBLE({sql})' for sql in exprs.values())}) AS features",
        f"DOUBLE({quoted(contract.label)}) AS label",
        f"pmod({fingerprint(contract.features)}, {_HOLDOUT_MODULUS}) = 0 AS is_held_out",
    )
    examples = _repartition_by_content(examples).withColumn(
        "features", array_to_vector("features")
    )
    with cached(examples):
        split_labels = {
            tuple(row)
            for row in examples.select("is_held_out", "label").distinct().collect()
        }
        if not split_labels > {(False, 0), (False, 1)}:
            return create_small_dataframe(gold_df.sparkSession, [], _SCHEMA)
        trials = {depth: _evaluate_depth(examples, depth) for depth in depths}
    depth, (score, model) = min(trials.items(), key=lambda trial: trial[1][0])

    importances = dict(
        zip(exprs, model.featureImportances.toArray().tolist(), strict=True)
    )
    ranking = [
        (rank, name, name not in contract.features, importances[name], depth, score)
        for rank, name in enumerate(
            sorted(exprs, key=importances.get, reverse=True), start=1
        )
    ]
    return create_small_dataframe(gold_df.sparkSession, ranking, _SCHEMA)


def _repartition_by_content(examples: DataFrame) -> DataFrame:
    """Partition and sort by row hash for reproducibility, since forests sample per partition."""
    row_count = examples.count()
    num_partitions = 1 + max(min(row_count // _FEWEST_ROWS, 7), row_count // _MOST_ROWS)
    row_hash = xxhash64("features", "label")
    return examples.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


def _build_numeric_feature_sql(contract: TableContract) -> dict[str, str]:
    """Return a numeric SQL expression per feature. Bands are ordered, so use ordinal encoding."""
    exprs = {name: quoted(name) for name in contract.features}
    for feature in contract.derived:
        exprs[feature.name] = quoted(feature.name)
        if isinstance(feature, Banding):
            labels = array_literal(feature.upper_edges)
            exprs[feature.name] = f"array_position({labels}, {quoted(feature.name)})"
    return exprs


def _evaluate_depth(
    examples: DataFrame, depth: int
) -> tuple[float, RandomForestClassificationModel]:
    classifier = RandomForestClassifier(numTrees=_NUM_TREES, maxDepth=depth, seed=0)
    model = classifier.fit(examples.filter("NOT is_held_out"))
    error = vector_to_array("probability")[1] - col("label")
    score = (
        model.transform(examples.filter("is_held_out")).agg(avg(error**2)).first()[0]
    )
    log.info("A forest of depth %d has a held-out Brier score of %.4f", depth, score)
    return score, model
