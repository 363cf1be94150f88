"""Test models and multivariate statistics against NumPy reference implementations."""

import logging
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from layerwise.analytics.multivariate import (
    add_principal_components,
    compute_pairwise_correlations,
    find_outliers,
)
from layerwise.lineage import SOURCE_ORDER
from layerwise.models import clusters, logistic
from layerwise.models.evaluation import area_under_roc
from layerwise.models.forest import rank_features
from layerwise.models.imputation import impute_measure
from layerwise.operators.features import add_features
from layerwise.presets import EXAMINATIONS
from layerwise.queries import predictions, statistics
from layerwise.queries.statements import load_statement
from layerwise.queries.tables import read_analysis_records
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import (
    make_exam,
    make_exam_table,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

FEATURES = EXAMINATIONS.features
MEASURES = EXAMINATIONS.measures


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data(request):
    """Return a data directory with its valid Silver rows and typed rows, in source order."""
    data_dir = request.getfixturevalue(request.param)

    def load_rows(part_name):
        reason_sql = load_statement("parts/reason")
        source_sql = load_statement(f"parts/{part_name}")
        query = f"SELECT *, {reason_sql} AS reason FROM {source_sql}"
        return run_sql(
            data_dir, f"{query} ORDER BY {', '.join(SOURCE_ORDER)}"
        ).to_pandas()

    return SimpleNamespace(
        folder=data_dir, silver=load_rows("valid_silver"), typed=load_rows("typed_rows")
    )


def get_aligned_values(expected_pdf, result_df, *columns):
    """Assert that the result has exactly the expected row keys and return `columns` as a matrix."""
    rows = collect_sorted_rows(result_df, *SOURCE_ORDER, *columns)
    assert [row[:2] for row in rows] == [
        *expected_pdf[[*SOURCE_ORDER]].itertuples(index=False)
    ]
    return np.array([row[2:] for row in rows], dtype=float).reshape(
        len(rows), len(columns)
    )


def standardise(pdf, reference_pdf):
    return (
        (pdf - reference_pdf.mean()) / reference_pdf.std().replace(0, np.inf)
    ).to_numpy(dtype=float)


def with_intercept(matrix):
    return np.column_stack([np.asarray(matrix, dtype=float), np.ones(len(matrix))])


def fit_by_newton(train_pdf):
    x = with_intercept(standardise(train_pdf[FEATURES], train_pdf[FEATURES]))
    penalty = np.diag([0.001] * len(FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_pdf.target.to_numpy()) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)
    return weights


def predict(pdf, train_pdf):
    x = with_intercept(standardise(pdf[FEATURES], train_pdf[FEATURES]))
    return 1 / (1 + np.exp(-x @ fit_by_newton(train_pdf)))


def pairwise_auc(scores, labels):
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def test_odds_ratios_match_l2_regularised_fit(spark, data):
    expected = dict(zip([*FEATURES, "intercept"], np.exp(fit_by_newton(data.silver))))
    actual = dict(predictions.diagnosis_odds_ratios(spark, data.folder).collect())
    assert actual == pytest.approx(expected, rel=1e-6)


def test_constant_real_feature_has_no_effect_after_repartition(spark):
    rows = [
        make_exam(age=20 + n % 71, oldpeak=0.1, target=int(n % 71 > n % 50))
        for n in range(333)
    ]
    exams_df = make_exam_table(spark, rows).repartition(7)
    odds_ratios = dict(logistic.compute_odds_ratios(exams_df, EXAMINATIONS).collect())
    assert odds_ratios["oldpeak"] == 1 and odds_ratios["age"] > 2


def test_stored_model_scores_rows_missing_only_the_label(spark, data):
    unlabelled_pdf = data.typed[data.typed.reason == "missing_target;"]
    scored_df = predictions.diagnosis_score_unlabelled(spark, data.folder)
    actual = get_aligned_values(unlabelled_pdf, scored_df, "probability")[:, 0]
    assert len(actual) and actual == pytest.approx(
        predict(unlabelled_pdf, data.silver), abs=1e-6
    )


def test_cross_validation_returns_out_of_fold_predictions(spark, data, caplog):
    with caplog.at_level(logging.INFO, logger="layerwise"):
        scored_df = predictions.diagnosis_cross_validation(spark, data.folder)
    folds, actual = get_aligned_values(data.silver, scored_df, "fold", "probability").T
    assert data.silver.assign(fold=folds).groupby(FEATURES).fold.nunique().max() == 1
    assert set(folds) == set(range(5))
    for fold in range(5):
        expected = predict(data.silver[folds == fold], data.silver[folds != fold])
        assert actual[folds == fold] == pytest.approx(expected, abs=0.02)
    assert caplog.text.count("Area under the ROC curve") == 6


@pytest.mark.parametrize("step", [1 / 8, 1e-6])
def test_auc_is_exact_and_counts_ties_as_half(spark, step):
    rng = np.random.default_rng(0)
    folds = rng.integers(0, 2, 300)
    levels = rng.integers(0, 9, 300)
    labels = (rng.random(300) < levels / 8).astype(int)
    scores = levels * step
    rows = [*zip(folds, scores, labels)]
    scored_df = create_small_dataframe(
        spark, rows, "fold int, probability double, label int"
    )
    expected = {
        str(f): pairwise_auc(scores[folds == f], labels[folds == f]) for f in (0, 1)
    }
    expected["all"] = pairwise_auc(scores, labels)
    assert dict(area_under_roc(scored_df, "label", "fold").collect()) == pytest.approx(
        expected
    )


def test_random_forest_detects_nonlinear_relationship(spark):
    samples = np.random.default_rng(0).integers([60, 100, 20], [240, 400, 90], (600, 3))
    rows = [
        make_exam(thalach=t, chol=c, age=a, target=int(105 < t < 195))
        for t, c, a in samples
    ]
    gold_df = add_features(make_exam_table(spark, rows), EXAMINATIONS.derived)
    ranking = rank_features(gold_df, EXAMINATIONS).collect()
    assert (ranking[0].feature_rank, ranking[0].feature_name) == (1, "thalach")
    assert ranking[0].held_out_brier_score < 0.1


def test_random_forest_beats_chance_on_held_out_records(spark, sample_dir):
    ranking = predictions.diagnosis_feature_importance(spark, sample_dir).collect()
    assert len(ranking) == 18 and sum(row.is_derived for row in ranking) == 5
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].held_out_brier_score < 0.22


def test_random_forest_is_independent_of_input_partitioning(spark, sample_dir):
    gold_df = read_analysis_records(spark, sample_dir)
    ranking_4_df, ranking_8_df = (
        rank_features(gold_df.repartition(n), EXAMINATIONS, depths=[4]) for n in (4, 8)
    )
    assert collect_sorted_rows(ranking_4_df) == collect_sorted_rows(ranking_8_df)


def test_imputation_matches_least_squares_estimate(spark, data):
    predictors = [name for name in FEATURES if name != "chol"]
    weights, *_ = np.linalg.lstsq(
        with_intercept(data.silver[predictors]), data.silver.chol
    )
    missing_chol_pdf = data.typed[data.typed.reason == "missing_chol;"]
    imputed_df = predictions.cholesterol_imputation(spark, data.folder)
    actual = get_aligned_values(missing_chol_pdf, imputed_df, "estimated_chol")[:, 0]
    expected = np.clip(with_intercept(missing_chol_pdf[predictors]) @ weights, 50, 700)
    assert len(actual) and actual == pytest.approx(expected)


def test_imputed_values_are_clipped_to_valid_range(spark):
    train_df = make_exam_table(
        spark, [make_exam(age=50, chol=200), make_exam(age=51, chol=300)]
    )
    missing_chol_df = make_exam_table(
        spark, [make_exam(age=age, chol=None) for age in (18, 52, 100)]
    )
    imputed_df = impute_measure(missing_chol_df, train_df, EXAMINATIONS, "chol")
    assert [row.estimated_chol for row in imputed_df.collect()] == pytest.approx(
        [50, 400, 700]
    )


def test_principal_components_match_svd(spark, data):
    points = standardise(data.silver[FEATURES], data.silver[FEATURES])
    axes = np.linalg.svd(points, full_matrices=False).Vh[:3]
    axes *= np.sign(axes[range(3), np.abs(axes).argmax(axis=1)])[:, None]
    scored_df = statistics.feature_principal_components(spark, data.folder)
    actual = get_aligned_values(data.silver, scored_df, "pc1", "pc2", "pc3")
    assert actual == pytest.approx(points @ axes.T, abs=1e-8)


def test_outliers_are_rows_above_mahalanobis_threshold(spark, data):
    centred = (data.silver[MEASURES] - data.silver[MEASURES].mean()).to_numpy()
    distances = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
    outliers_df = statistics.multivariate_outliers(spark, data.folder)
    actual = get_aligned_values(
        data.silver[distances > 20.5], outliers_df, "squared_distance"
    )[:, 0]
    assert actual == pytest.approx(distances[distances > 20.5])


def test_kmeans_converges_to_low_cost_and_is_deterministic(spark, data):
    points = standardise(data.silver[MEASURES], data.silver[MEASURES])

    def compute_squared_distances(labels):
        return np.stack(
            [((points - points[labels == c].mean(0)) ** 2).sum(1) for c in set(labels)]
        )

    def compute_reference_cost(seed):
        labels = np.random.default_rng(seed).integers(0, 4, len(points))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=0)
        return compute_squared_distances(labels).min(axis=0).sum()

    clustered_df = predictions.patient_clusters(spark, data.folder)
    labels, distances = get_aligned_values(
        data.silver, clustered_df, "cluster_id", "squared_distance"
    ).T
    labels = labels.astype(int)
    assert set(labels) == {0, 1, 2, 3}
    assert distances == pytest.approx(
        compute_squared_distances(labels)[labels, range(len(points))]
    )
    assert (compute_squared_distances(labels).argmin(axis=0) == labels).mean() >= 0.99
    assert distances.sum() <= 1.05 * min(map(compute_reference_cost, range(10)))

    reordered_df = spark.createDataFrame(
        data.silver[[*SOURCE_ORDER, *MEASURES]][::-1]
    ).repartition(3)
    reclustered_df = clusters.cluster_records(reordered_df, MEASURES, SOURCE_ORDER, 4)
    assert (
        get_aligned_values(data.silver, reclustered_df, "cluster_id")[:, 0] == labels
    ).all()


def test_extreme_outliers_form_their_own_cluster(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id < 3, 1e6, id % 7) AS x", "id % 100 AS y"
    )
    clustered_df = clusters.cluster_records(df, ["x", "y"], ["id"], 4)
    assert min(
        collect_sorted_rows(clustered_df.groupBy("cluster_id").count(), "count")
    ) == (3,)


def test_rare_points_among_duplicates_form_separate_clusters(spark):
    df = make_exam_table(
        spark,
        [make_exam(oldpeak=0.1)] * 300 + [make_exam(age=age) for age in (20, 80, 81)],
    )
    clustered_df = clusters.cluster_records(df, MEASURES, SOURCE_ORDER, 4)
    assert len(set(collect_sorted_rows(clustered_df, "cluster_id"))) == 4
    assert max(collect_sorted_rows(clustered_df, "squared_distance")) == pytest.approx(
        (0,), abs=1e-12
    )


def test_kmeans_iteration_does_not_explode_points_per_restart(
    spark, capsys, monkeypatch
):
    points_df = spark.range(400).selectExpr(
        "id", "id % 2 * 100 + id % 7 AS x", "id % 2 AS y"
    )
    plans = []
    original_collect = type(points_df).collect

    def explain_and_collect(df):
        plans.append(physical_plan(df, capsys))
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", explain_and_collect)
    clustered_df = clusters.cluster_records(points_df, ["x", "y"], ["id"], 2)
    assert len(plans) > 4 and not any("Generate" in plan for plan in plans)
    assert set(collect_sorted_rows(clustered_df, "y", "cluster_id")) in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_kmeans_assigns_ties_to_first_centroid_and_reseeds_empty_cluster(spark):
    points_df = create_small_dataframe(
        spark, [(0.0, 1), (1.0, 2), (2.0, 3)], "x double, draw long"
    )
    run = clusters._KMeansRun(
        centres=[[0.0], [9.0], [2.0]], previous=[[0.0], [1.0], [2.0]]
    )
    cluster_stats = clusters._compute_cluster_stats(points_df, ["x"], {0: run}, 3)
    actual = [
        (stats.id, stats.size, stats.moved, stats.cost, stats.mean)
        for stats in cluster_stats
    ]
    assert actual == [(0, 2, 1, 1, [0.5]), (2, 1, 0, 0, [2])]
    run.advance(cluster_stats, 3)
    assert run.centres == [[0], [2], [1]]


def test_spearman_correlation_handles_wide_value_ranges(spark):
    samples = np.random.default_rng(0).integers(-9, 9, (60, 3)).cumsum(axis=1) * [
        1,
        10**9,
        1,
    ]
    pdf = pd.DataFrame(samples, columns=["narrow", "wide", "real"]).astype(
        {"real": float}
    )
    expected = pdf.rank().corr()
    for a, b, _, spearman in compute_pairwise_correlations(
        spark.createDataFrame(pdf), [*pdf]
    ).collect():
        assert spearman == pytest.approx(expected[a][b])


def test_constant_and_collinear_columns_have_defined_results(spark):
    samples = np.random.default_rng(0).integers(60, 100, (20, 3))
    rows = [
        make_exam(age=a, trestbps=b, chol=a + b, thalach=c, oldpeak=c % 7 / 10)
        for a, b, c in samples
    ]
    exams_df = make_exam_table(spark, rows)
    assert find_outliers(exams_df, MEASURES, limit=0).count() == 0
    assert collect_sorted_rows(
        compute_pairwise_correlations(exams_df, ["age", "sex"])
    ) == [("age", "sex", None, None)]
    assert logistic.compute_odds_ratios(exams_df, EXAMINATIONS).count() == 0
    scored_df = logistic.cross_validate(exams_df, EXAMINATIONS)
    assert all(0 < row.probability <= 1 for row in scored_df.collect())

    single_row_df = make_exam_table(spark, [make_exam()])
    assert collect_sorted_rows(
        add_principal_components(single_row_df, FEATURES, 1), "pc1"
    ) == [(0,)]
    assert (
        clusters.cluster_records(single_row_df, MEASURES, SOURCE_ORDER, 4)
        .first()
        .cluster_id
        == 0
    )
