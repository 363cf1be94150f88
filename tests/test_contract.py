"""Tests for table contracts, their validation rules and their derived features."""

import math

import pytest

from layerwise import Banding, Field, Kind, TableContract
from layerwise.errors import SchemaError
from layerwise.lineage import REJECTION_REASON, ROW_NUMBER
from layerwise.operators.columns import normalise_names, require_columns
from layerwise.operators.features import add_features
from layerwise.operators.rules import (
    add_rejection_reasons,
    filter_missing_only,
    filter_rejected,
    filter_valid,
)
from layerwise.presets import EXAMINATIONS
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import DEFAULT_EXAM, make_exam, make_exam_table, collect_sorted_rows

RANGES = {
    "age": (18, 100),
    "trestbps": (50, 250),
    "chol": (50, 700),
    "thalach": (40, 250),
    "oldpeak": (0, 10),
}
MAX_CODES = dict(
    sex=1, cp=3, fbs=1, restecg=2, exang=1, slope=2, ca=4, thal=3, target=1
)


def test_rules_accept_boundary_values_and_report_exact_violations(spark):
    cases = [(make_exam(**{name: None}), f"missing_{name};") for name in DEFAULT_EXAM]
    limits = {name: (low, high, "out_of_range") for name, (low, high) in RANGES.items()}
    limits |= {name: (0, high, "invalid") for name, high in MAX_CODES.items()}
    for name, (low, high, violation) in limits.items():
        cases += [(make_exam(**{name: value}), "") for value in (low, high)]
        cases += [
            (make_exam(**{name: value}), f"{violation}_{name};")
            for value in (low - 1, high + 1)
        ]
    cases += [
        (make_exam(oldpeak=math.nan), "missing_oldpeak;"),
        (make_exam(oldpeak=math.inf), "out_of_range_oldpeak;"),
        (
            make_exam(age=101, ca=None, thal=7),
            "missing_ca;invalid_thal;out_of_range_age;",
        ),
    ]
    df = make_exam_table(spark, [row for row, _ in cases])
    rules = EXAMINATIONS.rules
    expected = [
        (row_number, reason) for row_number, (_, reason) in enumerate(cases, start=1)
    ]

    assert (
        collect_sorted_rows(
            add_rejection_reasons(df, rules), ROW_NUMBER, REJECTION_REASON
        )
        == expected
    )
    assert collect_sorted_rows(
        filter_rejected(df, rules), ROW_NUMBER, REJECTION_REASON
    ) == [row for row in expected if row[1]]
    assert collect_sorted_rows(filter_valid(df, rules), ROW_NUMBER) == [
        (n,) for n, reason in expected if not reason
    ]
    assert collect_sorted_rows(filter_missing_only(df, rules, "ca"), "age", "ca") == [
        (50, None)
    ]


def test_optional_column_allows_missing_but_rejects_invalid_values(spark):
    contract = TableContract(
        (Field("weight", Kind.REAL, bounds=(1, 300), required=False),)
    )
    df = create_small_dataframe(
        spark, enumerate([None, math.nan, 70.0, 0.5]), "id int, weight double"
    )
    assert collect_sorted_rows(filter_valid(df, contract.rules), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_rejected(df, contract.rules), REJECTION_REASON
    ) == [("out_of_range_weight;",)]


@pytest.mark.parametrize(
    "feature, bands",
    [
        (
            "age_group",
            {
                None: None,
                -1: None,
                0: "under_40",
                39: "under_40",
                39.5: "40_49",
                49: "40_49",
            }
            | {50: "50_59", 59: "50_59", 60: "60_69", 69: "60_69", 70: "70_plus"}
            | {120: "70_plus", 121: None, math.nan: None},
        ),
        (
            "blood_pressure_category",
            {
                119: "normal",
                120: "elevated",
                129: "elevated",
                130: "hypertension_stage_1",
            }
            | {139: "hypertension_stage_1", 140: "hypertension_stage_2"}
            | {179: "hypertension_stage_2", 180: "hypertensive_crisis", 301: None},
        ),
        (
            "cholesterol_category",
            {
                199: "desirable",
                200: "borderline_high",
                239: "borderline_high",
                240: "high",
            }
            | {1000: "high", 1001: None},
        ),
    ],
)
def test_band_upper_bounds_are_inclusive(spark, feature, bands):
    banding = EXAMINATIONS.feature(feature)
    df = create_small_dataframe(
        spark, [(value,) for value in bands], f"{banding.column} double"
    )
    assert [row[feature] for row in add_features(df, [banding]).collect()] == [
        *bands.values()
    ]


def test_flag_and_score_count_only_true_conditions(spark):
    rows = [
        make_exam(thalach=100, trestbps=139, chol=239),
        make_exam(thalach=99, trestbps=140, chol=240, fbs=1, exang=1),
        dict.fromkeys(DEFAULT_EXAM),
    ]
    features_df = add_features(make_exam_table(spark, rows), EXAMINATIONS.derived)
    scores = collect_sorted_rows(
        features_df, ROW_NUMBER, "low_max_heart_rate", "risk_factor_count"
    )
    assert scores == [(1, 0, 0), (2, 1, 4), (3, 0, 0)]


def test_normalises_column_names_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("1", "2")
    assert normalise_names(df.toDF(" Age ", "Visit  Note")).columns == [
        "age",
        "visit__note",
    ]
    with pytest.raises(SchemaError, match="chol"):
        normalise_names(df.toDF("chol", "Chol "))


def test_schema_error_lists_all_missing_columns(spark):
    df = make_exam_table(spark, []).drop("thal", "chol")
    with pytest.raises(SchemaError, match="absent: chol, thal$"):
        require_columns(df, EXAMINATIONS.columns)


def test_rejects_invalid_contract_definitions():
    with pytest.raises(ValueError, match="twice"):
        TableContract((Field("age"), Field("age")))
    with pytest.raises(ValueError, match="does not declare"):
        TableContract((Field("age"),), label="target")
    with pytest.raises(ValueError, match="dots"):
        TableContract((Field("a.b"),))
    with pytest.raises(ValueError, match="allows text"):
        Field("status", allowed=("open", "closed"))
    with pytest.raises(ValueError, match="rise"):
        Banding("group", "age", {"old": 120, "young": 39})
