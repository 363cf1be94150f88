"""Tests that check audit and statistics queries against hand-computed results on small datasets."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from layerwise.lineage import RESEND_ID, ROW_NUMBER
from layerwise.queries import audits, increments, refreshes, statistics, steps, streams
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import (
    HEADER,
    NOON,
    assert_same_rows,
    csv_line,
    make_exam,
    make_exam_table,
    collect_sorted_rows,
)

DAY_6, DAY_7 = (NOON + timedelta(days=days) for days in (6, 7))
DELIVERED_ROWS = [
    make_exam(file="a", row=1),
    make_exam(file="a", row=2),
    make_exam(file="a", row=3, chol=None),
    make_exam(file="b", row=1, at=DAY_6),
    make_exam(file="b", row=2, at=DAY_6, target=0),
    make_exam(file="c", row=1, at=DAY_7, target=None),
]
RESENT_ROWS = [
    make_exam(file="a", row=1, at=DAY_7, age=40),
    make_exam(file="b", row=2, at=DAY_7, sex=2),
]
STORED_ROWS = [
    make_exam(sex=1, chol=100, target=1, thal=1),
    make_exam(sex=1, chol=300, target=1, thal=1),
    make_exam(sex=1, chol=300, target=0, thal=1),
    make_exam(sex=0, chol=400, target=0, thal=1),
]
FILES = {
    "commas": [HEADER, csv_line(), csv_line(age="60.0"), csv_line(age="60.0")],
    "too long": [HEADER, csv_line(age=70) + ",1"],
}
OTHER_TABLES = {
    "quality_rules": (
        [
            (1, "own", "chol", "required", None, 0, 0),
            (2, "own", "target", "domain", [1], 0, 0),
        ],
        """rule_id long, rule_set string, column_name string, rule_kind string,
        allowed_values array<long>, min_value double, max_value double""",
    ),
    "band_edges": (
        [(1, "own", "chol", "middle", 100, 300), (2, "own", "chol", "huge", 400, None)],
        """band_id long, scheme string, column_name string, band_name string,
        lower_edge double, upper_edge double""",
    ),
    "orders": (
        [
            (9, 1, "F", 100_000, NOON),
            (5, 1, "O", 300_001, NOON),
            (7, None, "P", 5, NOON),
        ],
        """o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp""",
    ),
    "lineitem": (
        [
            (1, 1, "a"),
            (1, 1, "a"),
            (1, 1, "b"),
            (1, 2, "a"),
            (2, None, "c"),
            (2, None, "c"),
        ],
        "l_orderkey long, l_linenumber int, l_comment string",
    ),
    "gold_candidates": ([], "patient_record_id long"),
    "landing_lines": (
        [
            (name, n, line)
            for name, lines in FILES.items()
            for n, line in enumerate(lines)
        ],
        "file_name string, line_number long, line_text string",
    ),
}

# Maps each query to (filter condition, columns to compare, expected rows).
EXAMPLES = {
    audits.daily_quality_trend: (
        "true",
        "*",
        [
            (date(2025, 1, 15), 3, 1, 1, 1, 1 / 2),
            (date(2025, 1, 21), 2, 1, 1, 0, 1 / 3),
            (date(2025, 1, 22), 1, 0, 0, 1, 1 / 2),
        ],
    ),
    audits.file_quality_scorecard: (
        "true",
        "*",
        [
            ("a", 3, 1, 1, 1, 1, 0.5, "missing_chol"),
            ("b", 2, 0, 1, 1, 0, 0.0, None),
            ("c", 1, 1, 0, 0, 1, 1.0, "missing_target"),
        ],
    ),
    audits.row_disposition: (
        "_source_file <> 'c'",
        "*",
        [
            ("a", 1, "valid", "a", 1, 1),
            ("a", 2, "duplicate", "a", 1, 1),
            ("a", 3, "rejected", "a", 3, None),
            ("b", 1, "duplicate", "a", 1, 1),
            ("b", 2, "valid", "b", 2, 2),
        ],
    ),
    audits.duplicate_groups: (
        "true",
        "kept_file kept_row_number removed_rows file_count last_ingested",
        [("a", 1, 2, 2, DAY_6)],
    ),
    audits.file_overlap: ("true", "*", [("b", "a", 1, 0.5)]),
    audits.redelivery_families: (
        "true",
        "*",
        [("a", "a", 2, 5), ("b", "a", 2, 5), ("c", "c", 1, 1)],
    ),
    audits.label_conflicts: (
        "true",
        "target_0_rows target_1_rows file_count",
        [(1, 3, 2)],
    ),
    audits.incomplete_record_matches: (
        "true",
        "*",
        [("a", 3, "chol", 1, 200.0), ("c", 1, "target", 2, None)],
    ),
    audits.path_reconciliation: (
        "true",
        "age found_by first_file line_count",
        [(60, "audited", "commas", 2), (70, "lean", "too long", 1)],
    ),
    increments.silver_change_set: (
        "true",
        "change_type age target old_file old_row_number new_file new_row_number",
        [
            ("delete", 50, 0, "b", 2, None, None),
            ("insert", 40, 1, None, None, "a", 1),
            ("move", 50, 1, "a", 1, "a", 2),
        ],
    ),
    statistics.file_measure_drift: (
        "_source_file = 'a' AND measure_name IN ('age', 'chol')",
        "*",
        [("a", "age", 2, 50.0, 50.0, 0.0), ("a", "chol", 2, 200.0, 275.0, 0.75)],
    ),
    statistics.category_association: (
        "feature_name IN ('cp', 'sex')",
        "*",
        [("cp", 1, 0.0, 0.0), ("sex", 2, 4 / 3, math.sqrt(1 / 3))],
    ),
    statistics.peer_percentile_ranks: (
        "true",
        f"{ROW_NUMBER} peer_count trestbps_rank chol_rank",
        [(1, 3, 1.0, 1 / 3), (2, 3, 1.0, 1.0), (3, 3, 1.0, 1.0), (4, 1, 1.0, 1.0)],
    ),
    statistics.risk_score_thresholds: (
        "age_group = 'all' AND threshold < 3",
        "*",
        [("all", 1, 1, 2, 1, 0, 0.5, 0.0), ("all", 2, 0, 0, 2, 2, 0.0, 1.0)],
    ),
    statistics.gold_summary_history: (
        "true",
        "day(ingestion_day) new_records number_of_records target_1_percentage",
        [(15, 1, 1, 100.0), (21, 1, 2, 50.0), (22, 0, 2, 50.0)],
    ),
    statistics.cohort_cube: (
        "age_group = 'all' AND blood_pressure_category = 'all' AND cholesterol_category = 'high'",
        "sex record_count positive_share average_risk_factor_count",
        [("0", 1, 0.0, 1.0), ("1", 2, 0.5, 1.0), ("all", 3, 1 / 3, 1.0)],
    ),
    statistics.band_table_counts: (
        "true",
        "*",
        [(1, "own", "middle", 2, 1, 0.5), (2, "own", "huge", 0, 0, None)],
    ),
    statistics.measure_profile_by_target: (
        "measure_name = 'chol' AND target = 1",
        "*",
        [("chol", 1, 2, 200.0, math.sqrt(20_000), 100.0, 150.0, 200.0, 250.0, 300.0)],
    ),
    audits.rule_violation_counts: (
        "row_count > 0",
        "*",
        [("missing_chol", 1, 1, 1, 1), ("missing_target", 1, 1, 1, 1)],
    ),
    audits.rule_table_validation: (
        "true",
        "*",
        [("own", "a", 3, 1, "missing_chol;"), ("own", "b", 2, 1, "invalid_target;")],
    ),
    audits.rule_set_impact: ("true", "*", [("own", 1, 1, 1, 1)]),
    audits.unreadable_text_report: ("true", "*", [("chol", 1, "?", 1, 1)]),
    audits.lean_cleaning_losses: (
        "dropped_rows > 0",
        "*",
        [(1, "duplicate", 2, 4), (2, "incomplete", 2, 2)],
    ),
    audits.landing_header_check: (
        "file_name = 'commas'",
        "*",
        [("commas", ",", 14, HEADER.replace(",", "|"), "", False)],
    ),
    audits.landing_row_check: (
        "true",
        "*",
        [("commas", 0, 3, 0, 0, 0, "ok"), ("too long", 0, 1, 0, 1, 0, "long_lines")],
    ),
    audits.landing_type_inference: (
        "column_position < 3",
        "*",
        [("commas", 1, "age", "double", 0), ("commas", 2, "sex", "integer", 0)],
    ),
    steps.missing_value_profile: (
        "missing_count > 0",
        "*",
        [("chol", 1), ("target", 1), ("total", 2)],
    ),
    steps.duplicate_count: ("true", "*", [(6, 4, 1, 2)]),
    steps.quality_funnel: ("true", "*", [(6, 2, 2, 2)]),
    steps.unique_key_violations: ("true", "*", [(1, 1, 3, 2), (2, None, 2, 1)]),
    steps.layer_preview: (
        "preview_rank > 2",
        f"preview_rank _source_file {ROW_NUMBER} chol",
        [(3, "a", 3, "?"), (4, "b", 1, "200"), (5, "b", 2, "200")],
    ),
    steps.layer_profile: (
        "layer = 'typed_records' AND column_name = 'chol'",
        "*",
        [("typed_records", 5, "chol", "int", 6, 17, 1)],
    ),
    refreshes.orders_contract_refresh: (
        "true",
        "*",
        [
            (5, "", 1, "high"),
            (7, "missing_o_custkey;invalid_o_orderstatus;", None, None),
            (9, "", 2, "low"),
        ],
    ),
    streams.stream_quality_windows: (
        "window_start IN (TIMESTAMP '2025-01-15 00:00:00Z', TIMESTAMP '2025-01-16 00:00:00Z')",
        "row_count valid_rows missing_rows",
        [(3, 2, 1), (5, 4, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, compute_ahead):
    data_dir = tmp_path_factory.mktemp("examples")
    tables = {
        "bronze_records": make_exam_table(spark, DELIVERED_ROWS, "string").fillna(
            {"chol": "?"}
        ),
        "bronze_resends": make_exam_table(spark, RESENT_ROWS, "string").select(
            col(ROW_NUMBER).alias(RESEND_ID), "*"
        ),
        "typed_records": make_exam_table(spark, DELIVERED_ROWS, "int"),
        "silver_records": make_exam_table(spark, STORED_ROWS),
        **{
            name: create_small_dataframe(spark, *spec)
            for name, spec in OTHER_TABLES.items()
        },
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")

    def run_query(run):
        condition, columns, _ = EXAMPLES[run]
        return collect_sorted_rows(
            run(spark, str(data_dir)).filter(condition).selectExpr(*columns.split())
        )

    return compute_ahead(run_query)


@pytest.mark.parametrize("run", EXAMPLES, ids=lambda run: run.__name__)
def test_query_matches_hand_computed_result(results, request, run):
    assert_same_rows(results[request.node].result(), EXAMPLES[run][-1])
