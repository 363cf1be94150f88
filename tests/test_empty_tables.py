"""Tests that every built-in query has defined behaviour on empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerwise.errors import EmptyInputError, RefreshError
from layerwise.queries.catalogue import discover_queries

EXPECTED_ERRORS = {
    "bronze_ingest": EmptyInputError,
    "bronze_ingest_inferred": EmptyInputError,
    "silver_build": EmptyInputError,
    "gold_build": EmptyInputError,
    "gold_summary": EmptyInputError,
    "refresh_audited": RefreshError,
    "refresh_resume": RefreshError,
    "refresh_without_lineage": RefreshError,
}
FIXED_ROW_COUNTS = {
    "duplicate_count": 1,
    "feature_correlations": 91,
    "gold_gate_report": 20,
    "gold_summary_wide": 1,
    "layer_profile": 69,
    "lean_cleaning_losses": 4,
    "missing_value_profile": 15,
    "quality_funnel": 1,
    "refresh_lean": 1,
    "rule_violation_counts": 28,
    "summary_dry_run": 8,
}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, empty_dir, compute_ahead):
    return compute_ahead(
        lambda name: discover_queries()[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_raises_or_returns_zero_counts(results, request, name):
    if name in EXPECTED_ERRORS:
        assert isinstance(results[request.node].exception(), EXPECTED_ERRORS[name])
        return
    table = results[request.node].result()
    assert table.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    count_columns = [column for column in table.columns if column.type == pa.int64()]
    assert all(set(column.to_pylist()) <= {0} for column in count_columns)
