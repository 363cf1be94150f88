"""Test jobs and audits on a contract with string fields and column names that need quoting."""

import pytest

from layerwise import Banding, Field, Kind, TableContract
from layerwise.audits.catalogue import BRONZE_AUDITS
from layerwise.cli import main
from layerwise.lineage import GOLD_PROCESSED_AT, REJECTION_REASON
from layerwise.plans.audited import run_audited_refresh
from layerwise.plans.layout import Layout
from layerwise.plans.lean import run_lean_refresh
from tests.helpers import collect_sorted_rows, write_landing

PARCELS = TableContract(
    fields=(
        Field("order", bounds=(1, 10**6)),
        Field("weight_(kg)", Kind.REAL, bounds=(0, 30)),
        Field("ship-mode", Kind.UNCHANGED, allowed=("air", "it's by sea")),
        Field("late?", allowed=(0, 1)),
    ),
    derived=(Banding("size class", "weight_(kg)", {"light": 2, "heavy": 30}),),
    label="late?",
    averages={"mean weight": "weight_(kg)"},
)
HEADER = "Order,Weight (kg),Ship-Mode,Late?\n"
FILES = {
    "a.csv": HEADER + "1,2,air,0\n2,2.5,it's by sea,1\n3,heavy,rail,0\n",
    "b.csv": HEADER + "1,2.0,air,0\n1,2,air,1\n",
}
EXPECTED_RECORDS = [
    (1, 2.0, "air", 0, "light"),
    (2, 2.5, "it's by sea", 1, "heavy"),
    (1, 2.0, "air", 1, "light"),
]
AUDIT_ROW_COUNTS = {
    "funnel": 1,
    "missing-values": 5,
    "broken-rules": 8,
    "unreadable-texts": 1,
    "files": 2,
    "days": 1,
    "rows": 5,
    "duplicates": 1,
    "file-overlap": 1,
    "file-families": 2,
    "label-conflicts": 1,
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("parcels")
    landing_dir = write_landing(base_dir / "landing", FILES)
    return run_audited_refresh(spark, landing_dir, Layout.under(str(base_dir)), PARCELS)


def test_audited_refresh_supports_custom_contract(refreshed):
    gold_df = refreshed.gold.gold.rows.drop(GOLD_PROCESSED_AT)
    assert collect_sorted_rows(gold_df) == [
        (record_id, *row) for record_id, row in enumerate(EXPECTED_RECORDS, start=1)
    ]
    reasons = collect_sorted_rows(refreshed.silver.quarantine.rows, REJECTION_REASON)
    assert reasons == [("missing_weight_(kg);invalid_ship-mode;",)]
    assert dict(refreshed.gold.summary.collect())["mean weight"] == 2.17


def test_lean_refresh_supports_custom_contract(spark, tmp_path):
    landing_dir = write_landing(tmp_path / "landing", FILES)
    result = run_lean_refresh(spark, landing_dir, Layout.under(str(tmp_path)), PARCELS)
    assert collect_sorted_rows(
        result.gold.rows.drop(PARCELS.id_column, GOLD_PROCESSED_AT)
    ) == sorted(EXPECTED_RECORDS)


@pytest.mark.parametrize("name", BRONZE_AUDITS)
def test_cli_runs_each_audit(spark, refreshed, tmp_path, name):
    path_args = f"--bronze={refreshed.bronze.bronze.path}", f"--output={tmp_path}"
    assert main([f"--contract={__name__}:PARCELS", "audit", name, *path_args]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == AUDIT_ROW_COUNTS[name]
