"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from layerwise.analytics import membership, sketches
from layerwise.lineage import INGESTED_AT
from layerwise.queries import statistics
from layerwise.queries.statements import load_statement
from tests.helpers import DEFAULT_EXAM, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_rows(data_dir, fragment_name, *columns):
    return collect_sorted_rows(
        run_sql(data_dir, f"FROM {load_statement(f'parts/{fragment_name}')}"), *columns
    )


def test_distinct_records_per_period(spark, data_dir):
    records_by_period = defaultdict(list)
    for ingested_at, *record in exact_rows(
        data_dir, "typed_rows", INGESTED_AT, *DEFAULT_EXAM
    ):
        day = "{:04}-{:02}-{:02}".format(*ingested_at.utctimetuple())
        for period in (day, day[:7], "all"):
            records_by_period[period].append(tuple(record))
    actual = collect_sorted_rows(statistics.approx_distinct_records(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (period, len(records)) for period, records in records_by_period.items()
    )
    for period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(records_by_period[period])), rel=0.03, abs=1
        )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 450 = 1 THEN -1 WHEN id % 1200 = 2 THEN -2"
    df = spark.range(0, 180_000, 1, 6).selectExpr(f"{key_expr} ELSE id END AS key")
    estimates = dict(sketches.estimate_frequent_records(df, ["key"], 0.002).collect())
    assert estimates == {
        None: pytest.approx(60_000, abs=72),
        -1: pytest.approx(400, abs=72),
    }


def test_bloom_filter_has_low_false_positive_rate(spark):
    bloom_filter = membership.build_bloom_filter(spark.range(50_000), ["id"])
    probed_df = membership.probe_bloom_filter(
        spark.range(100_000), bloom_filter, ["id"]
    )
    true_positives, false_positives = (
        probed_df.filter("maybe_known")
        .selectExpr("count_if(id < 50000)", "count_if(id >= 50000)")
        .first()
    )
    assert true_positives == 50_000 and false_positives < 0.007 * 50_000
