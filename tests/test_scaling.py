"""Test data skew handling, physical plan structure, and resilience to executor loss."""

import random
import re
from contextlib import ExitStack
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from layerwise.analytics import membership
from layerwise.audits import duplicates
from layerwise.lineage import INGESTED_AT, ROW_NUMBER, SOURCE_FILE, SOURCE_ORDER
from layerwise.operators import components, joins, ordering
from layerwise.operators.dedup import keep_first
from layerwise.operators.resends import apply_resends
from layerwise.operators.rules import filter_valid
from layerwise.plans.gold import derive_gold
from layerwise.plans.lean import clean_records
from layerwise.presets import EXAMINATIONS
from layerwise.queries import audits, steps
from layerwise.queries.tables import read_table, read_typed_bronze
from layerwise.session import default_settings
from layerwise.sources.layers import create_small_dataframe
from layerwise.sources.scratch import scratch_folder, scratch_scope, stage
from tests.helpers import (
    make_exam,
    large_data_strategies,
    physical_plan,
    collect_sorted_rows,
    collect_task_metrics,
)


@pytest.fixture
def as_if_large(spark):
    with large_data_strategies(spark):
        yield


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_skewed_join_key_is_balanced_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    lookup = joins.GroupTable(df.groupBy("key").count(), ["key"], weight="count")
    joined_df = lookup.attach_to(df, spread=["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1.3 * 9000 / len(partition_sizes)


@pytest.mark.parametrize(
    ("audit", "columns", "expected"),
    [
        (
            duplicates.find_label_conflicts,
            ["target_0_rows", "target_1_rows"],
            [(20000, 20000, 2)],
        ),
        (
            duplicates.list_duplicate_groups,
            ["kept_row_number", "removed_rows"],
            [(0, 19999, 2), (3, 19999, 2)],
        ),
    ],
    ids=["label_conflicts", "duplicate_groups"],
)
def test_duplicate_audits_bound_shuffle_reads_per_task(
    spark, monkeypatch, audit, columns, expected
):
    monkeypatch.setattr(duplicates, "TASK_ROWS", 4000, raising=False)
    # Create a hot key: every third row has identical features, and all other rows are distinct.
    column_exprs = make_exam(
        oldpeak="IF(id % 3 = 0, 0D, id / 2e4)", target="id % 2"
    ) | {
        SOURCE_FILE: "IF(id < 100000, 'a.csv', 'b.csv')",
        INGESTED_AT: "timestamp_seconds(id)",
        ROW_NUMBER: "id",
    }
    df = spark.range(120_000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )

    def check_result():
        assert (
            collect_sorted_rows(audit(df, EXAMINATIONS), *columns, "file_count")
            == expected
        )

    task_metrics = collect_task_metrics(spark, check_result)
    assert (
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < 9000
    )


def test_ids_are_gapless_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    sort_keys = {(rng.choice("aBé"), rng.randrange(-50, 500) ** 3) for _ in range(600)}
    df = create_small_dataframe(spark, sort_keys, "file string, line long").repartition(
        5
    )
    numbered_df = ordering.add_sequential_ids(df, ["file", "line"], "id", after=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (2**40 + n, *key) for n, key in enumerate(sorted(sort_keys), 1)
    ]


def test_running_totals_span_range_partitions_within_groups(spark, as_if_large):
    weights_by_group = {"hot": range(1, 300), "lone": [5], "small": [7, 0, 2]}
    rows = [
        (group, i, weight)
        for group, weights in weights_by_group.items()
        for i, weight in enumerate(weights)
    ]
    df = create_small_dataframe(spark, rows, "g string, at int, weight long")
    totals_df = ordering.add_running_totals(df, "weight", ["at"], ["g"])
    expected = [
        (prefix_sum, sum(w))
        for w in weights_by_group.values()
        for prefix_sum in [0, *accumulate(w)][:-1]
    ]
    assert [row[-2:] for row in collect_sorted_rows(totals_df)] == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark, as_if_large):
    chain = [f"c{n}" for n in random.Random(2).sample(range(40), 40)]
    star = ["hub", *(f"s{n}" for n in range(20))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star[1:]),
        ("x", "y"),
        ("y", "x"),
    ]
    vertices_by_component = {}
    edges_df = create_small_dataframe(spark, edges, "a string, b string")
    for vertex, component in collect_sorted_rows(
        components.connected_components(edges_df)
    ):
        vertices_by_component.setdefault(component, []).append(vertex)
    assert sorted(vertices_by_component.values()) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]
    assert all(
        component_id in vertices
        for component_id, vertices in vertices_by_component.items()
    )


def test_silver_parses_values_once_and_partially_aggregates_before_single_shuffle(
    spark, odd_dir, capsys
):
    typed_df = read_typed_bronze(spark, odd_dir)
    silver_df = filter_valid(
        keep_first(typed_df, EXAMINATIONS.fields, SOURCE_ORDER), EXAMINATIONS.rules
    )
    plan = physical_plan(silver_df, capsys)
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan and "Python" not in plan
    assert plan.count("RLIKE") == physical_plan(typed_df, capsys).count("RLIKE")


@pytest.mark.parametrize(
    "run",
    [steps.quality_funnel, audits.row_disposition, audits.rule_table_validation],
    ids=lambda run: run.__name__,
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, odd_dir, capsys, monkeypatch, run
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *sizes: False)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        run(spark, odd_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_lean_rule_predicates_are_pushed_down(spark, odd_dir, capsys):
    cleaned_df = clean_records(
        read_table(spark, odd_dir, "typed_records"), EXAMINATIONS
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", physical_plan(cleaned_df, capsys)
    )
    assert (
        "GreaterThanOrEqual(age,18)" in pushed_filters
        and "In(thal, [0,1,2,3])" in pushed_filters
    )


def test_gold_id_assignment_uses_one_distributed_shuffle_and_prunes_columns(
    spark, odd_dir, capsys
):
    gold_df = derive_gold(read_table(spark, odd_dir, "silver_records"), EXAMINATIONS)
    plan = physical_plan(gold_df, capsys)
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert "SinglePartition" not in plan and "visit_note" not in plan


def test_small_resend_batch_uses_broadcast_anti_join(spark, odd_dir, capsys):
    bronze_df, resends_df = (
        read_table(spark, odd_dir, f"bronze_{suffix}")
        for suffix in ("records", "resends")
    )
    plan = physical_plan(apply_resends(bronze_df, resends_df), capsys)
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan


def test_bloom_filter_of_twenty_million_keys_is_broadcast(spark, capsys):
    bloom_filter = stage(membership.build_bloom_filter(spark.range(20_000_000), ["id"]))
    plan = physical_plan(
        membership.probe_bloom_filter(spark.range(10), bloom_filter, ["id"]), capsys
    )
    assert (
        "BroadcastHashJoin Inner BuildRight" in plan
        and "Exchange" not in parse_plan_operators(plan)
    )


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, odd_dir, capsys):
    operators = parse_plan_operators(
        physical_plan(steps.unique_key_violations(spark, odd_dir), capsys)
    )
    assert operators.index("BroadcastHashJoin") < len(operators) - operators[
        ::-1
    ].index("Exchange")


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_df = stage(spark.range(3))
    assert all(str(checkpoint_dir) in path for path in staged_df.inputFiles())

    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        stage(staged_df)
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_default_settings_respect_user_config_and_persist_until_last_scope_exits(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    user_set_key = "spark.sql.shuffle.partitions"
    with ExitStack() as first_scope, ExitStack() as second_scope:
        for scope in (first_scope, second_scope):
            scope.enter_context(
                default_settings(spark, {unset_key: "3", user_set_key: "3"})
            )
        first_scope.close()
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("3", "8")
    assert spark.conf.get(unset_key, None) is None


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
