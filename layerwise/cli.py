"""Command-line interface with one subcommand per job. All paths are passed as arguments."""

import argparse
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from layerwise.audits import landing as landing_audits
from layerwise.audits.catalogue import BRONZE_AUDITS
from layerwise.errors import RefreshError
from layerwise.lineage import SOURCE_ORDER
from layerwise.operators.ordering import get_top_rows
from layerwise.plans import audited, bronze, gold, incremental, lean, per_file, silver
from layerwise.plans.layout import LAYERS, Layout
from layerwise.queries.catalogue import discover_queries
from layerwise.session import start_session
from layerwise.sources.batches import BatchTable
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.landing import open_landing
from layerwise.sources.layers import read_layer, write_layer
from layerwise.sources.scratch import stage
from layerwise.streaming.layers import stream_bronze
from layerwise.streaming.runtime import Schedule

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 if the job rejected its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(start_session(f"layerwise {args.command}"), args)
    except (FileNotFoundError, ValueError, RefreshError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load a landing folder of CSV files into Bronze."""
    result = bronze.ingest_bronze(
        spark,
        args.landing,
        args.bronze,
        infer_types=args.infer_types,
        multiline=args.multiline,
    )
    _show(get_top_rows(result.bronze.rows, SOURCE_ORDER))


def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Cast, deduplicate and validate Bronze into Silver, quarantining invalid rows."""
    result = silver.build_silver(
        spark, args.bronze, args.silver, args.quarantine, args.contract
    )
    _show(get_top_rows(result.silver.rows, SOURCE_ORDER))


def _publish_gold(spark: SparkSession, args: Namespace) -> None:
    """Build, validate and publish Gold and its summary from Silver."""
    result = gold.build_gold(spark, args.silver, args.gold, args.summary, args.contract)
    _show(get_top_rows(result.gold.rows, [args.contract.id_column]))
    _show(result.summary)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the audited refresh for all layers or a range of layers."""
    result = audited.run_audited_refresh(
        spark,
        args.landing,
        Layout.under(args.output),
        args.contract,
        start_at=args.start_at,
        stop_after=args.stop_after,
    )
    if result.gold:
        _show(result.gold.summary)


def _lean_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the lean refresh: fixed layout, no quarantine, no assertions."""
    result = lean.run_lean_refresh(
        spark, args.landing, Layout.under(args.output), args.contract
    )
    _show(result.summary)


def _refresh_files(spark: SparkSession, args: Namespace) -> None:
    """Refresh each file as a separate dataset and show the files that failed."""
    layout = Layout.under(args.output)
    outcomes_df = per_file.refresh_each_file(spark, args.landing, layout, args.contract)
    _show(outcomes_df.filter("outcome <> 'ok'"))


def _check_landing(spark: SparkSession, args: Namespace) -> None:
    """Write a validation report for all landing files and show the files with problems."""
    require_disjoint_paths(spark, inputs=[args.landing], outputs=[args.report])
    with open_landing(spark, args.landing) as landing:
        lines_df = stage(landing.read_lines())
    header_checks_df = landing_audits.check_headers(lines_df, args.contract)
    checks_df = header_checks_df.join(
        landing_audits.check_rows(lines_df, args.contract), "file_name"
    )
    report_df = write_layer(checks_df, args.report, "Landing check").rows
    _show(report_df.filter("verdict <> 'ok' OR names_collide OR missing_columns <> ''"))


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report how a refresh would process an existing Bronze layer."""
    bronze_df = silver.conform_bronze(
        read_layer(spark, args.bronze, allow_empty=True), args.contract
    )
    _output_result(
        BRONZE_AUDITS[args.name](bronze_df, args.contract), args, source=args.bronze
    )


def _merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge new valid records from a Bronze batch into Silver."""
    incremental.merge_into_silver(
        spark, args.bronze, args.silver, args.quarantine, args.contract
    )


def _init_gold(spark: SparkSession, args: Namespace) -> None:
    """Initialise a Gold table with stable IDs from Silver."""
    silver_df = read_layer(spark, args.silver, allow_empty=True)
    incremental.initialise_gold(silver_df, BatchTable(spark, args.gold), args.contract)


def _append_gold(spark: SparkSession, args: Namespace) -> None:
    """Append new valid records from an incoming batch to a Gold table with stable IDs."""
    batch_df = read_layer(spark, args.delivery, allow_empty=True)
    incremental.append_to_gold(batch_df, BatchTable(spark, args.gold), args.contract)


def _upsert_bronze(spark: SparkSession, args: Namespace) -> None:
    """Upsert resent rows into a copy of Bronze, keeping the latest version of each row."""
    incremental.upsert_bronze(spark, args.bronze, args.resends, args.output)


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined rows using their latest resent version."""
    input_paths = (args.quarantine, args.resends, args.silver)
    require_disjoint_paths(
        spark, inputs=input_paths, outputs=[args.recovered, args.remaining]
    )
    input_dfs = [read_layer(spark, path, allow_empty=True) for path in input_paths]
    result = incremental.replay_quarantine(
        *input_dfs, args.recovered, args.remaining, args.contract
    )
    _show(result.outcomes.groupBy("outcome").count())


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a landing folder into Bronze with exactly-once semantics."""
    schedule = Schedule(args.progress, args.every)
    stream_bronze(
        spark, args.landing, BatchTable(spark, args.bronze), schedule
    ).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    _output_result(
        discover_queries()[args.name](spark, args.data), args, source=args.data
    )


def _output_result(df: DataFrame, args: Namespace, source: str) -> None:
    if args.output:
        require_disjoint_paths(df.sparkSession, inputs=[source], outputs=[args.output])
        df = write_layer(df, args.output, args.name).rows
    _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="layerwise", description=__doc__)
    parser.add_argument(
        "--contract",
        type=pkgutil.resolve_name,
        default="layerwise.presets:EXAMINATIONS",
        metavar="MODULE:NAME",
        help="the table contract (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    bronze_parser = add_command("bronze", _load_bronze, "landing", "bronze")
    bronze_parser.add_argument(
        "--infer-types", action="store_true", help="store numbers as numbers"
    )
    bronze_parser.add_argument(
        "--multiline", action="store_true", help="let quoted fields span lines"
    )
    add_command("silver", _build_silver, "bronze", "silver", "quarantine")
    add_command("gold", _publish_gold, "silver", "gold", "summary")
    refresh_parser = add_command("refresh", _refresh, "output")
    refresh_parser.add_argument(
        "--landing", metavar="PATH", help="needed for the Bronze step"
    )
    refresh_parser.add_argument("--start-at", choices=LAYERS, default=LAYERS[0])
    refresh_parser.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    add_command("lean-refresh", _lean_refresh, "landing", "output")
    add_command("refresh-files", _refresh_files, "landing", "output")
    add_command("check-landing", _check_landing, "landing", "report")
    add_command("merge-silver", _merge_silver, "bronze", "silver", "quarantine")
    add_command("start-gold", _init_gold, "silver", "gold")
    add_command("append-gold", _append_gold, "delivery", "gold")
    add_command("upsert-bronze", _upsert_bronze, "bronze", "resends", "output")
    replay_options = ("quarantine", "resends", "silver", "recovered", "remaining")
    add_command("replay-quarantine", _replay_quarantine, *replay_options)
    watch_parser = add_command("watch", _watch, "landing", "bronze", "progress")
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. "5 minutes"'
    )
    for command_parser, registry in (
        (add_command("audit", _audit, "bronze"), BRONZE_AUDITS),
        (add_command("run", _run, "data"), discover_queries()),
    ):
        command_parser.add_argument(
            "name", choices=sorted(registry), metavar="NAME", help="%(choices)s"
        )
        command_parser.add_argument(
            "--output", metavar="PATH", help="store the result as Parquet"
        )
    return parser
