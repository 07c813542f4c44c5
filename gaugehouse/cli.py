"""Load, check and analyse weather-station exports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.statistics import Z_THRESHOLD
from gaugehouse.jobs.anomalies import run_anomalies
from gaugehouse.jobs.archive import REBUILT_METRICS_TABLE, rebuild_metrics
from gaugehouse.jobs.etl import run_etl
from gaugehouse.jobs.profile import run_profile
from gaugehouse.jobs.publish import run_publish
from gaugehouse.jobs.report import run_report, run_series
from gaugehouse.operators.export_views import audit_files
from gaugehouse.operators.sampling import FRACTION, SEED
from gaugehouse.plans.index import discover_plans
from gaugehouse.session import build_session
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath
from gaugehouse.sources.landing import list_folder
from gaugehouse.streaming.follow import JOB_NAMES, process_inbox
from gaugehouse.streaming.ingest import Ingest
from gaugehouse.warehouse.catalog import STAGING_TABLE, Warehouse
from gaugehouse.warehouse.curated import merge_staging
from gaugehouse.warehouse.jdbc import Database
from gaugehouse.warehouse.raw import compact_raw
from gaugehouse.warehouse.side_tables import set_aside
from gaugehouse.warehouse.table import WarehouseError

log = logging.getLogger("gaugehouse")

# Argument definitions shared by all subcommands.
CLI_OPTIONS = {
    "--landing": {"required": True, "help": "folder that holds the exports"},
    "--warehouse": {"required": True, "help": "folder or JDBC URL of the warehouse"},
    "--output": {"required": True, "help": "folder for the job's files"},
    "--state": {"required": True, "help": "folder that keeps progress between runs"},
    "--tables": {
        "required": True,
        "help": "folder of table snapshots, or a warehouse folder",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--database": {"required": True, "help": "JDBC URL of the database"},
    "--station-rows": {"help": "Parquet location rows, for the jobs on observations"},
    "--update": {
        "help": "warehouse whose locations the job of that name keeps current"
    },
    "--fallback": {"help": "folder for batches that the warehouse refuses"},
    "--skipped": {
        "help": "Parquet folder that lists the skipped exports, instead of the log"
    },
    "--plain": {"action": "store_true", "help": "profile the single-header CSV files"},
    "--skip-raw": {"action": "store_true", "help": "do not load the raw observations"},
    "--replace-files": {
        "action": "store_true",
        "help": "replace a file's earlier raw rows",
    },
    "--whole-history": {
        "action": "store_true",
        "help": "drop superseded rows of all dates",
    },
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "pattern for non-ISO times",
    },
    "--max-files": {"type": int, "help": "most files in one batch"},
    "--z-threshold": {
        "type": float,
        "default": Z_THRESHOLD,
        "help": "score that flags a day",
    },
    "--by-local-id": {
        "action": "store_true",
        "help": "group by the files' own location ids",
    },
    "--fraction": {
        "type": float,
        "default": FRACTION,
        "help": "share of rows; 1 takes all",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the sample"},
    "--table": {"default": STAGING_TABLE, "help": "name of the metrics table"},
    "--into": {"default": REBUILT_METRICS_TABLE, "help": "metrics table to replace"},
    "--label": {"help": "one location, such as '10.000, 20.000'"},
    "--save": {"help": "new Parquet folder for the whole result, instead of a preview"},
    "--rows": {"type": int, "default": 20, "help": "rows in the preview"},
    "job": {"choices": JOB_NAMES, "metavar": "JOB", "help": "one of: %(choices)s"},
    "name": {
        "choices": discover_plans(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def create(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse's tables unless they exist."""
    Warehouse.open(spark, args.warehouse).create()


def etl(spark: SparkSession, args: Namespace) -> None:
    """Load all exports: locations, daily metrics and raw rows."""
    landing = StoragePath(spark, args.landing)
    warehouse = Warehouse.open(spark, args.warehouse)
    result = run_etl(landing, warehouse, **_build_load_options(spark, args))
    if result.n_skipped and args.skipped:
        set_aside(result.skipped, StoragePath(spark, args.skipped))
    elif result.n_skipped:
        for row in result.skipped.orderBy("source_file").toLocalIterator():
            log.warning("Skipped %s: %s.", row.source_file, row.reason)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the exports that are new since the last run."""
    landing = StoragePath(spark, args.landing)
    state = StoragePath(spark, args.state)
    warehouse = Warehouse.open(spark, args.warehouse)
    Ingest(landing, warehouse, state, **_build_load_options(spark, args)).run(
        args.max_files
    )


def _build_load_options(spark: SparkSession, args: Namespace) -> dict[str, object]:
    return {
        "skip_raw": args.skip_raw,
        "replace_files": args.replace_files,
        "fallback_folder": args.fallback and StoragePath(spark, args.fallback),
        "time_formats": args.time_format,
    }


def follow(spark: SparkSession, args: Namespace) -> None:
    """Bring a streaming job up to date with the Parquet files in its inbox."""
    inbox = StoragePath(spark, args.inbox)
    state = StoragePath(spark, args.state)
    location_rows = spark.read.parquet(args.station_rows) if args.station_rows else None
    warehouse = Warehouse.open(spark, args.update) if args.update else None
    _save_or_show(process_inbox(args.job, inbox, state, location_rows, warehouse), args)


def anomalies(spark: SparkSession, args: Namespace) -> None:
    """Flag unusually warm or cold days in the exports."""
    landing = StoragePath(spark, args.landing)
    output = StoragePath(spark, args.output)
    run_anomalies(landing, output, args.z_threshold, args.by_local_id, args.time_format)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the exports' observation columns."""
    landing = StoragePath(spark, args.landing)
    output = StoragePath(spark, args.output)
    run_profile(landing, output, args.fraction, args.seed, plain=args.plain)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Tell for every landed file whether it can be loaded."""
    landing = StoragePath(spark, args.landing)
    _save_or_show(
        audit_files(list_folder(landing), Exports.read(landing)).orderBy("file_path"),
        args,
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Merge the staging metrics into the curated history."""
    warehouse = Warehouse.open(spark, args.warehouse)
    output = StoragePath(spark, args.output)
    merge_staging(warehouse, output, whole_history=args.whole_history)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest raw row per location and time."""
    compact_raw(Warehouse.open(spark, args.warehouse).raw_climate)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute daily metrics from the raw table."""
    rebuild_metrics(Warehouse.open(spark, args.warehouse), args.into)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the staging metrics into a relational database."""
    metrics = Warehouse.open(spark, args.warehouse).staging.read()
    fallback = args.fallback and StoragePath(spark, args.fallback)
    run_publish(metrics, Database(spark, args.database), args.table, fallback)


def report(spark: SparkSession, args: Namespace) -> None:
    """List the locations with their last day's figures."""
    summary = run_report(Warehouse.open(spark, args.warehouse), args.table)
    _save_or_show(summary.orderBy("label_position"), args)


def series(spark: SparkSession, args: Namespace) -> None:
    """List the locations' daily series, newest first."""
    series_df = run_series(
        Warehouse.open(spark, args.warehouse), args.table, args.label
    )
    _save_or_show(series_df.orderBy("location_label", "newest_position"), args)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run any analysis, or rehearse any job, without changing the tables."""
    _save_or_show(discover_plans()[args.name](spark, args.tables), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


_LOAD_OPTIONS = (
    "--landing --warehouse --skip-raw --replace-files --fallback --time-format"
)

COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    create: "--warehouse",
    etl: f"{_LOAD_OPTIONS} --skipped",
    ingest: f"{_LOAD_OPTIONS} --state --max-files",
    follow: "job --inbox --state --station-rows --update --save --rows",
    anomalies: "--landing --output --z-threshold --by-local-id --time-format",
    profile: "--landing --output --fraction --seed --plain",
    audit: "--landing --save --rows",
    curate: "--warehouse --output --whole-history",
    compact: "--warehouse",
    rebuild: "--warehouse --into",
    publish: "--warehouse --database --table --fallback",
    report: "--warehouse --table --save --rows",
    series: "--warehouse --table --label --save --rows",
    plan: "name --tables --save --rows",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, ValueError, WarehouseError) as error:
        log.error("%s", error)
        return 1
    return 0
