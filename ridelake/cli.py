"""Command-line interface with one subcommand per job. Exits with status 1 if a job reports a failure."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.curation.city_history import merge_city_loads
from ridelake.curation.cleansing import cleanse_trips
from ridelake.curation.repair import remove_repeated_loads
from ridelake.curation.summaries import merge_summaries
from ridelake.environment import (
    DEFAULT_CONFIG_DIR,
    Environment,
    list_environments,
    open_environment,
)
from ridelake.governance.masking import export_masked
from ridelake.governance.stored_tags import TagChange, apply_tag_change, read_tagged
from ridelake.governance.tags import ALLOWED_TAG_VALUES, PII_INFO, get_tag_value
from ridelake.ingest.feeds import add_feeds, register_unknown_folders
from ridelake.ingest.loader import FileLoader
from ridelake.ingest.repairs import reload_repaired, get_repair_outcomes
from ridelake.ingest.replication import FAILED, register_tables, replicate_tables
from ridelake.ingest.screening import copied_files, describe_staged_files, header_drift
from ridelake.plans.deployment import deploy, describe_tables
from ridelake.plans.monthly_cycle import refresh, run_monthly_cycle
from ridelake.plans.promotion import compare_environments, promote
from ridelake.plans.publishing import publish_tables, publish_views
from ridelake.plans.rollback import roll_back
from ridelake.quality.checks import QualityError, enforce_checks, validate
from ridelake.quality.rules import load_checks
from ridelake.run import Run
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BRONZE_SCHEMAS,
    CITIES,
    FEED_CONTROL,
    FILE_FED_TABLES,
    SUMMARY,
    TABLE_CONTROL,
)
from ridelake.session import build_session
from ridelake.sources.csv_formats import READERS
from ridelake.sources.databases import SOURCE_TYPES
from ridelake.sources.location import Location
from ridelake.sources.scratch import materialize
from ridelake.streaming.ingest import ingest_new_files
from ridelake.streaming.quality import TRIP_STREAM_RULES_FILE, refresh_quality_report
from ridelake.streaming.trip_totals import (
    refresh_distinct_totals,
    refresh_target_progress,
)

_QUERY_PACKAGES = (
    "plans",
    "marts",
    "ingest",
    "streaming",
    "curation",
    "quality",
    "governance",
    "analytics",
    "models",
)
_MAX_DISPLAY_ROWS = 100

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.job(build_session(args.master), args) or 0


def discover_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"ridelake.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _deploy(spark: SparkSession, args: Arguments) -> None:
    """Build an environment: audit, bronze, silver and gold."""
    environment = deploy(
        args.environment,
        Location(spark, args.root),
        args.replace,
        config_dir=args.config_dir,
    )
    _show(describe_tables(environment.warehouse).orderBy("layer", "table_name"))


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Append the source environment's bronze tables to those of the target environment."""
    promote(
        _resolve_environment(spark, args, args.source).warehouse,
        _resolve_environment(spark, args).warehouse,
        batch=args.batch,
    )


def _compare(spark: SparkSession, args: Arguments) -> int:
    """Diff a bronze table between two environments, and fail if any rows differ."""
    warehouses = [
        _resolve_environment(spark, args, name).warehouse
        for name in (args.source, args.environment)
    ]
    diff_df = materialize(
        compare_environments(
            *(warehouse.read(BRONZE, args.table) for warehouse in warehouses)
        )
    )
    _show_or_write(diff_df, args.output)
    return 0 if diff_df.isEmpty() else 1


def _add_feed(spark: SparkSession, args: Arguments) -> None:
    """Add an active file feed to the control table."""
    archive_path = args.archive and f"{args.archive.strip('/')}/"
    feed_config = {
        "bronze_table_name": args.table,
        "stage_name": args.stage_name,
        "file_path": f"{args.folder.strip('/')}/",
        "archive_file_path": archive_path,
        "complete_archive_file_path": archive_path
        and f"{args.stage_name}/{archive_path}",
        "file_pattern": args.pattern,
        "file_format_type": args.format,
        "is_active": "Y",
    }
    control_table = _resolve_environment(spark, args).warehouse.table(
        AUDIT, FEED_CONTROL
    )
    _show(
        add_feeds(
            control_table,
            _create_string_row(spark, feed_config),
            _create_run(spark, args),
        )
    )


def _register_feeds(spark: SparkSession, args: Arguments) -> None:
    """Add an inactive feed for each unregistered stage folder."""
    loader = _create_loader(spark, args)
    _show(
        register_unknown_folders(
            loader.warehouse.table(AUDIT, FEED_CONTROL), loader.outcomes(), loader.run
        )
    )


def _screen(spark: SparkSession, args: Arguments) -> None:
    """Report header drift or duplicates among the files staged in the feed folders."""
    loader = _create_loader(spark, args)
    build_report = header_drift if args.report == "headers" else copied_files
    _show_or_write(
        build_report(describe_staged_files(loader.stage, loader.feeds), loader.feeds),
        args.output,
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load, log and archive the new staged files."""
    loader = _create_loader(spark, args)
    if args.streaming:
        ingest_new_files(loader, args.table or FILE_FED_TABLES)
    else:
        loader.load(args.table)
    run_log_df = loader.log.read().where(
        F.col("last_load_time") == loader.run.local_time
    )
    agg_exprs = [
        F.count("*").alias("files"),
        F.sum("row_count").alias("rows"),
        F.sum("error_count").alias("errors"),
    ]
    _show(
        run_log_df.groupBy("target_table_name", "status")
        .agg(*agg_exprs)
        .orderBy("target_table_name", "status")
    )


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Reload quarantined records from their repaired lines."""
    loader = _create_loader(spark, args)
    repairs_df = spark.read.parquet(args.repairs)
    loader.prepare()
    reload_repaired(loader.warehouse, repairs_df, loader.run)
    _show(
        get_repair_outcomes(loader.warehouse, repairs_df)
        .groupBy("target_table_name", "outcome")
        .count()
    )


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the rows loaded on a given day, then refresh silver and gold."""
    roll_back(_resolve_environment(spark, args), args.day)


def _add_table(spark: SparkSession, args: Arguments) -> None:
    """Register a source table for replication into bronze."""
    environment = _resolve_environment(spark, args)
    replication_config = {
        "source_type": args.source_type,
        "source_db": args.source_db,
        "source_schema": args.source_schema,
        "source_table": args.source_table,
        "target_db": environment.database,
        "target_schema": BRONZE,
        "target_table": args.target_table or args.source_table.lower(),
    }
    register_tables(
        environment.warehouse, _create_string_row(spark, replication_config)
    )


def _replicate(spark: SparkSession, args: Arguments) -> int:
    """Replicate the active tables from the environment's configured sources into the warehouse."""
    environment = _resolve_environment(spark, args)
    all_environments = [
        _resolve_environment(spark, args, name)
        for name in list_environments(args.config_dir)
    ]
    target_warehouses = {env.database: env.warehouse for env in all_environments}
    replicate_tables(
        environment.warehouse,
        environment.sources,
        target_warehouses,
        _create_run(spark, args),
    )
    status_df = environment.warehouse.read(AUDIT, TABLE_CONTROL)
    _show(status_df)
    return 0 if status_df.where(F.col("status") == FAILED).isEmpty() else 1


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Run the data quality checks, and fail if any check fails."""
    environment = _resolve_environment(spark, args)
    results_df = materialize(
        validate(
            environment.warehouse, load_checks(args.rules or environment.quality_rules)
        )
    )
    _show(results_df.orderBy("table_name", "check_type", "column_name"))
    try:
        enforce_checks(results_df)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh silver and gold from bronze."""
    refresh(_resolve_environment(spark, args).warehouse)


def _track(spark: SparkSession, args: Arguments) -> None:
    """Refresh the daily totals, target progress and running quality report from the trips."""
    warehouse = _resolve_environment(spark, args).warehouse
    refresh_distinct_totals(warehouse)
    refresh_target_progress(warehouse)
    refresh_quality_report(
        warehouse, load_checks(args.config_dir / TRIP_STREAM_RULES_FILE)
    )


def _monthly(spark: SparkSession, args: Arguments) -> None:
    """Run the monthly cycle: load, refresh and validate."""
    run_monthly_cycle(_resolve_environment(spark, args), _create_run(spark, args))


def _curate(spark: SparkSession, args: Arguments) -> None:
    """Update the cleansed trips, the current passenger summaries and the city name history."""
    warehouse = _resolve_environment(spark, args).warehouse
    cleanse_trips(warehouse)
    merge_summaries(warehouse, warehouse.read(BRONZE, SUMMARY))
    merge_city_loads(warehouse, warehouse.read(BRONZE, CITIES))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate a bronze table, keeping only the latest load of each file."""
    remove_repeated_loads(
        _resolve_environment(spark, args).warehouse.table(BRONZE, args.table)
    )


def _tag(spark: SparkSession, args: Arguments) -> None:
    """Set or remove a tag on a column of a stored table."""
    layer, _, name = args.table.partition(".")
    apply_tag_change(
        _resolve_environment(spark, args).warehouse,
        TagChange(layer, name, args.column, args.tag, args.value or None),
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a table to a new folder, applying tag-based masking for the given role."""
    layer, _, name = args.table.partition(".")
    df = read_tagged(_resolve_environment(spark, args).warehouse, layer, name)
    tags = {
        field.name: get_tag_value(field) for field in df.schema if get_tag_value(field)
    }
    export_masked(df, args.role, args.output, tags | dict(args.tag))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the tables, plus default and per-role gold views, in the Spark catalog."""
    environment = _resolve_environment(spark, args)
    publish_tables(environment)
    publish_views(environment, [None, *args.role])


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a report or job on a snapshot folder, and show or write its result."""
    _show_or_write(
        discover_snapshot_queries()[args.name](spark, args.data), args.output
    )


def _resolve_environment(
    spark: SparkSession, args: Arguments, name: str | None = None
) -> Environment:
    return open_environment(
        name or args.environment, Location(spark, args.root), args.config_dir
    )


def _create_run(spark: SparkSession, args: Arguments) -> Run:
    return Run.of(spark, args.user, args.run_time)


def _create_loader(spark: SparkSession, args: Arguments) -> FileLoader:
    environment = _resolve_environment(spark, args)
    return FileLoader(
        environment.warehouse, environment.stage, _create_run(spark, args)
    )


def _create_string_row(
    spark: SparkSession, values: Mapping[str, str | None]
) -> DataFrame:
    return spark.range(1).select(
        [F.lit(value).cast("string").alias(name) for name, value in values.items()]
    )


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelake", description="Jobs of the ride-hailing warehouse."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    env_parser = argparse.ArgumentParser(add_help=False)
    env_parser.add_argument(
        "--root", required=True, help="folder or URI that holds the environments"
    )
    env_parser.add_argument(
        "--environment",
        required=True,
        help="name of a configuration file, such as prod",
    )
    env_parser.add_argument(
        "--config-dir",
        type=Path,
        default=DEFAULT_CONFIG_DIR,
        help="configuration folder",
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[env_parser])
    run_parser.add_argument("--user", help="user to record; by default the session's")
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time to record, in UTC; by default now",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help=f"new folder for the whole result; else {_MAX_DISPLAY_ROWS} rows are shown",
    )

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_argument = add_command("deploy", _deploy, env_parser)
    add_argument(
        "--replace",
        action="store_true",
        help="empty existing audit and bronze tables first",
    )

    add_argument = add_command("promote", _promote, env_parser)
    add_argument("--source", required=True, help="environment to promote from")
    add_argument(
        "--batch",
        help="name under which the promotion can be repeated without appending twice",
    )

    add_argument = add_command("compare", _compare, env_parser, output_parser)
    add_argument(
        "--source", required=True, help="the development environment to compare with"
    )
    add_argument(
        "--table", required=True, choices=list(BRONZE_SCHEMAS), metavar="TABLE"
    )

    add_argument = add_command("add-feed", _add_feed, run_parser)
    add_argument(
        "--table", required=True, choices=list(BRONZE_SCHEMAS), metavar="TABLE"
    )
    add_argument("--format", required=True, choices=list(READERS))
    add_argument("--stage-name", required=True, help="top-level folder of the stage")
    add_argument(
        "--folder", required=True, help="folder below it in which files arrive"
    )
    add_argument("--archive", help="folder below it to which loaded files move")
    add_argument("--pattern", default="*.csv")

    add_command("register-feeds", _register_feeds, run_parser)

    add_argument = add_command("screen", _screen, run_parser, output_parser)
    add_argument("report", choices=["headers", "copies"])

    add_argument = add_command("load", _load, run_parser)
    add_argument(
        "--table", action="append", help="load only this table's feeds; may be repeated"
    )
    add_argument(
        "--streaming", action="store_true", help="read each feed's folder as a stream"
    )

    add_argument = add_command("reload", _reload, run_parser)
    add_argument(
        "--repairs", required=True, help="Parquet folder with the repaired lines"
    )

    add_argument = add_command("roll-back", _roll_back, env_parser)
    add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="date of the faulty load, as yyyy-mm-dd",
    )

    add_argument = add_command("add-table", _add_table, env_parser)
    add_argument("--source-type", required=True, choices=SOURCE_TYPES)
    add_argument(
        "--source-db",
        required=True,
        help="name of a source of that type in the environment's file",
    )
    add_argument("--source-schema", required=True)
    add_argument("--source-table", required=True)
    add_argument(
        "--target-table", help="name in bronze; by default that of the source table"
    )

    add_command("replicate", _replicate, run_parser)

    add_argument = add_command("validate", _validate, env_parser)
    add_argument("--rules", help="rules file; by default the environment's")

    add_command("refresh", _refresh, env_parser)
    add_command("track", _track, env_parser)
    add_command("monthly", _monthly, run_parser)
    add_command("curate", _curate, env_parser)

    add_argument = add_command("repair", _repair, env_parser)
    add_argument("--table", required=True, choices=FILE_FED_TABLES, metavar="TABLE")

    add_argument = add_command("tag", _tag, env_parser)
    add_argument("--table", required=True, help="layer.name")
    add_argument("--column", required=True)
    add_argument("--tag", choices=list(ALLOWED_TAG_VALUES), default=PII_INFO)
    add_argument("--value", required=True, help="an empty value removes the tag")

    add_argument = add_command("export", _export, env_parser)
    add_argument("--table", required=True, help="layer.name")
    add_argument("--role", help="the reader's active role")
    add_argument(
        "--tag",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "PII_INFO"),
        help="for this export only",
    )
    add_argument("--output", required=True)

    add_argument = add_command("publish", _publish, env_parser)
    add_argument(
        "--role",
        action="append",
        default=[],
        help="role that gets views of its own; may be repeated",
    )

    add_argument = add_command("query", _query, output_parser)
    add_argument(
        "name",
        choices=sorted(discover_snapshot_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_argument(
        "--data",
        required=True,
        help="snapshot folder with one <table>.parquet per table",
    )
    return parser
