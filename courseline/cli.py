"""Map clients' body measurements to their class timelines and report on the results."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courseline import catalog
from courseline.functions.dates import parse_run_date
from courseline.operators.enrolments import build_course_windows, due_enrolments
from courseline.plans import (
    class_log,
    export,
    log_upkeep,
    restatement,
    snapshot,
    weekly_results,
)
from courseline.plans.reading_archive import ReadingStore
from courseline.schemas import BACKFILL_REQUESTS
from courseline.session import build_session
from courseline.sources.database import Database, DatabaseLog, DatabaseSource
from courseline.sources.tables import (
    SchemaError,
    Source,
    TableSource,
    conform_to_schema,
)
from courseline.sources.warehouse import AppendTarget, Warehouse
from courseline.streaming import class_log as live_log
from courseline.streaming import clients, monitors
from courseline.streaming.live import stream_table

Arguments = argparse.Namespace

_DATA_HELP = "folder that holds the tables as NAME.parquet, or catalog:DATABASE"
_OUTPUT_HELP = "a new folder for the result as Parquet; else a few rows are shown"

# Maps each streaming job name to its function and streaming input tables.
_STREAMS = {
    "class-log": (live_log.live_class_log, ["client_entries"]),
    "backfill": (live_log.live_backfill, ["measurements"]),
    "scores": (live_log.live_scores, ["class_logs"]),
    "latest-readings": (clients.live_latest_readings, ["client_entries"]),
    "weight-jumps": (clients.live_weight_jumps, ["client_entries"]),
    "sessions": (clients.live_sessions, ["client_entries"]),
    "orphans": (monitors.live_orphans, ["measurements", "client_entries"]),
    "source-volume": (monitors.live_source_volume, ["client_entries"]),
}


def _create_source(spark: SparkSession, args: Arguments) -> Source:
    if args.source_db:
        settings = json.loads(args.source_db.read_text(encoding="utf-8"))
        return DatabaseSource(
            Database(spark, settings["options"]), settings.get("tables")
        )
    if not args.data:
        raise SystemExit("this job needs --data or --source-db")
    return TableSource(spark, args.data)


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _get_log_and_reject_targets(
    spark: SparkSession, args: Arguments
) -> tuple[AppendTarget, AppendTarget]:
    warehouse = _create_warehouse(spark, args)
    if not args.log_db:
        return warehouse.log, warehouse.rejects
    settings = json.loads(args.log_db.read_text(encoding="utf-8"))
    table = settings.get("tables", {}).get("class_logs", "class_logs")
    return DatabaseLog(Database(spark, settings["options"]), table), warehouse.rejects


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _run_daily(spark: SparkSession, args: Arguments) -> None:
    """Load the log for classes that finished on the run date."""
    targets = _get_log_and_reject_targets(spark, args)
    class_log.run_daily(
        _create_source(spark, args), *targets, args.run_date, args.through
    )


def _run_history(spark: SparkSession, args: Arguments) -> None:
    """Load the class log for all run dates, or resume an interrupted load."""
    class_log.run_history(
        _create_source(spark, args), *_get_log_and_reject_targets(spark, args)
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill class logs from device documents."""
    source = _create_source(spark, args)
    if args.pair:
        requests = spark.createDataFrame(args.pair, BACKFILL_REQUESTS)
    else:
        requests = source.table("backfill_requests")
    class_log.run_backfill(source, requests, *_get_log_and_reject_targets(spark, args))


def _run_nightly(spark: SparkSession, args: Arguments) -> None:
    """Load the log for one run date and refresh the weekly results of its classes."""
    weekly_results.run_nightly(
        _create_source(spark, args), _create_warehouse(spark, args), args.run_date
    )


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Add the missing muscle scores to the stored log."""
    dates = [date.isoformat() for date in args.run_dates] or None
    log_upkeep.score_stored_log(_create_warehouse(spark, args).log, dates)


def _run_weekly(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the weekly results from the stored log, or merge late-arriving rows into them."""
    warehouse = _create_warehouse(spark, args)
    if args.merge:
        late_rows = conform_to_schema(spark.read.parquet(args.merge), "class_logs")
        weekly_results.merge_late_rows(warehouse.results, late_rows)
    else:
        weekly_results.rebuild_results(warehouse.log.read(), warehouse.results)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Update programs and dietitians in the stored log, and delete withdrawn clients."""
    classes, orders = _create_source(spark, args).tables("classes", "class_orders")
    log_upkeep.refresh_log(_create_warehouse(spark, args).log, classes, orders)


def _run_restate(spark: SparkSession, args: Arguments) -> None:
    """Restate the stored log from its sources and list the changed weekly results."""
    source = _create_source(spark, args)
    warehouse = _create_warehouse(spark, args)
    _write_or_show(restatement.restate_log(source, warehouse, args.kept_from), args)


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored log's numeric values with pseudonymized identifiers."""
    logs = _create_warehouse(spark, args).log.read()
    export.export_log(
        logs, args.output, args.secret_file.read_bytes(), args.min_clients
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Move old entries and documents from the warehouse's live tables to its archive."""
    source = _create_source(spark, args)
    store = ReadingStore(_create_warehouse(spark, args))
    if args.load:
        store.load(source)
    store.archive(*source.tables("classes", "class_orders"), args.cutoff)


def _run_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Snapshot the source tables to a new data folder and show a profile of the copied data."""
    snapshot.take_snapshot(_create_source(spark, args), args.output)
    snapshot.profile_sources(TableSource(spark, args.output)).show(100, truncate=False)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table from Parquet files under LANDING/TABLE."""
    build_job, input_tables = _STREAMS[args.job]
    inputs = [
        stream_table(spark, f"{args.landing}/{name}", name, args.files)
        for name in input_tables
    ]
    if build_job is live_log.live_class_log:
        tables = _create_source(spark, args).tables(
            "classes", "class_orders", "service_leaves"
        )
        inputs.append(build_course_windows(*tables))
    elif build_job is live_log.live_backfill:
        *tables, entries = _create_source(spark, args).tables(
            "classes", "class_orders", "client_entries"
        )
        inputs += [due_enrolments(*tables), entries]
    job = build_job(*inputs, location=args.location)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        _write_or_show(job.read(), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    _write_or_show(catalog.get_queries()[args.name](spark, args.data), args)


def _format_query_list() -> str:
    lines = []
    for package in catalog.PACKAGES:
        queries = catalog.get_queries(package)
        lines += [
            f"{package}:",
            *(f"  {name:28}{query.__doc__}" for name, query in queries.items()),
        ]
    return "\n".join(lines)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    source, warehouse, log_db, run_date = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_group = source.add_mutually_exclusive_group()
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument(
        "--source-db", type=Path, help="JSON settings of the source database"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the warehouse tables"
    )
    warehouse.add_argument(
        "--database", help="catalog database in which to name those tables"
    )
    log_db.add_argument(
        "--log-db", type=Path, help="JSON settings of a database for the log"
    )
    run_date.add_argument(
        "run_date", nargs="?", type=parse_run_date, help="YYYYMMDD, else yesterday"
    )
    return source, warehouse, log_db, run_date


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler in `args.run`."""
    parser = argparse.ArgumentParser(prog="courseline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    source, warehouse, log_db, run_date = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        return command

    daily = add_command("daily", _run_daily, run_date, source, warehouse, log_db)
    daily.add_argument(
        "--through", type=parse_run_date, help="last date of a range of run dates"
    )
    add_command("history", _run_history, source, warehouse, log_db)
    add_command("nightly", _run_nightly, run_date, source, warehouse)
    add_command("backfill", _run_backfill, source, warehouse, log_db).add_argument(
        "--pair",
        nargs=2,
        type=int,
        action="append",
        metavar=("CLASS_ID", "DOCUMENT_ID"),
        help="may be repeated; without it the table backfill_requests is read",
    )
    score = add_command("score", _run_score, warehouse)
    score.add_argument(
        "run_dates", nargs="*", type=parse_run_date, help="YYYYMMDD, else all"
    )
    weekly = add_command("weekly", _run_weekly, warehouse)
    weekly.add_argument(
        "--merge", metavar="PATH", help="Parquet files of late log rows"
    )
    add_command("refresh", _run_refresh, source, warehouse)
    restate = add_command("restate", _run_restate, source, warehouse)
    restate.add_argument(
        "kept_from", type=parse_run_date, help="YYYYMMDD of the first readings"
    )
    restate.add_argument("--output", help=_OUTPUT_HELP)
    export_parser = add_command("export", _run_export, warehouse)
    export_parser.add_argument(
        "--secret-file", type=Path, required=True, help="keys the pseudonyms"
    )
    export_parser.add_argument(
        "--min-clients", type=int, default=export.MIN_CLIENTS, help="per cohort"
    )
    export_parser.add_argument("--output", required=True, help="a new folder")
    archive = add_command("archive", _archive, source, warehouse)
    archive.add_argument(
        "cutoff", type=parse_run_date, help="YYYYMMDD; earlier rows may move"
    )
    archive.add_argument(
        "--load", action="store_true", help="first append the source's readings"
    )
    add_command("snapshot", _run_snapshot, source).add_argument(
        "--output", required=True, help="a new folder"
    )

    stream = add_command("stream", _run_stream, source)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument(
        "--location", required=True, help="folder of the job's tables and progress"
    )
    stream.add_argument("--files", type=int, help="most files to take in one batch")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, such as '1 minute'; else catch up and stop"
    )
    mode_group.add_argument("--output", help=_OUTPUT_HELP)

    query = add_command("query", _run_query)
    query.epilog = _format_query_list()
    query.add_argument("name", choices=catalog.get_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help=_DATA_HELP)
    query.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("courseline").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except SchemaError as error:
        raise SystemExit(str(error)) from error
