"""The command line: replicate or verify databases, bulk-load files, or run a ready-made job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from changeloom.functions.json_text import MESSAGE_ZONE
from changeloom.jobs.inputs import BATCH_BYTES_SETTING
from changeloom.jobs.registry import discover_jobs
from changeloom.jobs.replication import check_replica
from changeloom.operators.validation import derive_column_rules
from changeloom.plans.catalog import TableName
from changeloom.plans.dialects import DerbyDialect, MySqlDialect, OracleDialect
from changeloom.plans.routing import Routing
from changeloom.session import build_session
from changeloom.sinks import bulk
from changeloom.sinks.database import DatabaseSink, DatabaseTargets
from changeloom.sinks.fan_out import MAX_CONCURRENT_WRITES
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import Journal, StoredTable
from changeloom.sinks.warehouse import Warehouse
from changeloom.sources.database import (
    CHUNK_SIZE,
    FETCH_SIZE,
    Database,
    read_source_columns,
)
from changeloom.sources.envelopes import ENVELOPE_LOG_SCHEMA
from changeloom.sources.files import READABLE_LINE_RULE, FileLog, read_csv
from changeloom.sources.gtids import gtid_set
from changeloom.sources.snapshot import Snapshot
from changeloom.sources.startup import INITIAL, START_MODES, LogOffset, StartPoint
from changeloom.streaming.counters import SinkCounters
from changeloom.streaming.runner import StreamOptions
from changeloom.streaming.sync import DatabaseSync

DIALECTS = {"mysql": MySqlDialect, "oracle": OracleDialect, "derby": DerbyDialect}

_CONNECTION_HELP = (
    "JSON file with url, dialect and JDBC properties such as user and password"
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if one is needed and none is provided."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = ArgumentParser(prog="changeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    _add_run_arguments(subparsers.add_parser("run", help="run a ready-made job"))
    _add_load_arguments(
        subparsers.add_parser("load", help="bulk-load files into a stored table")
    )
    _add_sync_arguments(
        subparsers.add_parser("sync", help="replicate databases from a capture stream")
    )
    _add_verify_arguments(
        subparsers.add_parser("verify", help="compare a replica with its source")
    )
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(spark or build_session(f"changeloom {args.command}"), args)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(action=_run_job)
    parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--work", help="folder for the job's tables and progress; reuse it to resume"
    )
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of showing it"
    )
    parser.add_argument(
        "--max-bytes", type=int, help="about how much of a log to take per batch"
    )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    if args.max_bytes:
        spark.conf.set(BATCH_BYTES_SETTING, args.max_bytes)
    job = discover_jobs()[args.job]
    kwargs = (
        {"work_dir": args.work}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.data, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(action=_run_load)
    parser.add_argument("--input", required=True, help="folder of the files to load")
    parser.add_argument(
        "--csv-columns", help="the input is CSV with this header, not Parquet"
    )
    parser.add_argument(
        "--order", required=True, help="integer column that gives the input order"
    )
    parser.add_argument(
        "--target", required=True, help="folder of the table; created if missing"
    )
    parser.add_argument(
        "--columns", required=True, help="such as 'id int not null, name varchar(9)'"
    )
    parser.add_argument("--key", nargs="*", default=[])
    parser.add_argument("--policy", choices=bulk.POLICIES, default=bulk.REPLACE)
    parser.add_argument("--method", choices=bulk.METHODS, default=bulk.FULL)
    parser.add_argument("--max-error-rows", type=int, default=0)
    parser.add_argument("--parallelism", type=int)
    parser.add_argument("--rejects", help="folder for the bad rows and their reasons")
    parser.add_argument("--name", help="a load with a name is not repeated")


def _run_load(spark: SparkSession, args: Namespace) -> None:
    options = bulk.LoadOptions(
        args.policy, args.method, args.max_error_rows, args.parallelism
    )
    rules = derive_column_rules(StructType.fromDDL(args.columns), args.key)
    schema = StructType([rule.field() for rule in rules])
    if args.csv_columns:
        csv_schema = StructType()
        for name in args.csv_columns.split(","):
            csv_schema.add(name, "long" if name == args.order else "string")
        input_df, rules = read_csv(spark, args.input, csv_schema), [
            READABLE_LINE_RULE,
            *rules,
        ]
    else:
        input_df = spark.read.parquet(args.input)
    if args.key:
        target = KeyedTable(spark, args.target).create(schema, args.key)
    else:
        target = StoredTable(spark, args.target).create(schema)
    try:
        bulk.bulk_load(
            target,
            input_df,
            rules,
            args.order,
            options,
            rejects_path=args.rejects,
            name=args.name,
        )
    except bulk.LoadError as error:
        error.evidence.show()
        raise SystemExit(f"nothing was loaded: {error}") from error


def _add_table_filter_arguments(parser) -> None:
    parser.add_argument("--databases", help="pattern for whole database names")
    parser.add_argument("--including", help="pattern for whole table names")
    parser.add_argument("--excluding", help="pattern for whole table names")


def _add_verify_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(action=_run_verify)
    parser.add_argument(
        "--source", required=True, help="folder of the source warehouse"
    )
    parser.add_argument(
        "--replica", required=True, help="folder of the replicated warehouse"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the findings and verdicts"
    )
    _add_table_filter_arguments(parser)


def _run_verify(spark: SparkSession, args: Namespace) -> None:
    table_filter = Routing(args.databases, args.including, args.excluding)
    warehouses = Warehouse(spark, args.source), Warehouse(spark, args.replica)
    mismatches_df, summary_df = check_replica(*warehouses, table_filter, args.output)
    summary_df.orderBy("agrees", *summary_df.columns).show(100, truncate=False)
    if mismatch_count := mismatches_df.count():
        raise SystemExit(f"{mismatch_count} rows disagree")


def _add_sync_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(action=_run_sync)
    source = parser.add_argument_group("source")
    source.add_argument(
        "--log", required=True, help="Parquet folder of seq and envelope"
    )
    schema_source = source.add_mutually_exclusive_group(required=True)
    schema_source.add_argument(
        "--catalog", help="Parquet table of the source's columns"
    )
    schema_source.add_argument("--source-connection", help=_CONNECTION_HELP)
    source.add_argument(
        "--zone", default=MESSAGE_ZONE, help="zone of the TIMESTAMP values"
    )
    _add_table_filter_arguments(source)

    snapshot = parser.add_argument_group("snapshot")
    snapshot.add_argument(
        "--copy-snapshot", action="store_true", help="first copy tables by JDBC"
    )
    snapshot.add_argument(
        "--chunk-column", nargs=3, action="append", metavar=("DB", "TABLE", "COLUMN")
    )
    snapshot.add_argument(
        "--chunk-size", type=int, default=CHUNK_SIZE, help="rows per task"
    )
    snapshot.add_argument(
        "--fetch-size", type=int, default=FETCH_SIZE, help="rows per round trip"
    )

    target = parser.add_argument_group("target")
    sink = target.add_mutually_exclusive_group(required=True)
    sink.add_argument("--warehouse", help="folder for the target databases")
    sink.add_argument("--target-connection", help=_CONNECTION_HELP)
    target.add_argument(
        "--quarantine", help="folder for the messages that cannot be applied"
    )
    target.add_argument(
        "--counters", help="folder for the counts of each table's changes"
    )
    target.add_argument("--concurrent-tables", type=int, default=MAX_CONCURRENT_WRITES)
    target.add_argument(
        "--batch-size", type=int, default=DatabaseSink.batch_size, help="for JDBC"
    )
    target.add_argument("--connections", type=int, default=DatabaseSink.parallelism)
    target.add_argument("--target-database")
    target.add_argument("--prefix", default="")
    target.add_argument("--suffix", default="")
    target.add_argument(
        "--merge", nargs=2, action="append", metavar=("PATTERN", "TABLE")
    )
    for flag, help_text in {
        "keep-source": "add the source table to the key of merged tables",
        "apply-defaults": "give null fields their column's default",
        "ignore-incompatible": "leave out tables with unsupported types instead of failing",
        "strict": "fail on bad JSON or an unknown op",
        "case-sensitive": "quote all names in an Oracle database",
        "create-only": "create the tables and stop",
    }.items():
        target.add_argument(f"--{flag}", action="store_true", help=help_text)

    start = parser.add_argument_group("start point")
    start.add_argument("--start-mode", choices=START_MODES, default=INITIAL)
    start.add_argument("--timestamp-ms", type=int)
    start.add_argument("--log-file")
    for flag in ("log-pos", "skip-events", "skip-rows"):
        start.add_argument(f"--{flag}", type=int, default=0)
    start.add_argument("--gtid-set", help="applied transactions, such as server:1-5:9")

    stream = parser.add_argument_group("streaming")
    stream.add_argument(
        "--checkpoint", help="folder for progress; without it, run one batch"
    )
    stream.add_argument(
        "--interval", help="such as '1 second'; without it, stop when caught up"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="about how much of the log to take per batch"
    )
    stream.add_argument("--max-retries", type=int, default=3)
    stream.add_argument("--job-name")


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    start = _build_start_point(spark, args)
    source = args.source_connection and _database(spark, args.source_connection, args)
    target = args.target_connection and _database(spark, args.target_connection, args)
    if args.copy_snapshot and not source:
        raise SystemExit("--copy-snapshot needs --source-connection")
    routing = _build_routing(args)
    sink_options = {"batch_size": args.batch_size, "parallelism": args.connections}
    sync = DatabaseSync(
        (
            read_source_columns(source, routing)
            if source
            else spark.read.parquet(args.catalog)
        ),
        (
            DatabaseTargets(target, **sink_options)
            if target
            else Warehouse(spark, args.warehouse)
        ),
        routing,
        counters=SinkCounters(spark, args.counters) if args.counters else None,
        concurrent_tables=args.concurrent_tables,
        quarantine=Journal(spark, args.quarantine) if args.quarantine else None,
        ignore_incompatible=args.ignore_incompatible,
        keep_source=args.keep_source,
        apply_defaults=args.apply_defaults,
        strict=args.strict,
        zone=args.zone,
    )
    if args.create_only:
        sync.create_tables()
        return
    snapshot = None
    if args.copy_snapshot:
        chunk_columns = {
            TableName(db, table): name for db, table, name in args.chunk_column or ()
        }
        snapshot = Snapshot(source, chunk_columns, args.chunk_size, args.fetch_size)
    change_log = FileLog(spark, args.log, ENVELOPE_LOG_SCHEMA, max_bytes=args.max_bytes)
    if args.checkpoint is None:
        sync.run_once(change_log, start, snapshot)
    else:
        options = StreamOptions(
            args.checkpoint, args.interval, args.max_retries, args.job_name
        )
        sync.follow(change_log, options, start, snapshot).awaitTermination()


def _build_routing(args: Namespace) -> Routing:
    return Routing(
        databases=args.databases,
        including=args.including,
        excluding=args.excluding,
        target_database=args.target_database,
        prefix=args.prefix,
        suffix=args.suffix,
        merge_patterns=[pattern for pattern, _ in args.merge or ()],
        merge_targets=[table for _, table in args.merge or ()],
    )


def _build_start_point(spark: SparkSession, args: Namespace) -> StartPoint:
    offset_args = (args.log_file, args.log_pos, args.skip_events, args.skip_rows)
    return StartPoint(
        mode=args.start_mode,
        timestamp_ms=args.timestamp_ms,
        offset=LogOffset(*offset_args) if args.log_file else None,
        applied_gtids=gtid_set(spark, args.gtid_set) if args.gtid_set else None,
    )


def _database(spark: SparkSession, path: str, args: Namespace) -> Database:
    """Load JDBC connection settings from a file, which keeps passwords out of the process list."""
    properties = json.loads(Path(path).read_text())
    url = properties.pop("url")
    dialect_cls = DIALECTS[properties.pop("dialect", "mysql")]
    options = (
        {"case_insensitive": not args.case_sensitive}
        if dialect_cls is OracleDialect
        else {}
    )
    return Database(spark, url, dialect_cls(**options), properties)
