"""Command-line interface to load, export or watch a drop folder, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from rosterlink import queries
from rosterlink.functions.names import NAME_THRESHOLD
from rosterlink.functions.parsing import BASIC_GRADES, EXTENDED_GRADES
from rosterlink.functions.text import EXACT_COLLATION, DATABASE_COLLATION
from rosterlink.plans.attendance import AttendanceLoader
from rosterlink.plans.ingest import (
    FolderExporter,
    FolderLoader,
    get_outcome_table,
    get_status_table,
)
from rosterlink.plans.matching import LiveMatcher, Matcher
from rosterlink.plans.programs import PROGRAM_CODE
from rosterlink.plans.roster import build_clean_roster
from rosterlink.plans.synced_roster import SyncedRoster
from rosterlink.queries.linking import contact_crosswalk
from rosterlink.session import build_session
from rosterlink.sinks.append_table import (
    AppendTable,
    BucketedTable,
    CatalogTable,
    ParquetTable,
)
from rosterlink.sources.csv_files import ReadOptions
from rosterlink.sources.jdbc import Database
from rosterlink.sources.schemas import SCHEMAS
from rosterlink.sources.tables import read_table
from rosterlink.storage import exists
from rosterlink.streaming.folders import (
    FILE_STABILITY_SECONDS,
    start_load_stream,
    start_export_stream,
)
from rosterlink.streaming.runner import StreamRun

_GRADE_MAPS = {"basic": BASIC_GRADES, "extended": EXTENDED_GRADES}
_COLLATIONS = {"exact": EXACT_COLLATION, "database": DATABASE_COLLATION}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any file in a batch run failed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in sorted(get_builtin_jobs().items()):
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterlink").setLevel(logging.INFO)
    return options.command(SparkSession.getActiveSession() or build_session(), options)


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the `(spark, data_dir)` job functions in `rosterlink.queries`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: job
        for module in modules
        if not module.ispkg
        for name, job in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if job.__module__ == module.name and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input_dir", help="the folder into which the provider drops its files"
    )
    common.add_argument(
        "output_dir", help="the folder for exports, status and progress"
    )
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="DIR", help="the district's Parquet tables"
    )
    source_group.add_argument(
        "--catalog", metavar="SCHEMA", help="the same tables in Spark's catalog"
    )
    source_group.add_argument(
        "--database",
        metavar="FILE",
        type=Path,
        help="JSON with a JDBC url and its properties",
    )
    common.add_argument(
        "--threshold", type=int, default=NAME_THRESHOLD, help="name score to beat"
    )
    common.add_argument(
        "--grades", choices=_GRADE_MAPS, default="extended", help="grade codes"
    )
    common.add_argument(
        "--encoding",
        default=ReadOptions.fallback_encoding,
        help="for files that are not Unicode",
    )
    common.add_argument(
        "--guess-charsets",
        action="store_true",
        help="find each file's encoding from its bytes",
    )
    common.add_argument(
        "--dates-by-file",
        action="store_true",
        help="read dates by each file's own conventions",
    )
    common.add_argument(
        "--collation",
        choices=_COLLATIONS,
        default="exact",
        help="'database' ignores case and trailing spaces in choosing the students",
    )
    common.add_argument(
        "--watch",
        metavar="SECONDS",
        type=int,
        help="keep running, looking this often for files",
    )
    common.add_argument(
        "--settle",
        metavar="SECONDS",
        type=float,
        default=FILE_STABILITY_SECONDS,
        help="with --watch, how long a file must stay unchanged to count as finished",
    )
    common.add_argument(
        "--deliver",
        action="store_true",
        help="also hand each file back as one plain CSV file",
    )

    parser = argparse.ArgumentParser(prog="rosterlink", description=__doc__)
    commands = parser.add_subparsers(required=True)
    load = commands.add_parser(
        "load", parents=[common], help="match, export and enroll new files"
    )
    load.add_argument(
        "--program-code", type=int, default=PROGRAM_CODE, help="program to enroll in"
    )
    load.set_defaults(command=_load)
    export = commands.add_parser(
        "export", parents=[common], help="match and export, nothing more"
    )
    export.set_defaults(command=_export)
    attendance = commands.add_parser(
        "attendance", help="load the attendance files of a folder"
    )
    for name in ("input_dir", "output_dir", "data_dir"):
        attendance.add_argument(name)
    attendance.set_defaults(command=_attendance)
    compact = commands.add_parser(
        "compact", help="compact the tables that a folder job keeps"
    )
    compact.add_argument("output_dir")
    compact.set_defaults(command=_compact)
    bucket = commands.add_parser(
        "bucket", help="copy pgm into the catalog, bucketed by student"
    )
    bucket.add_argument("data_dir")
    bucket.add_argument("schema", help="the schema of the catalog that is to hold it")
    bucket.add_argument(
        "--buckets", type=int, default=256, help="no fewer than shuffle partitions"
    )
    bucket.set_defaults(command=_bucket)
    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=None
    )
    run = commands.add_parser(
        "run", help="run a ready-made job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", metavar="DIR", help="write the result here instead of showing it"
    )
    run.set_defaults(command=_run)
    return parser


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    loader = FolderLoader(
        (
            _build_matcher(spark, options)
            if options.watch is None
            else _build_live_matcher(spark, options)
        ),
        _open_table(spark, options, "pgm"),
        program_code=options.program_code,
        **_folder_job_kwargs(options),
    )
    if options.watch is None:
        return _summarize(loader.run(options.input_dir))
    return _run_until_stopped(start_load_stream(loader, **_stream_kwargs(options)))


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    exporter = FolderExporter(
        _build_matcher(spark, options), **_folder_job_kwargs(options)
    )
    if options.watch is None:
        return _summarize(exporter.run(options.input_dir))
    return _run_until_stopped(start_export_stream(exporter, **_stream_kwargs(options)))


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    get_status_table(spark, options.output_dir).compact()
    get_outcome_table(spark, options.output_dir).compact()
    SyncedRoster(spark, _roster_dir(options)).students.compact()
    return 0


def _bucket(spark: SparkSession, options: argparse.Namespace) -> int:
    table = BucketedTable(
        spark, f"{options.schema}.pgm", SCHEMAS["pgm"], "pid", options.buckets
    )
    table.create(read_table(spark, options.data_dir, "pgm"))
    return 0


def _attendance(spark: SparkSession, options: argparse.Namespace) -> int:
    crosswalk = contact_crosswalk(spark, options.data_dir)
    return _summarize(
        AttendanceLoader(spark, options.output_dir).run(options.input_dir, crosswalk)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    result = get_builtin_jobs()[options.job](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)
    return 0


def _open_table(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> AppendTable:
    if options.database:
        properties = json.loads(options.database.read_text(encoding="utf-8"))
        return Database(spark, properties.pop("url"), properties).table(name)
    if options.catalog:
        return CatalogTable(spark, f"{options.catalog}.{name}", SCHEMAS[name])
    path = f"{options.tables}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return ParquetTable(spark, path, SCHEMAS[name])


def _build_matcher(spark: SparkSession, options: argparse.Namespace) -> Matcher:
    stu, loc = (_open_table(spark, options, name).read() for name in ("stu", "loc"))
    return Matcher(
        build_clean_roster(stu, loc, _COLLATIONS[options.collation]), options.threshold
    )


def _build_live_matcher(
    spark: SparkSession, options: argparse.Namespace
) -> LiveMatcher:
    stu, loc = (_open_table(spark, options, name) for name in ("stu", "loc"))
    collation = _COLLATIONS[options.collation]
    return LiveMatcher(
        spark, stu, loc, options.threshold, collation, _roster_dir(options)
    )


def _roster_dir(options: argparse.Namespace) -> str:
    return f"{options.output_dir}/roster"


def _folder_job_kwargs(options: argparse.Namespace) -> dict:
    """Return the keyword arguments shared by the loader and the exporter."""
    return {
        "deliver": options.deliver,
        "output_dir": options.output_dir,
        "options": ReadOptions(
            fallback_encoding=options.encoding,
            guess_charsets=options.guess_charsets,
            dates_by_file=options.dates_by_file,
        ),
        "grades": _GRADE_MAPS[options.grades],
    }


def _stream_kwargs(options: argparse.Namespace) -> dict:
    """Return the keyword arguments shared by the load and export streams."""
    return {
        "input_dir": options.input_dir,
        "run": StreamRun(f"{options.output_dir}/progress", f"{options.watch} seconds"),
        "settle_seconds": options.settle,
    }


def _run_until_stopped(query: StreamingQuery) -> int:
    """Block until SIGINT or SIGTERM, then stop the query. Raise its error if it fails first."""
    received_signals = []
    for sig in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sig, lambda signum, _: received_signals.append(signum))
    while not received_signals and not query.awaitTermination(timeout=1):
        pass
    query.stop()
    return 0


def _summarize(status_df: DataFrame) -> int:
    totals = [
        F.sum(column).alias(column)
        for column in status_df.columns
        if column.endswith("_rows")
    ]
    summary_df = status_df.groupBy("status", "reason").agg(
        count("*").alias("files"), *totals
    )
    summary_df.orderBy("status", "reason").show()
    return 0 if status_df.filter("status = 'failed'").isEmpty() else 1
