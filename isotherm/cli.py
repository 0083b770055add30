"""Run the loading and reporting jobs, or any query, from the command line."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from isotherm.errors import MissingInputError, RejectedRowsError
from isotherm.functions.text import is_country_code
from isotherm.plans import compaction, ingest, maintenance, publish, reporting
from isotherm.plans.observation_store import ObservationStore
from isotherm.plans.progress import DEFAULT_RUN
from isotherm.plans.rebuild import rebuild
from isotherm.queries.registry import all_queries
from isotherm.session import build_session
from isotherm.sources.exports import FORMATS, write_export
from isotherm.sources.lake import Lake
from isotherm.sources.line_archive import archive_downloads
from isotherm.sources.warehouse import Warehouse
from isotherm.sources.year_files import YearFiles
from isotherm.streaming.landing import start_loading


def country_code(text: str) -> str:
    if not is_country_code(text):
        raise ArgumentTypeError(f"{text!r} is not two capital letters")
    return text


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "a Spark KEY=VALUE",
    },
    "--files": {"required": True, "help": "folder of the YEAR.csv.gz files"},
    "--no-header": {
        "action": "store_true",
        "help": "the files begin with data, not names",
    },
    "--catalogue": {"required": True, "help": "the fixed-width station file"},
    "--lake": {"required": True, "help": "root of the Parquet lake"},
    "--database": {
        "default": "weather",
        "help": "the warehouse's database (%(default)s)",
    },
    "--location": {"help": "the warehouse's folder"},
    "--year": {"type": int, "required": True},
    "--years": {"type": int, "nargs": "+", "required": True},
    "--country": {"type": country_code, "required": True, "help": "such as VM"},
    "--run": {
        "default": DEFAULT_RUN,
        "help": "a new label redoes even what is up to date",
    },
    "--changes": {"required": True, "help": "Parquet files of the change feed"},
    "--version": {"type": int, "required": True},
    "--days": {
        "type": int,
        "default": 30,
        "help": "how long versions are kept (%(default)s)",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the table instead of appending",
    },
    "--strict": {"action": "store_true", "help": "fail if any row does not convert"},
    "--interval": {
        "help": 'keep running, such as every "1 minute"; else stop when caught up'
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--data": {"required": True, "help": "the snapshot folder"},
    "--output": {
        "help": "folder to replace with the result; without it, some rows are shown"
    },
    "--format": {"choices": FORMATS, "default": "parquet"},
}
FILE_OPTIONS = ("--files", "--no-header")
WAREHOUSE_OPTIONS = ("--database", "--location")
STORAGE_OPTIONS = ("--lake", *WAREHOUSE_OPTIONS)


def _files(spark: SparkSession, args: Namespace) -> YearFiles:
    return YearFiles(spark, args.files, header=not args.no_header)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _open_stores(spark: SparkSession, args: Namespace) -> tuple[Lake, Warehouse]:
    return Lake(spark, args.lake), _open_warehouse(spark, args)


def _ingest_year(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one year of the lake from its source file."""
    ingest.ingest_year(_files(spark, args), Lake(spark, args.lake), args.year)


def _ingest_validated(spark: SparkSession, args: Namespace) -> None:
    """Load the valid lines of all files, which must have headers, and quarantine the rest."""
    lake, warehouse = _open_stores(spark, args)
    ingest.ingest_with_quarantine(archive_downloads(spark, args.files), lake, warehouse)
    warehouse.table(ingest.INGEST_COUNTS_TABLE).show()


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Stream chunks of the yearly files into a dedicated lake as they arrive."""
    start_loading(args.files, Lake(spark, args.lake), args.interval).awaitTermination()


def _load_stations(spark: SparkSession, args: Namespace) -> None:
    """Load the station catalogue into the lake and the warehouse."""
    ingest.load_stations(args.catalogue, *_open_stores(spark, args), args.replace)


def _upsert_stations(spark: SparkSession, args: Namespace) -> None:
    """Upsert a new catalogue into the station table and the lake."""
    maintenance.upsert_stations(args.catalogue, *_open_stores(spark, args))


def _compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in the lake's partitions."""
    compaction.compact(Lake(spark, args.lake))


def _store_observations(spark: SparkSession, args: Namespace) -> None:
    """Initialise the versioned table of corrected observations from the lake."""
    lake, warehouse = _open_stores(spark, args)
    print(f"version {ObservationStore(warehouse).load(lake.observations())}")


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed batch into the corrected observations as a new version."""
    changes = spark.read.parquet(args.changes)
    print(f"version {ObservationStore(_open_warehouse(spark, args)).merge(changes)}")


def _restore_version(spark: SparkSession, args: Namespace) -> None:
    """Restore an earlier version of the corrected observations as the latest version."""
    print(
        f"version {ObservationStore(_open_warehouse(spark, args)).restore(args.version)}"
    )


def _expire_versions(spark: SparkSession, args: Namespace) -> None:
    """Expire old versions of the corrected observations and list the unreferenced folders."""
    for folder in ObservationStore(_open_warehouse(spark, args)).expire(args.days):
        print(folder)


def _publish_country(spark: SparkSession, args: Namespace) -> None:
    """Append one year of a country's data from the lake to its raw table."""
    publish.publish_country(*_open_stores(spark, args), args.year, args.country)


def _publish_all(spark: SparkSession, args: Namespace) -> None:
    """Publish every country and year in the lake."""
    publish.publish_all_countries(*_open_stores(spark, args), run=args.run)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load several years and publish a country's rows for each."""
    publish.backfill(
        _files(spark, args),
        *_open_stores(spark, args),
        args.years,
        args.country,
        args.run,
    )


def _publish_yearly_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish a country's temperature report for each year."""
    lake, warehouse = _open_stores(spark, args)
    for year in args.years:
        lake.require(year, args.country)
    reporting.publish_yearly_reports(
        lake, warehouse, args.years, args.country, args.run
    ).show()


def _rebuild_daily_table(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a country's daily temperature table."""
    reporting.build_daily_table(_open_warehouse(spark, args), args.country, args.strict)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from the downloaded files to a country's reports."""
    sources = (_files(spark, args), args.catalogue)
    rebuild(
        *sources, *_open_stores(spark, args), args.years, args.country, args.run
    ).show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a snapshot folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_export(result, args.output, args.format)
    else:
        result.show(truncate=False)


COMMANDS = {
    "ingest-year": (_ingest_year, (*FILE_OPTIONS, "--lake", "--year")),
    "ingest-checked": (_ingest_validated, ("--files", *STORAGE_OPTIONS)),
    "stream-files": (_stream_files, ("--files", "--lake", "--interval")),
    "load-stations": (_load_stations, ("--catalogue", *STORAGE_OPTIONS, "--replace")),
    "upsert-stations": (_upsert_stations, ("--catalogue", *STORAGE_OPTIONS)),
    "compact-lake": (_compact_lake, ("--lake",)),
    "store-observations": (_store_observations, STORAGE_OPTIONS),
    "merge-changes": (_merge_changes, ("--changes", *WAREHOUSE_OPTIONS)),
    "restore-version": (_restore_version, ("--version", *WAREHOUSE_OPTIONS)),
    "expire-versions": (_expire_versions, ("--days", *WAREHOUSE_OPTIONS)),
    "publish-country": (_publish_country, (*STORAGE_OPTIONS, "--year", "--country")),
    "publish-all": (_publish_all, (*STORAGE_OPTIONS, "--run")),
    "backfill": (
        _backfill,
        (*FILE_OPTIONS, *STORAGE_OPTIONS, "--years", "--country", "--run"),
    ),
    "yearly-reports": (
        _publish_yearly_reports,
        (*STORAGE_OPTIONS, "--years", "--country", "--run"),
    ),
    "daily-table": (
        _rebuild_daily_table,
        (*WAREHOUSE_OPTIONS, "--country", "--strict"),
    ),
    "rebuild": (
        _rebuild,
        (
            *FILE_OPTIONS,
            "--catalogue",
            *STORAGE_OPTIONS,
            "--years",
            "--country",
            "--run",
        ),
    ),
    "query": (_run_query, ("name", "--data", "--output", "--format")),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="isotherm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for option in (*options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    handler, _ = COMMANDS[args.command]
    try:
        handler(build_session(settings=dict(args.conf)), args)
    except (MissingInputError, RejectedRowsError) as error:
        print(f"isotherm: {error}", file=sys.stderr)
        return 1
    return 0
