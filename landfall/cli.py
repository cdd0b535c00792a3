"""Command-line interface: `python -m landfall <command>`.

The exit code is 1 if a data quality check fails, and 2 if an argument or input is invalid.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from landfall.analytics.reports import MONTHLY_REPORTS
from landfall.periods import Period
from landfall.plans import build, ingestion, loading, maintenance, publishing, recovery
from landfall.plans.cleaning import REQUIRED_COLUMNS
from landfall.plans.lake import DAY_PARTITION_COLUMNS, Lake
from landfall.plans.model import STATIC_STAGING
from landfall.plans.star import StoredStarSchema
from landfall.plans.warehouse import COUNTRY_SPECS_BY_KEY, Warehouse, get_table_sizes
from landfall.quality import constraints
from landfall.quality.checks import CheckFailed, require_passed
from landfall.runtime.scratch import materialize
from landfall.runtime.session import build_session
from landfall.sources import sas, staging
from landfall.sources.inputs import Inputs
from landfall.sources.jdbc import Database
from landfall.streaming.plumbing import run_available_now
from landfall.streaming.warehouse import sync_from_lake


def _month(text: str) -> Period:
    month_start = datetime.strptime(text, "%Y-%m")
    return Period.of_month(month_start.year, month_start.month)


def _location(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


_ARGUMENTS = {
    "--inputs": {
        "required": True,
        "help": "folder of <name>.parquet or <name>.csv datasets",
    },
    "--input": {
        "type": _location,
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "a dataset that lies elsewhere",
    },
    "--lake": {"required": True, "help": "folder of the lake"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--country-key": {"choices": list(COUNTRY_SPECS_BY_KEY), "default": "country"},
    "--airport-key": {"choices": ["ident", "iata_code"], "default": "ident"},
    "--month": {"type": _month, "required": True, "metavar": "YYYY-MM"},
    "--year": {"type": int, "required": True},
    "--append": {"action": "store_true", "help": "keep the day's stored facts"},
    "--truncate": {"action": "store_true", "help": "empty the table first"},
    "--format": {"choices": staging.FILE_FORMATS, "required": True},
    "--pattern": {"default": "*", "help": "glob that file names must match"},
    "--delimiter": {"default": ","},
    "--multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--small-bytes": {"type": int, "default": maintenance.SMALL_FILE_BYTES},
    "--days": {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for files this often",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "day": {"type": date.fromisoformat},
    "first": {"type": date.fromisoformat},
    "last": {"type": date.fromisoformat},
    "folder": {"help": "folder of delivered files"},
    "dataset": {"choices": list(STATIC_STAGING)},
    "name": {"choices": list(MONTHLY_REPORTS)},
    "query": {},
}
_INPUT_ARGS = ("--inputs", "--input")
_FILE_ARGS = ("--format", "--pattern", "--delimiter", "--multi-line")
_LOAD_ARGS = ("--lake", "--warehouse", "--country-key", "--airport-key")

_COMMANDS: dict[Callable, Sequence[str]] = {}


class Options(argparse.Namespace):
    """Parsed arguments and Spark session, with helpers to open the inputs, lake and warehouse."""

    spark: SparkSession
    country_key = "country"
    airport_key = "ident"

    def open_inputs(self) -> Inputs:
        return Inputs(self.spark, self.inputs, dict(self.input))

    def open_raw_arrivals(self) -> DataFrame:
        return self.open_inputs().read_checked("raw_arrivals", REQUIRED_COLUMNS)

    def open_lake(self) -> Lake:
        return Lake(self.spark, self.lake)

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse, self.country_key, self.airport_key)

    def show(self, df: DataFrame) -> None:
        df.show(self.rows, truncate=False)


def _command(*arg_names: str) -> Callable:
    def register(handler: Callable[[Options], None]) -> Callable:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_command(*_INPUT_ARGS, *_LOAD_ARGS, "--month")
def build_all(options: Options) -> None:
    """Run the full pipeline from raw inputs to one month's report tables."""
    warehouse = options.open_warehouse()
    reports = build.build(
        options.open_inputs(), options.open_lake(), warehouse, options.month
    )
    options.show(get_table_sizes([*warehouse.model, warehouse.rejects, *reports]))


@_command(*_INPUT_ARGS, "--lake")
def extract(options: Options) -> None:
    """Write the cleaned arrivals and both temperature snapshots to the lake."""
    lake = options.open_lake()
    lake.extract(options.open_inputs())
    options.show(lake.summary())


@_command(*_INPUT_ARGS, "--lake")
def extract_temperatures(options: Options) -> None:
    """Write just the two temperature snapshots to the lake."""
    lake = options.open_lake()
    lake.extract_temperatures(options.open_inputs())
    options.show(get_table_sizes([lake.city_temperatures, lake.country_temperatures]))


@_command("folder", "--year", "--lake")
def ingest_sas(options: Options) -> None:
    """Ingest a year's monthly SAS7BDAT files into the lake, skipping those already ingested."""
    files = sas.read_folder(options.spark, options.folder)
    options.show(ingestion.ingest_files(files, options.year, options.open_lake()))


@_command(*_INPUT_ARGS, "--lake")
def ingest_months(options: Options) -> None:
    """Ingest pending or incomplete monthly batches into the lake."""
    months = ingestion.MonthlyIngest(
        options.open_raw_arrivals(), options.open_lake()
    ).run()
    print(f"ingested {len(months)} deliveries")


@_command(*_INPUT_ARGS, "--lake", "--warehouse")
def bootstrap(options: Options) -> None:
    """Truncate all warehouse tables and stage the six static inputs."""
    warehouse = options.open_warehouse()
    warehouse.bootstrap(options.open_inputs(), options.open_lake())
    options.show(get_table_sizes(warehouse.tables))


@_command("dataset", "folder", "--warehouse", *_FILE_ARGS, "--truncate")
def stage(options: Options) -> None:
    """Load source files into a staging table, rejecting any file with a malformed line."""
    table = options.open_warehouse().staging[options.dataset]
    bad_lines = staging.stage_files(
        options.folder,
        options.format,
        table,
        options.pattern,
        options.delimiter,
        options.truncate,
        options.multi_line,
    )
    options.show(get_table_sizes([table]))
    if not bad_lines.isEmpty():
        options.show(bad_lines.drop("line_text").orderBy("file_name", "line_no"))
        raise CheckFailed(
            "the files with these bad lines were refused; all others were loaded"
        )


@_command("day", *_LOAD_ARGS, "--append")
def load_day(options: Options) -> None:
    """Load one daily lake partition into the warehouse and reconcile it."""
    loading.load_day(
        options.open_lake(), options.open_warehouse(), options.day, options.append
    )
    print(f"loaded {options.day}")


@_command("first", "last", *_LOAD_ARGS)
def backfill(options: Options) -> None:
    """Backfill a date range from the lake in one pass, then fail if any day was empty."""
    period = Period(options.first, options.last)
    daily_results = loading.backfill(
        options.open_lake(), options.open_warehouse(), period
    )
    options.show(daily_results.orderBy("run_date"))
    require_passed(daily_results.select("run_date", "passed"), "every day has arrivals")


@_command(*_LOAD_ARGS)
def catch_up(options: Options) -> None:
    """Load the lake partitions that are new, changed or partially loaded."""
    partitions = recovery.catch_up(options.open_lake(), options.open_warehouse())
    print(f"loaded {len(partitions)} partitions")


@_command(*_INPUT_ARGS, *_LOAD_ARGS)
def add_late(options: Options) -> None:
    """Append late-arriving raw records to the lake and reload the affected days."""
    raw = options.open_raw_arrivals()
    days = recovery.add_late_arrivals(
        raw, options.open_lake(), options.open_warehouse()
    )
    print(f"reloaded {len(days)} days")


@_command("folder", "--year", *_LOAD_ARGS)
def add_sas(options: Options) -> None:
    """Ingest a year's new SAS7BDAT files into the lake and load them into the warehouse."""
    files = sas.read_folder(options.spark, options.folder)
    lake = options.open_lake()
    warehouse = options.open_warehouse()
    options.show(recovery.add_deliveries(files, options.year, lake, warehouse))


@_command(*_LOAD_ARGS)
def refile(options: Options) -> None:
    """Move misplaced arrivals to the correct daily partition and reload the affected days."""
    moves = maintenance.relocate_misplaced_arrivals(
        options.open_lake(), options.open_warehouse()
    )
    options.show(moves.orderBy(*DAY_PARTITION_COLUMNS))


@_command("--lake", "--small-bytes")
def compact(options: Options) -> None:
    """Compact the small files in each lake partition."""
    lake = options.open_lake()
    maintenance.compact(lake, options.small_bytes)
    print(f"the lake holds {lake.arrivals.files().count()} files of arrivals")


@_command(*_LOAD_ARGS, "--checkpoint", "--every")
def follow(options: Options) -> None:
    """Incrementally load the days with new lake files since the last run."""
    writer = sync_from_lake(
        options.open_lake(), options.open_warehouse(), options.checkpoint
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


@_command("--warehouse", "--country-key")
def audit(options: Options) -> None:
    """Validate the stored star schema against its key, not-null and string length constraints."""
    findings = materialize(
        constraints.audit_constraints(options.open_warehouse().model)
    )
    options.show(findings.orderBy("table_name"))
    constraints.require_integrity(findings)


@_command("name", "--warehouse", "--month")
def report(options: Options) -> None:
    """Show a standard report for one month."""
    options.show(
        MONTHLY_REPORTS[options.name](
            StoredStarSchema(options.open_warehouse(), options.month)
        )
    )


@_command("query", "--warehouse")
def sql(options: Options) -> None:
    """Run SQL over the warehouse tables."""
    options.show(options.open_warehouse().sql(options.query))


@_command("--warehouse", "--country-key", "--url", "--days")
def publish(options: Options) -> None:
    """Publish new dimension rows and the facts for some or all days to a relational database."""
    warehouse = options.open_warehouse()
    database = Database(options.spark, options.url)
    publishing.publish(
        warehouse, database, Period(*options.days).days() if options.days else None
    )
    for table in warehouse.model:
        print(f"{table.spec.name} holds {database.count(table.spec.name)} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landfall", description="A warehouse of border arrivals."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv, Options())
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options.spark = build_session(options.master)
    try:
        options.run(options)
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 2
    return 0
