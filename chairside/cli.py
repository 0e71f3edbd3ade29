"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chairside.functions.numbers import MoneyFormat
from chairside.kpis.totals import StarTotals
from chairside.layouts import LayoutError
from chairside.ledger.store import Load
from chairside.plans import anonymize, ledger, reporting, sheets, warehouse
from chairside.plans.silver import SilverStore
from chairside.quality.constraints import ConstraintViolation
from chairside.session import build_session
from chairside.sources.csv_tables import export_csv
from chairside.sources.database import Database, TableUnavailable
from chairside.sources.tables import read_folder, replace_table
from chairside.sources.workbooks import convert_workbooks
from chairside.streaming.intake import ExportLoader

QUERY_PACKAGES = (
    "sources",
    "warehouse",
    "quality",
    "ledger",
    "kpis",
    "practice",
    "stats",
    "models",
    "plans",
)

# A command runs a job and returns a DataFrame to display.
Command = Callable[[SparkSession, Namespace], DataFrame]


def discover_queries(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"chairside.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _convert_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert all workbook sheets to CSV and report corrupt or missing workbooks."""
    return read_folder(
        spark,
        f"{convert_workbooks(spark, args.landing, args.output, args.expect)}/problems",
    )


def _load_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite four typed silver tables from the workbooks in a directory and report load failures."""
    return sheets.load_workbooks(spark, args.landing, args.output)["problems"]


def _anonymize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove names and national IDs from raw patient exports and report rejected input."""
    return anonymize.anonymize_patient_exports(spark, args.landing, args.output).refused


def _load_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the silver tables with the CSV exports in a directory."""
    silver = SilverStore(spark, args.output)
    silver.replace_from(args.landing)
    return silver.file_summary()


def _load_new_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append CSV exports that landed since the last run to the silver tables."""
    loader = ExportLoader(spark, args.output, available_now=not args.keep_watching)
    loader.start(args.landing).awaitTermination()
    return loader.result()


def _read_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a database table to Parquet. The password is read from CHAIRSIDE_DB_PASSWORD."""
    database = Database(args.url, args.user, os.environ.get("CHAIRSIDE_DB_PASSWORD"))
    return replace_table(
        database.read_table(spark, args.table, args.slice_by, args.slices), args.output
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the gold tables and the star schema from silver Parquet tables or CSV exports."""
    build = (
        warehouse.build_warehouse_from_exports
        if args.from_exports
        else warehouse.build_warehouse
    )
    return warehouse.control_totals(
        build(spark, args.input, args.output, MoneyFormat(args.quote_format))
    )


def _publish_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register a stored warehouse's tables and KPI views as permanent objects in a session catalog database."""
    warehouse.publish_warehouse_catalog(spark, args.warehouse, args.database)
    return spark.sql(f"SHOW TABLES IN `{args.database}`")


def _load_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a range of delivery batches into the ledger star schema."""
    return ledger.load_ledger_star(
        spark, args.input, args.output, Load(args.after, args.until, args.quotes)
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the fourteen analysis queries on a stored warehouse and publish the results."""
    totals = StarTotals(warehouse.open_warehouse(spark, args.warehouse))
    return reporting.run_analysis_report(spark, totals, args.output).orderBy(
        "query_no", "position"
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the tables and KPI views of a stored warehouse."""
    tables = warehouse.open_warehouse(spark, args.warehouse)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    reporting.publish_kpi_views(tables)
    return spark.sql(args.statement)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a data quality audit and fail on any violation so that a scheduler can stop the build."""
    return discover_queries()[args.name](spark, args.input, strict=True)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    query = discover_queries()[args.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, args.input, output=args.output)
    else:
        result = query(spark, args.input)
        result = replace_table(result, args.output) if args.output else result
    if args.csv:
        export_csv(result, args.csv)
    return result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chairside", description="Analytics jobs for dental clinics."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    cmd_parser = add_command(
        "convert-workbooks", _convert_workbooks, "landing", "output"
    )
    cmd_parser.add_argument(
        "--expect",
        nargs="*",
        default=(),
        metavar="FILE",
        help="workbooks that should be there",
    )

    add_command("load-workbooks", _load_workbooks, "landing", "output")
    add_command("anonymize", _anonymize, "landing", "output")
    add_command("load-exports", _load_exports, "landing", "output")

    cmd_parser = add_command("load-new-exports", _load_new_exports, "landing", "output")
    cmd_parser.add_argument(
        "--keep-watching", action="store_true", help="run until stopped"
    )

    cmd_parser = add_command("read-database", _read_database, "url", "table", "output")
    cmd_parser.add_argument("--user")
    cmd_parser.add_argument(
        "--slice-by",
        required=True,
        help="an integer or date column that divides the read",
    )
    cmd_parser.add_argument(
        "--slices", type=int, default=8, help="concurrent connections"
    )

    cmd_parser = add_command("build-warehouse", _build_warehouse, "input", "output")
    cmd_parser.add_argument(
        "--quote-format",
        required=True,
        choices=[choice.value for choice in MoneyFormat],
    )
    cmd_parser.add_argument(
        "--from-exports", action="store_true", help="the input is a landing folder"
    )

    cmd_parser = add_command("load-ledger", _load_ledger, "input", "output")
    cmd_parser.add_argument(
        "--after", type=int, help="take the deliveries above this number"
    )
    cmd_parser.add_argument(
        "--until", type=int, help="take the deliveries up to this number"
    )
    cmd_parser.add_argument("--quotes", action="store_true", help="take the quotes too")

    add_command("publish-catalog", _publish_catalog, "warehouse", "database")
    add_command("report", _report, "warehouse", "output")
    add_command("sql", _sql, "warehouse", "statement")

    cmd_parser = add_command("audit", _audit, "input")
    cmd_parser.add_argument("name", choices=discover_queries(["quality"]))

    cmd_parser = add_command("query", _query, "input")
    cmd_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    cmd_parser.add_argument("--output", help="publish the result here as Parquet")
    cmd_parser.add_argument("--csv", help="publish the result here as CSV")

    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:<33}{query.__doc__.splitlines()[0]}")
        return 0
    try:
        args.command(build_session(), args).show(args.show, truncate=60)
    except (
        AnalysisException,
        ConstraintViolation,
        OSError,
        LayoutError,
        TableUnavailable,
    ) as error:
        print(f"chairside: {error}", file=sys.stderr)
        return 1
    return 0
