"""Load, query and geocode hourly weather-station reports on Spark."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import all_queries
from skyledger.errors import DataError
from skyledger.operators import csv_records
from skyledger.plans.geocoding import station_addresses
from skyledger.plans.ingest.monthly_load import import_valid_files, load_monthly_files
from skyledger.plans.store.access import run_sql
from skyledger.session import build_session
from skyledger.sources.csv_files import read_files
from skyledger.sources.exports import write_parquet
from skyledger.sources.stored_table import read_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show its first rows. On invalid input, print an error and return 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    try:
        spark = SparkSession.getActiveSession() or build_session()
        args.job(spark, args).show(args.rows, truncate=False)
    except (DataError, AnalysisException, FileNotFoundError, FileExistsError) as error:
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and load monthly CSV files as one batch, and report the hottest day."""
    lookup = read_table(spark, args.regions) if args.regions else None
    return load_monthly_files(spark, args.files, args.output, lookup, args.batch_id)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report whether each CSV file can be loaded, without writing anything."""
    files = csv_records.audit_files(read_files(spark, args.files))
    return files.drop("batch_id", "header_line", "last_block", "header_width").orderBy(
        "file_name"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an SQL statement on a stored table, exposed as `weather`."""
    return run_sql(spark, args.statement, args.table, header_names=args.header_names)


def _coordinates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate monthly CSV files and export their station coordinates."""
    error_log = args.error_log or f"{args.output.rstrip('/')}_error_log"
    try:
        valid_df = import_valid_files(spark, args.files, error_log)
    except DataError as error:
        raise DataError(f"{error} See {error_log}.") from error
    return station_addresses.export_coordinates(valid_df, args.output)


def _geocode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reverse geocode exported coordinates and write the addresses as CSV."""
    points = station_addresses.read_coordinates(spark, args.coordinates)
    if args.places:
        addresses = station_addresses.geocode_from_gazetteer(
            points, read_table(spark, args.places)
        )
    else:
        addresses = station_addresses.geocode_from_replies(
            points, read_table(spark, args.replies)
        )
    return station_addresses.export_addresses(addresses, args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    result = all_queries()[args.query](spark, args.data_dir)
    return (
        write_parquet(result, args.output, mode="overwrite") if args.output else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        subparser.set_defaults(job=job)
        return subparser

    load = add_command("load", _load)
    load.add_argument("files", nargs="+")
    load.add_argument(
        "--output", required=True, help="folder for `curated` and `error_log`"
    )
    load.add_argument("--regions", help="Parquet lookup of region and country")
    load.add_argument(
        "--batch-id", type=int, default=1, help="the batch to add or replace"
    )

    add_command("audit", _audit).add_argument("files", nargs="+")

    sql = add_command("sql", _sql)
    sql.add_argument("table", help="a stored table, or any Parquet path")
    sql.add_argument("statement")
    sql.add_argument(
        "--header-names", action="store_true", help="name columns as the CSVs do"
    )

    coordinates = add_command("coordinates", _coordinates)
    coordinates.add_argument("files", nargs="+")
    coordinates.add_argument("--output", required=True, help="folder for the CSV")
    coordinates.add_argument(
        "--error-log", help="folder for faults; default: <output>_error_log"
    )

    geocode = add_command("geocode", _geocode)
    geocode.add_argument("coordinates", help="what the `coordinates` command wrote")
    geocode.add_argument("--output", required=True, help="folder for the CSV")
    source = geocode.add_mutually_exclusive_group(required=True)
    source.add_argument("--places", help="Parquet gazetteer")
    source.add_argument("--replies", help="Parquet table of a geocoder's raw replies")

    run = add_command("run", _run)
    run.add_argument("query", choices=all_queries(), metavar="query", help="see `list`")
    run.add_argument("data_dir")
    run.add_argument("--output", help="folder for the whole result, as Parquet")
    return parser
