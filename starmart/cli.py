"""Build and use the star-schema warehouse from the command line."""

from __future__ import annotations

import argparse
import csv
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from starmart.plans.banking import queries as banking
from starmart.plans.indicators import queries as indicators
from starmart.plans.loans import queries as loans
from starmart.plans.loans.sheet import ACADEMIC_YEAR
from starmart.plans.schema import TABLES
from starmart.plans.warehouse import queries as warehouse
from starmart.plans.warehouse.catalog import DEFAULT_SCHEMA, register
from starmart.plans.warehouse.delivery import SUBJECTS, Delivery
from starmart.plans.warehouse.extract import build_file_manifest
from starmart.plans.warehouse.intake import land_files, land_records
from starmart.plans.warehouse.publish import publish
from starmart.plans.warehouse.refresh import (
    RETRIES,
    RETRY_DELAY_SECONDS,
    refresh_in_order,
)
from starmart.plans.warehouse.screening import screen_deliveries
from starmart.plans.warehouse.storage import Warehouse
from starmart.session import build_session
from starmart.sources.files import read_texts
from starmart.sources.jdbc import Database, create_table_statement
from starmart.sources.store import store
from starmart.streaming import contacts
from starmart.streaming.indicators import IndicatorFiles
from starmart.streaming.loans import LoanTotals

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (banking, loans, indicators, warehouse)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "campaign_ingest": contacts.CampaignIngest,
    "marketing_metrics": contacts.MarketingMetrics,
    "hourly_conversion": contacts.HourlyConversion,
    "contact_dedup": contacts.ContactDedup,
    "loan_totals": LoanTotals,
    "indicator_files": IndicatorFiles,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    return options.command(options) or 0


def _refresh(options: argparse.Namespace) -> int:
    """Reload the warehouse from each day's files; exit with 1 if any day fails validation."""
    results = refresh_in_order(
        build_session(),
        _build_deliveries(options),
        options.target,
        retries=options.retries,
        delay_seconds=options.retry_delay,
        catalog_schema=options.schema,
    )
    print(*results, sep="\n")
    return int(any(result.broken_rules for result in results))


def _screen(options: argparse.Namespace) -> int:
    """Check that CSV deliveries parse without misaligned columns; exit with 1 if any fails."""
    deliveries = [(options.subject, path) for path in options.paths]
    results = screen_deliveries(build_session(), deliveries)
    for path, result in zip(options.paths, results):
        print(f"{path}: {result}")
    return int(any(result.status != "readable" for result in results))


def _land(options: argparse.Namespace) -> None:
    """Load each day's records, including invalid ones, into the landing tables."""
    spark = build_session()
    for delivery in _build_deliveries(options):
        land_records(spark, delivery, options.data, options.time_column)


def _archive(options: argparse.Namespace) -> None:
    """Load archived files into the landing tables without parsing them."""
    land_files(
        build_session(),
        options.subject,
        options.files,
        options.data,
        options.academic_year,
    )


def _extract(options: argparse.Namespace) -> None:
    """Write a manifest of archived files and show file counts by source and status."""
    spark = build_session()
    files = (
        read_texts(spark, path)
        for path in (options.bank, options.loans, options.indicators)
    )
    manifest = store(build_file_manifest(*files), f"{options.target}/file_manifest")
    manifest.groupBy("source", "status").count().orderBy("source", "status").show()


def _status(options: argparse.Namespace) -> None:
    """Show which delivery is loaded in each warehouse table."""
    Warehouse(build_session(), options.warehouse).inventory().show(truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse tables."""
    spark = build_session()
    Warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.query), options.output)


def _register(options: argparse.Namespace) -> None:
    """Register the warehouse's current files as tables in the Spark catalog."""
    register(Warehouse(build_session(), options.warehouse), options.schema)


def _publish(options: argparse.Namespace) -> None:
    """Copy the warehouse to a relational database."""
    spark = build_session()
    properties = (
        json.loads(options.properties.read_text()) if options.properties else None
    )
    database = Database(
        spark, options.url, options.schema, properties, options.connections
    )
    publish(Warehouse(spark, options.warehouse), database)


def _ddl(options: argparse.Namespace) -> None:
    """Print the PostgreSQL DDL for the warehouse tables."""
    for spec in TABLES:
        print(create_table_statement(spec, options.schema), end=";\n\n")


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job)}")


def _run(options: argparse.Namespace) -> None:
    """Run a job over a directory of landing tables."""
    job = JOBS[options.job]
    accepts_target = "target" in inspect.signature(job).parameters
    result = job(
        build_session(), options.data, *([options.target] if accepts_target else [])
    )
    _write_or_show(result, options.output)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[options.job](build_session(), options.arrivals, options.target)
    job.start(options.files_per_batch, options.every).awaitTermination()


def _build_deliveries(options: argparse.Namespace) -> list[Delivery]:
    patterns = {
        name: getattr(options, name) for name in SUBJECTS if getattr(options, name)
    }
    return [
        Delivery(
            day,
            **{
                name: path.replace("{date}", day.isoformat())
                for name, path in patterns.items()
            },
            academic_year=options.academic_year,
            json_lines=options.json_lines,
        )
        for day in options.date
    ]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write `df` to `output` as Parquet, or print all rows as CSV, one partition at a time."""
    if output:
        df.write.parquet(output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _add_source_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--bank", required=required, help="contact CSV files")
    parser.add_argument("--loans", required=required, help="loan sheet CSV files")
    parser.add_argument("--indicators", required=required, help="country JSON files")


def _add_delivery_arguments(parser: argparse.ArgumentParser) -> None:
    date_help = "one or more drop dates; each replaces {date} in the source paths"
    parser.add_argument(
        "--date", type=date.fromisoformat, nargs="+", required=True, help=date_help
    )
    _add_source_arguments(parser, required=False)
    parser.add_argument(
        "--json-lines", action="store_true", help="one country record per line"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh)
    _add_delivery_arguments(refresh_cmd)
    refresh_cmd.add_argument("--target", required=True, help="the warehouse folder")
    refresh_cmd.add_argument(
        "--schema", help="a catalog schema, such as ml, to serve the tables in"
    )
    refresh_cmd.add_argument("--academic-year", default=ACADEMIC_YEAR)
    refresh_cmd.add_argument("--retries", type=int, default=RETRIES)
    refresh_cmd.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )

    screen_cmd = add_command("screen", _screen)
    screen_cmd.add_argument("subject", choices=("bank", "loans"))
    screen_cmd.add_argument(
        "paths", nargs="+", help="one file, folder or glob per delivery"
    )

    add_command("status", _status).add_argument("--warehouse", required=True)

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("query")
    sql_cmd.add_argument("--warehouse", required=True)
    sql_cmd.add_argument("--output", help="a new folder for the result, as Parquet")

    register_cmd = add_command("register", _register)
    register_cmd.add_argument("--warehouse", required=True)
    register_cmd.add_argument("--schema", default=DEFAULT_SCHEMA)

    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument("--warehouse", required=True)
    publish_cmd.add_argument("--url", required=True, help="a JDBC URL")
    publish_cmd.add_argument("--schema", default=DEFAULT_SCHEMA)
    publish_cmd.add_argument(
        "--properties", type=Path, help="a JSON file of connection properties"
    )
    publish_cmd.add_argument(
        "--connections", type=int, default=8, help="parallel writers per table"
    )

    add_command("ddl", _ddl).add_argument("--schema", default=DEFAULT_SCHEMA)

    extract_cmd = add_command("extract", _extract)
    _add_source_arguments(extract_cmd, required=True)
    extract_cmd.add_argument(
        "--target", required=True, help="the folder to store the manifest in"
    )

    land_cmd = add_command("land", _land)
    _add_delivery_arguments(land_cmd)
    land_cmd.add_argument("--data", required=True, help="the folder of landing tables")
    land_cmd.add_argument(
        "--time-column", help="the header or key that says when a record was written"
    )
    land_cmd.set_defaults(academic_year=ACADEMIC_YEAR)

    archive_cmd = add_command("archive", _archive)
    archive_cmd.add_argument("subject", choices=SUBJECTS)
    archive_cmd.add_argument("--files", required=True, help="a file, folder or glob")
    archive_cmd.add_argument(
        "--data", required=True, help="the folder of landing tables"
    )
    archive_cmd.add_argument(
        "--academic-year", help="for loan sheets, such as 2007-2008"
    )

    add_command("jobs", _jobs)

    run_cmd = add_command("run", _run)
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="the folder of landing tables")
    run_cmd.add_argument(
        "--target", help="where a job that stores tables keeps them between runs"
    )
    run_cmd.add_argument("--output", help="a new folder for the result, as Parquet")

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--arrivals", required=True, help="the folder that Parquet files land in"
    )
    stream_cmd.add_argument(
        "--target", required=True, help="the folder for outputs and checkpoint"
    )
    stream_cmd.add_argument(
        "--every", help='keep running, with a batch at most every e.g. "1 minute"'
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    return parser
