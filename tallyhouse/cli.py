"""The command line, for schedulers and for a quick look at the data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans import daily, integrity, loading, publishing, reporting
from tallyhouse.plans.ingestion import CHECK_RESULTS, LoadError
from tallyhouse.queries import all_queries
from tallyhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.session import build_session
from tallyhouse.sources.csv_lines import CsvDataset
from tallyhouse.sources.landing import CsvDialect
from tallyhouse.sources.tables import table_scan, table_stream
from tallyhouse.sources.warehouse import NoSuchTable, Warehouse
from tallyhouse.streaming.loads import incremental_load

log = logging.getLogger("tallyhouse")

Options = argparse.Namespace

_OPTIONS = {
    "--input": dict(
        required=True, help="folder with a <dataset>.csv file or folder per dataset"
    ),
    "--warehouse": dict(required=True, help="root folder of the warehouse"),
    "--sources": dict(required=True, help="folder of <table>.parquet source tables"),
    "--links": dict(
        help="folder with dataset_pages.parquet, to link results to their datasets"
    ),
    "--at": dict(
        type=datetime.fromisoformat,
        help="clock that names the run; default: now in UTC",
    ),
    "--dataset": dict(
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "PATH", "COLUMNS"),
        help="a further dataset, such as: returns returns.csv 'order_id bigint, reason string'",
    ),
    "--single-line": dict(
        nargs="+",
        default=[],
        metavar="NAME",
        help="datasets without line breaks in values",
    ),
    "--ignore-headers": dict(
        action="store_true", help="load by position whatever the headers say"
    ),
    "--pages": dict(
        required=True, help="folder with dataset_pages/ and check_pages/ of JSON files"
    ),
    "--output": dict(
        help="write the rows to this new Parquet folder instead of showing the first"
    ),
}


def staging(spark: SparkSession, options: Options) -> bool:
    """Check and load the CSV datasets, then build and check the staging marts."""
    links = table_scan(spark, options.links, "dataset_pages") if options.links else None
    warehouse = Warehouse(spark, options.warehouse)
    datasets = [
        replace(
            it,
            dialect=CsvDialect(line_breaks_in_text=it.name not in options.single_line),
        )
        for it in loading.RETAIL_DATASETS
    ]
    datasets += [
        CsvDataset(name, StructType.fromDDL(ddl), path)
        for name, path, ddl in options.dataset
    ]
    return daily.run_staging(
        options.input,
        warehouse,
        _resolve_run_time(options),
        links,
        datasets=list({it.name: it for it in datasets}.values()),
        validate_headers=not options.ignore_headers,
    )


def production(spark: SparkSession, options: Options) -> None:
    """After a passed staging run, rebuild the production marts and append the latest export."""
    warehouse = Warehouse(spark, options.warehouse)
    daily.run_production(
        warehouse, *_pages(spark, options), publishing.get_staging_verdict(warehouse)
    )


def promote(spark: SparkSession, options: Options) -> bool:
    """Publish the staged marts as they are, if they pass their checks."""
    return publishing.promote(
        Warehouse(spark, options.warehouse), _resolve_run_time(options)
    )


def load(spark: SparkSession, options: Options) -> None:
    """Load the new files of each delivery of landing_lines, wholly or not at all."""
    lines = table_scan(spark, options.sources, "landing_lines")
    loading.load_deliveries(lines, Warehouse(spark, options.warehouse))


def stream(spark: SparkSession, options: Options) -> None:
    """Check and load the new files of landing_lines, setting bad records aside."""
    lines = table_stream(spark, options.sources, "landing_lines")
    incremental_load(lines, Warehouse(spark, options.warehouse))


def reports(spark: SparkSession, options: Options) -> None:
    """Append every page that the two reports lack."""
    reporting.export_reports(
        Warehouse(spark, options.warehouse), *_pages(spark, options)
    )


def pages(spark: SparkSession, options: Options) -> None:
    """Append the new ones of some saved JSON page files to the two reports."""
    reporting.import_page_files(options.pages, Warehouse(spark, options.warehouse))


def enforce(spark: SparkSession, options: Options) -> None:
    """Copy the raw tables to the area clean, quarantining rows that break a key or reference."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = {name: warehouse.read(f"{loading.RAW}.{name}") for name in PRIMARY_KEYS}
    integrity.enforce_keys_and_references(tables, PRIMARY_KEYS, FOREIGN_KEYS, warehouse)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the raw tables without exact repeats."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = [
        name
        for name in warehouse.snapshot().tables
        if name.startswith(f"{loading.RAW}.")
    ]
    loading.compact_repeated_rows(warehouse, tables).show(len(tables), truncate=False)


def sql(spark: SparkSession, options: Options) -> None:
    """Query the warehouse; the table area.name goes by area_name."""
    Warehouse(spark, options.warehouse).snapshot().register_views()
    _write_or_show(spark.sql(options.text), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on the source tables."""
    _write_or_show(all_queries()[options.name](spark, options.sources), options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data fails a check that stops publication."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        passed = options.command(build_session(), options)
    except (LoadError, publishing.MartCheckError, NoSuchTable) as refusal:
        log.error("%s", refusal)
        return 1
    if passed is False:
        log.error("a mart failed its checks; see the table %s", CHECK_RESULTS)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add(
        staging,
        "--input",
        "--warehouse",
        "--links",
        "--at",
        "--dataset",
        "--single-line",
        "--ignore-headers",
    )
    add(production, "--sources", "--warehouse")
    add(promote, "--warehouse", "--at")
    add(load, "--sources", "--warehouse")
    add(stream, "--sources", "--warehouse")
    add(reports, "--sources", "--warehouse")
    add(pages, "--pages", "--warehouse")
    add(enforce, "--warehouse")
    add(compact, "--warehouse")
    add(sql, "--warehouse", "--output").add_argument("text", help="a SELECT statement")
    names = sorted(all_queries())
    add(query, "--sources", "--output").add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    return parser


def _resolve_run_time(options: Options) -> datetime:
    at = options.at or datetime.now(UTC)
    at = at.astimezone(UTC).replace(tzinfo=None) if at.tzinfo else at
    log.info("running with --at %s", at.isoformat())
    return at


def _pages(spark: SparkSession, options: Options) -> list[DataFrame]:
    return [
        table_scan(spark, options.sources, name)
        for name in ("dataset_pages", "check_pages")
    ]


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=60)
