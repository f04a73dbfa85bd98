"""Load delivered CSV lines into typed tables."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import unpack_once
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.plans.backlog import Backlog
from tallyhouse.schemas import RETAIL_SCHEMAS
from tallyhouse.session import (
    map_concurrently,
    cut_lineage,
    create_literal_df,
    attach_observation,
)
from tallyhouse.sources.csv_lines import CsvDataset
from tallyhouse.sources.landing import (
    ARRIVAL_ORDER,
    FILE_COLUMNS,
    LENIENT,
    REJECTED_RECORDS,
    STRICT,
    CsvDialect,
    bad_records,
    is_valid_record,
    is_record,
    parse_dataset,
    parse_lines,
    parse_records,
)
from tallyhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

RAW = "raw"
QUARANTINE = "quarantine.records"
LOADED_FILES = "ledgers.loaded_files"
REJECTED_FILES = "ledgers.rejected_files"
LOAD_LOG = "quality.load_log"
LOAD_LOG_COLUMNS = (
    "delivered_on date, dataset string, files bigint, records bigint, bad_records bigint, "
    "committed boolean, table_rows bigint, cause string, folder string"
)
RETAIL_DATASETS = tuple(
    CsvDataset(name, schema, f"{name}.csv") for name, schema in RETAIL_SCHEMAS.items()
)


def load_deliveries(
    lines: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[CsvDataset] = RETAIL_DATASETS,
) -> None:
    """Atomically append each delivery's new files to the raw tables, oldest delivery first.

    A single bad record rejects the whole delivery. The record is written to ``QUARANTINE`` and
    logged as the cause in ``LOAD_LOG``. Late-arriving files for a rejected delivery are also
    rejected. Those for a loaded delivery are validated as one batch under the same rule and get
    additional log rows.
    """
    files = lines.filter(col("dataset").isin([ds.name for ds in datasets])).select(
        *FILE_COLUMNS
    )
    backlog = Backlog(warehouse, [LOADED_FILES, REJECTED_FILES], files, "delivered_on")
    load_backlog(
        backlog,
        backlog.rows_of(lines),
        warehouse,
        datasets,
        rejected_deliveries(warehouse),
    )


def rejected_deliveries(warehouse: Warehouse) -> dict[str, str]:
    """Return the rejection cause, by date, for each attempted delivery with nothing committed."""
    if not warehouse.exists(LOAD_LOG):
        return {}
    log_by_day = warehouse.read(LOAD_LOG).groupBy(col("delivered_on").cast("string"))
    causes = log_by_day.agg(when(~bool_or("committed"), F.min("cause")))
    return dict(causes.dropna().collect())


def load_backlog(
    backlog: Backlog,
    lines: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[CsvDataset],
    rejection_causes: Mapping[str, str],
) -> None:
    """Load a backlog's ``lines``, rejecting any delivery whose date is in ``rejection_causes``.

    Each dataset is parsed and written once, without a shuffle, into a folder per delivery;
    committing a delivery only makes its folders visible.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    if not snapshot.tables.keys() >= {
        LOAD_LOG,
        *(f"{RAW}.{ds.name}" for ds in datasets),
    }:
        with warehouse.transaction() as txn:
            txn.create_tables({ds.name: ds.schema for ds in datasets}, RAW)
            txn.create_table(QUARANTINE, REJECTED_RECORDS)
            txn.create_table(LOAD_LOG, LOAD_LOG_COLUMNS)
    if not backlog.periods:
        return

    written = map_concurrently(
        spark, partial(_write_dataset, backlog, lines, warehouse), datasets
    )
    valid_parts = {
        dataset.name: folders for dataset, (folders, _) in zip(datasets, written)
    }
    bad_parts = [folders for _, folders in written]
    summaries = _summarise_backlog(backlog, valid_parts, bad_parts)
    entries_by_day = _build_log_entries(
        summaries, valid_parts, _row_counts(snapshot, valid_parts), rejection_causes
    )
    log_df = create_literal_df(spark, chain(*entries_by_day.values()), LOAD_LOG_COLUMNS)
    log_parts = warehouse.write_parts(LOAD_LOG, log_df.coalesce(1), backlog.label)

    for day in backlog.periods:
        cause = entries_by_day[day][0].cause
        with backlog.taking([day], REJECTED_FILES if cause else LOADED_FILES) as txn:
            txn.attach(LOAD_LOG, [log_parts[day]])
            txn.attach(
                QUARANTINE, [folders[day] for folders in bad_parts if day in folders]
            )
            for entry in entries_by_day[day]:
                txn.attach(
                    f"{RAW}.{entry.dataset}", [entry.folder] if entry.folder else []
                )
        if cause:
            log.warning("delivery %s is rejected: %s", day, cause)


def csv_load(
    lines: DataFrame,
    dataset: str,
    warehouse: Warehouse,
    table: str,
    overwrite: bool = False,
    dialect: CsvDialect = LENIENT,
) -> int:
    """Load a dataset's valid records with lineage columns and return the bad record count."""
    parsed_df, observation = attach_observation(
        parse_dataset(lines, dataset, dialect), bad=count("reason")
    )
    valid_df = parsed_df.filter(is_valid_record()).select(
        *ARRIVAL_ORDER, *RETAIL_SCHEMAS[dataset].names
    )
    with warehouse.transaction() as txn:
        txn.create_table(table, valid_df.schema)
        if overwrite:
            txn.keep_only(table, [])
        txn.append(table, valid_df.select(*txn.schema(table).names))
    bad_count = observation.get.get("bad", 0)
    log.info("loaded %s, skipping %d bad records", table, bad_count)
    return bad_count


def csv_load_strict(
    lines: DataFrame, dataset: str, schema: StructType, warehouse: Warehouse, table: str
) -> DataFrame:
    """Load only files with no malformed records and return per-file validation results.

    A record is malformed if it has too few fields, too many fields or a type mismatch. No token
    is treated as null. If the table is created here, it also includes lineage columns.
    """
    parsed_df = parse_lines(lines, {dataset: schema}, STRICT)
    file_results = cut_lineage(
        parsed_df.groupBy(*FILE_COLUMNS).agg(
            count_if(is_record()).alias("records"),
            count("reason").alias("bad_records"),
            F.min(when(isnotnull("reason"), col("line_no"))).alias("first_bad_line"),
        )
    )
    rejected_files = file_results.filter(col("bad_records") > 0).select(*FILE_COLUMNS)
    accepted_df = lookup(
        parsed_df.filter(is_valid_record()), rejected_files, FILE_COLUMNS, "left_anti"
    )
    with warehouse.transaction() as txn:
        txn.create_table(
            table, accepted_df.select(*ARRIVAL_ORDER, *schema.names).schema
        )
        txn.append(table, accepted_df.select(*txn.schema(table).names))
    return file_results


def quarantine_bad_records(
    lines: DataFrame, warehouse: Warehouse, table: str = QUARANTINE
) -> None:
    """Append every record that would fail a load to ``table``, with its location and reason."""
    with warehouse.transaction() as txn:
        txn.append(table, bad_records(parse_lines(lines)))


def compact_repeated_rows(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Remove exact duplicates from the tables and return their prior row and duplicate counts."""
    copies = col("_copies")
    with warehouse.transaction() as txn:

        def deduplicate_table(name: str) -> tuple:
            df = txn.read(name)
            counts_df, observation = attach_observation(
                df.groupBy(*df.columns).agg(count("*").alias("_copies")),
                rows=F.sum(copies),
                repeated=count_if(copies > 1),
                most=F.max(copies),
            )
            txn.replace(name, counts_df.drop("_copies"))
            return name, *(
                observation.get.get(metric) or 0
                for metric in ("rows", "repeated", "most")
            )

        table_stats = map_concurrently(warehouse.spark, deduplicate_table, tables)
    schema = (
        "table string, rows_before bigint, repeated_rows bigint, most_copies bigint"
    )
    return create_literal_df(warehouse.spark, table_stats, schema)


def _write_dataset(
    backlog: Backlog, lines: DataFrame, warehouse: Warehouse, dataset: CsvDataset
) -> tuple[dict[str, str], dict[str, str]]:
    """Write a dataset's valid and bad records and return the folders for each, keyed by date."""
    parsed_df = parse_records(lines, dataset.name, dataset.schema, dataset.dialect)
    bad_record_date = when(isnotnull("reason"), col("delivered_on"))
    observed_df, observation = attach_observation(
        parsed_df, bad_days=collect_set(bad_record_date)
    )
    valid_df = observed_df.filter(is_valid_record()).select(
        backlog.label.alias("_day"), unpack_once(col("record"))
    )
    valid_parts = warehouse.write_parts(f"{RAW}.{dataset.name}", valid_df, "_day")
    if not observation.get.get("bad_days"):
        return valid_parts, {}
    bad_df = bad_records(
        parsed_df.filter(col("delivered_on").isin(observation.get["bad_days"]))
    )
    quarantine_df = bad_df.withColumn("line_no", col("line_no").try_cast("int"))
    return valid_parts, warehouse.write_parts(QUARANTINE, quarantine_df, backlog.label)


def _summarise_backlog(
    backlog: Backlog,
    valid_parts: Mapping[str, Mapping[str, str]],
    bad_parts: Iterable[Mapping[str, str]],
) -> list[Row]:
    """Return file and record counts and the first bad record per date and dataset, sorted."""
    pending_files = backlog.units()
    reader = pending_files.sparkSession.read

    def count_rows_per_file(dataset: str) -> DataFrame:
        df = reader.schema(StructType()).parquet(*valid_parts[dataset].values())
        day = regexp_extract("file_path", r"=([^=/]+)/[^/]+\z", 1).cast("date")
        counts_df = df.select("_metadata.file_path").groupBy("file_path").count()
        return counts_df.select(
            day.alias("delivered_on"), lit(dataset).alias("dataset"), "count"
        )

    bad_folders = [folder for by_day in bad_parts for folder in by_day.values()]
    bad_df = reader.schema(REJECTED_RECORDS).parquet(*bad_folders)
    error_details = struct("dataset", "file_id", "line_no", "reason")
    groups = union_all(
        [pending_files, bad_df, *map(count_rows_per_file, valid_parts)]
    ).groupBy("delivered_on", "dataset")
    summaries = groups.agg(
        count_if(isnull("reason") & isnull("count")).alias("files"),
        (zeroifnull(F.sum("count")) + count("reason")).alias("records"),
        count("reason").alias("bad_records"),
        F.min(when(isnotnull("reason"), error_details)).alias("first_bad"),
    )
    return sorted(summaries.collect(), key=lambda row: (row.delivered_on, row.dataset))


def _row_counts(snapshot: Snapshot, datasets: Iterable[str]) -> Counter:
    """Return raw table row counts, scanning only paths with no count recorded in ``LOAD_LOG``."""
    logged_counts = {}
    if LOAD_LOG in snapshot.tables:
        logged_counts = dict(
            snapshot.read(LOAD_LOG).select("folder", "records").dropna().collect()
        )

    def count_rows(dataset: str) -> tuple[str, int]:
        paths = snapshot.paths(f"{RAW}.{dataset}")
        unlogged_paths = [path for path in paths if path not in logged_counts]
        unlogged_count = (
            snapshot.read(f"{RAW}.{dataset}", unlogged_paths).count()
            if unlogged_paths
            else 0
        )
        return dataset, unlogged_count + sum(
            logged_counts.get(path, 0) for path in paths
        )

    existing_datasets = [
        name for name in datasets if f"{RAW}.{name}" in snapshot.tables
    ]
    return Counter(
        dict(map_concurrently(snapshot.spark, count_rows, existing_datasets))
    )


def _build_log_entries(
    summaries: Sequence[Row],
    valid_parts: Mapping[str, Mapping[str, str]],
    row_counts: Counter,
    rejection_causes: Mapping[str, str],
) -> dict[str, list[Row]]:
    """Build the ``LOAD_LOG`` rows for a backlog, grouped by delivery date."""
    causes = dict(rejection_causes)
    for summary in summaries:
        if error := summary.first_bad:
            cause = f"{error.reason} in {error.dataset}, file {error.file_id}, line {error.line_no}"
            causes.setdefault(str(summary.delivered_on), cause)
    entries_by_day = defaultdict(list)
    for summary in summaries:
        day = str(summary.delivered_on)
        dataset = summary.dataset
        committed = day not in causes
        row_counts[dataset] += summary.records if committed else 0
        entries_by_day[day].append(
            Row(
                delivered_on=summary.delivered_on,
                dataset=dataset,
                files=summary.files,
                records=summary.records,
                bad_records=summary.bad_records,
                committed=committed,
                table_rows=row_counts[dataset],
                cause=causes.get(day),
                folder=valid_parts[dataset].get(day) if committed else None,
            )
        )
    return entries_by_day
