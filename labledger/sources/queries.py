"""Named queries that validate, ingest and archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.operators.sizing import repartition_if_needed
from labledger.schema import DUMP_COLUMNS, validate_dump_schema
from labledger.sources import dump, lookups
from labledger.sources.csv_files import CsvFiles
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming order export against the required columns before it is loaded."""
    return dump.validate_dump_files(
        CsvFiles.from_table(TableCatalog(spark, data_dir).dump_files)
    )


def ingest_dump_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the order exports into one table and quarantine invalid files and records in another."""
    result = dump.ingest_dump_files(
        CsvFiles.from_table(TableCatalog(spark, data_dir).dump_files)
    )
    store = Store.at(spark, options.output)
    with store.draft() as txn:
        txn.replace("orders", result.rows)
        txn.replace("quarantine", result.quarantine)
    return store.read("orders").select("file_id", *DUMP_COLUMNS)


def load_lookup_sheets(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the territory sheets into a common schema and record rejected sheets' missing columns."""
    sheets = lookups.parse_sheets(
        CsvFiles.from_table(TableCatalog(spark, data_dir).lookup_files)
    )
    store = Store.at(spark, options.output)
    with store.draft() as txn:
        txn.replace("sheet_rows", lookups.load_lookup_sheets(sheets))
        txn.replace("rejected_sheets", lookups.rejected_sheets(sheets))
    return store.read("sheet_rows")


def export_raw_dump(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Archive the dump as CSV with its source headers, and return the archived rows."""
    store = Store.at(spark, options.output)
    export_df = dump.with_source_headers(TableCatalog(spark, data_dir).dump)
    with store.draft() as txn:
        txn.replace("raw_dump", repartition_if_needed(export_df), "csv")
    return dump.scan_order_dump(spark, store.paths("raw_dump"))


def raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dump's schema and return the dump unchanged."""
    raw_df = TableCatalog(spark, data_dir).dump
    validate_dump_schema(raw_df)
    return raw_df


def scan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the physician lookup files into the standard schema, with row numbers."""
    path = TableCatalog(spark, data_dir).path("physician_lookup")
    return lookups.normalize_lookup(
        lookups.scan_lookup(spark, path, "parquet"), "physician"
    )
