"""Manually maintained inputs: cancellations, and territory sheets with inconsistent headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from labledger.functions.csv import null_if_missing
from labledger.functions.text import strip
from labledger.operators.classify import first_match
from labledger.operators.columns import (
    column,
    ensure_columns,
    normalize_headers,
    rename_columns,
)
from labledger.operators.ordered import SLICE_COLUMN, SortedSlices
from labledger.operators.territory import LOOKUP_KEYS
from labledger.schema import TERRITORY_COLUMNS, require_columns
from labledger.sources.csv_files import CsvFiles, is_data_record, find_header_index
from labledger.storage.formats import read_options
from labledger.storage.scratch import materialize

# Accepted header aliases for each column, by sheet kind.
SHEET_HEADERS = {
    "creator": {
        "lookup_key": ("Email - Id", "Order Created By"),
        "asm": ("ASM NAME", "ASM"),
        "region": ("Region",),
    },
    "physician": {
        "lookup_key": ("Doctor Name", "Physician Full Name"),
        "asm": ("ASM",),
        "region": ("Region",),
    },
}
SHEET_COLUMNS = ("lookup_key", *TERRITORY_COLUMNS)
REQUIRED_SHEET_COLUMNS = {"creator": SHEET_COLUMNS, "physician": ("lookup_key",)}


def read_sheets(spark: SparkSession, paths: str | Sequence[str], kind: str) -> CsvFiles:
    """Read sheets of the given kind from CSV files, or filter a table of sheets to that kind."""
    csv = CsvFiles.from_paths(spark, paths)
    if "kind" in csv.files.columns:
        return replace(csv, files=csv.files.filter(col("kind") == kind))
    return replace(csv, files=csv.files.withColumn("kind", lit(kind)))


def parse_sheets(csv: CsvFiles) -> DataFrame:
    """Parse and materialize one row per sheet and per record; invalid rows have a ``reason``."""
    parsed = csv.records_of(_validate_sheets(csv), isnull("reason")).select(
        "file_id",
        "file_name",
        "kind",
        "record_no",
        "line_offset",
        coalesce("fault", "reason").alias("reason"),
        "missing_columns",
        when(coalesce("fault", "reason").isNotNull(), col("record")).alias("record"),
        *(get("fields", col(f"{name}_place")).alias(name) for name in SHEET_COLUMNS),
    )
    return materialize(parsed, "parsed-sheets")


def filter_valid_sheet_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records of all accepted sheets in a common schema."""
    records = parsed.filter(is_data_record() & isnull("reason"))
    return records.select("file_id", "record_no", "kind", *SHEET_COLUMNS)


def load_lookup_sheets(parsed: DataFrame) -> DataFrame:
    """Return the valid sheet records, numbered consecutively per file in ``source_row``."""
    sorted_records = SortedSlices.of(
        filter_valid_sheet_records(parsed), ["file_id"], ["record_no"]
    )
    numbered = sorted_records.with_running_total("source_row", lit(1)).rows
    return numbered.select("file_id", "source_row", "kind", *SHEET_COLUMNS)


def rejected_sheets(parsed: DataFrame) -> DataFrame:
    """Return rejected sheets with their missing columns, and invalid records from other sheets."""
    return parsed.filter(isnotnull("reason")).drop(*SHEET_COLUMNS)


def records_to_lookup(records: DataFrame, kind: str) -> DataFrame:
    """Convert records of one kind to a lookup whose ``source_row`` sorts by file, then record."""
    return records.filter(col("kind") == kind).select(
        struct("file_id", "record_no").alias("source_row"),
        col("lookup_key").alias(LOOKUP_KEYS[kind]),
        *TERRITORY_COLUMNS,
    )


def scan_lookup(
    spark: SparkSession, path: str, fmt: str = "csv", order_col: str | None = None
) -> DataFrame:
    """Read a lookup in any file format, with its row order in ``source_row``.

    ``source_row`` is ``order_col`` if given. Otherwise it is the 1-based row number across all
    files, sorted by path.
    """
    df = spark.read.format(fmt).options(**read_options(fmt)).load(path)
    if order_col is not None:
        return df.withColumn("source_row", column(order_col))
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed = df.select(
        "*", split.alias(SLICE_COLUMN), monotonically_increasing_id().alias("_line")
    )
    numbered = SortedSlices(indexed, [], ["_line"]).with_running_total(
        "source_row", lit(1)
    )
    return numbered.rows.drop("_line")


def normalize_lookup(df: DataFrame, kind: str) -> DataFrame:
    """Normalize a lookup with sheet headers or standard names to the four standard columns."""
    key = LOOKUP_KEYS[kind]
    output_names = {"lookup_key": key, "asm": "asm", "region": "region"}
    df = normalize_headers(df)
    if key not in df.columns:
        aliases = {}
        for name, headers in SHEET_HEADERS[kind].items():
            leftmost = [header for header in df.columns if header in headers][:1]
            aliases |= dict.fromkeys(leftmost, output_names[name])
        df = rename_columns(df.select("source_row", *map(column, aliases)), aliases)
    require_columns(
        df, map(output_names.get, REQUIRED_SHEET_COLUMNS[kind]), f"the {kind} lookup"
    )
    values = [
        null_if_missing(col(name).cast("string")).alias(name)
        for name in output_names.values()
    ]
    return ensure_columns(df, TERRITORY_COLUMNS).select("source_row", *values)


def read_cancellations(spark: SparkSession, path: str) -> DataFrame:
    """Read cancellations from a Parquet table or a text file with one patient name per line."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.text(path).toDF("patient_name").filter(col("patient_name") != "")


def _validate_sheets(csv: CsvFiles) -> DataFrame:
    """Add each column's header index to the sheets, and a rejection ``reason`` to invalid ones."""
    kind = col("kind")

    def select_by_kind(values: dict[str, Column | str]) -> Column:
        return first_match([(kind == name, value) for name, value in values.items()])

    header_indexes, missing_headers = {}, []
    for name in SHEET_COLUMNS:
        headers = {k: columns[name] for k, columns in SHEET_HEADERS.items()}
        required = {
            k: headers[k][0] for k in headers if name in REQUIRED_SHEET_COLUMNS[k]
        }
        header_indexes[f"{name}_place"] = select_by_kind(
            {k: find_header_index(col("header"), headers[k]) for k in headers}
        )
        missing_headers.append(
            when(col(f"{name}_place").isNull(), select_by_kind(required))
        )
    reason = first_match(
        [
            (~kind.isin(*SHEET_HEADERS), "unknown_kind"),
            (col("missing_columns") != "", "missing_columns"),
        ]
    )
    return (
        csv.files.withColumn("header", transform("header", lambda name: strip(name)))
        .withColumns(header_indexes)
        .withColumn("missing_columns", concat_ws("|", *missing_headers))
        .withColumn("reason", reason)
    )
