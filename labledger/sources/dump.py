"""Validate, ingest and write back CSV order exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from labledger.functions.csv import null_if_missing
from labledger.functions.money import parse_amount
from labledger.operators.classify import first_match
from labledger.operators.columns import column, rename_columns
from labledger.schema import (
    DERIVED_COLUMNS,
    DUMP_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_HEADERS,
    validate_dump_schema,
    require_columns,
)
from labledger.sources.csv_files import (
    OVERLONG_RECORD,
    CsvFiles,
    is_continuation,
    is_data_record,
)
from labledger.sources.uniform_csv import read_uniform_csv
from labledger.storage.scratch import materialize

REQUIRED_HEADERS = tuple(SOURCE_HEADERS[name] for name in REQUIRED_COLUMNS)
# Territory columns in an export would collide with the ones assigned from the lookups.
RESERVED_HEADERS = ("ASM", "Region")

_ACCEPTED = "accepted"


@dataclass(frozen=True)
class IngestResult:
    """Typed ``rows`` with their ``file_id``, quarantined files and records, and accepted file IDs."""

    rows: DataFrame
    quarantine: DataFrame
    accepted: DataFrame


def scan_order_dump(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read exports that share the same header using Spark's built-in CSV parser.

    ``multiline`` allows line breaks inside quotes; a file larger than one split is then divided
    into records first so it can be parsed in parallel. For mixed layouts, use ``ingest_dump_files``.
    """
    raw = read_uniform_csv(
        spark, [paths] if isinstance(paths, str) else list(paths), multiline
    )
    require_columns(raw, REQUIRED_HEADERS, "the order export")
    raw = rename_columns(raw, {header: name for name, header in SOURCE_HEADERS.items()})
    validate_dump_schema(raw)
    cleaned = raw.select(
        *(null_if_missing(column(name)).alias(name) for name in raw.columns)
    )
    return cleaned.withColumn("amount", parse_amount(col("amount")))


def with_source_headers(dump: DataFrame) -> DataFrame:
    """Rename the dump columns to their export headers, for writing back to CSV."""
    return rename_columns(dump, SOURCE_HEADERS)


def check_headers(csv: CsvFiles) -> DataFrame:
    """Validate each file's header, adding ``verdict`` and ``missing_columns``. Headers are not trimmed."""
    header = col("header")
    missing = array_except(_texts(REQUIRED_HEADERS), coalesce(header, array()))
    verdict = first_match(
        [
            (header.isNull(), "empty"),
            (size(missing) > 0, "missing_columns"),
            (arrays_overlap(header, _texts(RESERVED_HEADERS)), "reserved_column"),
        ],
        default=_ACCEPTED,
    )
    return csv.files.withColumns(
        {"verdict": verdict, "missing_columns": concat_ws("|", missing)}
    )


def validate_dump_files(csv: CsvFiles) -> DataFrame:
    """Return one row per file with its verdict and, if accepted, its record counts."""
    is_accepted = col("verdict") == _ACCEPTED
    return (
        csv.records_of(check_headers(csv), is_accepted)
        .filter(~is_continuation())
        .groupBy("file_id", "verdict", "missing_columns")
        .agg(
            when(is_accepted, count_if(is_data_record())).alias("n_records"),
            when(is_accepted, count_if(col("fault") == OVERLONG_RECORD)).alias(
                "n_overlong"
            ),
        )
    )


def parse_records(csv: CsvFiles) -> DataFrame:
    """Parse the files in a single pass into one row per file and one per accepted file's record.

    Fields are mapped to the dump columns using each file's own header, and values under unknown
    headers go into ``extra``. Rejected files and malformed records have a ``reason``.
    """
    header = col("header")
    known_headers = _texts(list(SOURCE_HEADERS.values()))

    def find_indices(names: Column) -> Column:
        return transform(
            names, lambda name: (array_position(header, name) - 1).cast("int")
        )

    files = check_headers(csv)
    files = files.withColumn(
        "extra_headers", sort_array(array_except(header, known_headers))
    )
    files = files.withColumns(
        {
            "places": find_indices(known_headers),
            "extra_places": find_indices(col("extra_headers")),
        }
    )
    extra_entries = zip_with(
        "extra_headers",
        "extra_places",
        lambda name, index: struct(
            name.alias("key"), get("fields", index).alias("value")
        ),
    )
    values = [
        get("fields", col("places")[i]).alias(n) for i, n in enumerate(DUMP_COLUMNS)
    ]
    is_accepted = col("verdict") == _ACCEPTED
    reason = when(is_accepted, col("fault")).otherwise(col("verdict"))
    parsed = csv.records_of(files, is_accepted).select(
        "file_id",
        "file_name",
        "record_no",
        "line_offset",
        reason.alias("reason"),
        "missing_columns",
        when(~is_data_record(), col("extra_headers")).alias("extra_headers"),
        when(isnotnull("fault"), col("record")).alias("record"),
        *values,
        F.filter(extra_entries, lambda entry: entry["value"].isNotNull()).alias(
            "extra"
        ),
    )
    return parsed.withColumn("amount", parse_amount(col("amount")))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the data records that parsed without errors."""
    return parsed.filter(is_data_record() & isnull("reason"))


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected files (as record 0) and malformed records, each with its ``reason``.

    An oversized record has one row per line, numbered by ``line_offset``.
    """
    columns = [
        "file_id",
        "file_name",
        "record_no",
        "reason",
        "missing_columns",
        "record",
    ]
    return parsed.filter(isnotnull("reason")).select(*columns, "line_offset")


def ingest_dump_files(csv: CsvFiles) -> IngestResult:
    """Load exports with different layouts into one typed table, parsing them only once.

    Every extra header becomes a column, which is null for files without that header.
    """
    parsed = materialize(parse_records(csv), "parsed-exports")
    accepted = parsed.filter(~is_data_record() & isnull("reason"))
    headers = accepted.select(explode("extra_headers")).distinct()
    extra_columns = _name_extra_columns(
        sorted(header for (header,) in headers.collect())
    ).items()
    rows = filter_valid_records(parsed).withColumn("extra", map_from_entries("extra"))
    rows = rows.select(
        "file_id", *DUMP_COLUMNS, *(col("extra")[h].alias(n) for n, h in extra_columns)
    )
    return IngestResult(rows, get_rejected_records(parsed), accepted.select("file_id"))


def _name_extra_columns(headers: Sequence[str]) -> dict[str, str]:
    """Map unique column names to extra headers, prefixing names that collide or start with ``_``."""
    used_names = {"", "file_id", *DUMP_COLUMNS, *DERIVED_COLUMNS}
    header_by_name = {}
    for header in headers:
        name = header
        while name.lower() in used_names or name.startswith("_"):
            name = f"extra_{name}"
        used_names.add(name.lower())
        header_by_name[name] = header
    return header_by_name


def _texts(values: Sequence[str]) -> Column:
    return lit(list(values))
