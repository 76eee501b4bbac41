"""Reader for collections of CSV files in which each file has its own header."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from labledger.functions.csv import (
    parse_fields,
    first_record,
    has_malformed_quoting,
    split_fields,
    split_records,
)
from labledger.operators.classify import first_match
from labledger.operators.columns import union_by_name
from labledger.operators.joins import join_lookup
from labledger.operators.ordered import SortedSlices
from labledger.operators.sizing import get_shuffle_partitions, repartition_if_needed
from labledger.schema import require_columns
from labledger.sources.split_files import assemble_records
from labledger.storage.scratch import materialize

# Files up to this size are parsed by one task; larger ones are split across tasks, with the same result.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
# A record that exceeds this size is quarantined as having an unclosed quote. It is stored as one
# row per line, so that no single row has to hold the rest of the file.
MAX_RECORD_BYTES = 16 * 1024 * 1024

BROKEN_QUOTING = "broken_quoting"
OVERLONG_RECORD = "overlong_record"


@dataclass(frozen=True)
class CsvFiles:
    """A collection of CSV files, ready for header validation and record parsing.

    ``files`` has one row per file with ``file_id``, ``file_name``, ``header`` (the column names,
    or null if the file is empty) and ``content``. Large files on disk have null ``content``;
    their records are in ``large_records``.
    """

    files: DataFrame
    large_records: DataFrame | None = None
    content_may_be_large: bool = False

    @classmethod
    def from_table(cls, table: DataFrame) -> CsvFiles:
        """Load from a table that holds each file's text in ``content``."""
        require_columns(
            table, ["file_id", "file_name", "content"], "the table of files"
        )
        return cls(_with_header(table), content_may_be_large=True)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: str | Sequence[str]) -> CsvFiles:
        """Load from files, directories or globs, assigning file IDs in path order.

        If all paths end in ``.parquet``, they are read as tables of file contents instead.
        """
        paths = [paths] if isinstance(paths, str) else list(paths)
        if all(path.rstrip("/").endswith(".parquet") for path in paths):
            return cls.from_table(spark.read.parquet(*paths))
        sorted_files = SortedSlices.of(list_files(spark, paths), [], ["file_name"])
        listing = sorted_files.with_running_total("file_id", lit(1)).rows
        return cls._read(paths, materialize(listing, "listing"))

    @classmethod
    def from_listing(cls, listing: DataFrame) -> CsvFiles:
        """Load one batch of a watched directory, given ``file_id``, ``file_name`` (URI) and ``size``."""
        paths = (
            unquote(row.file_name) for row in listing.select("file_name").collect()
        )
        return cls._read(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths], listing
        )

    @classmethod
    def _read(cls, paths: list[str], listing: DataFrame) -> CsvFiles:
        spark = listing.sparkSession
        file_ids = listing.select("file_id", "file_name")
        is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
        small_files = spark.read.text(paths, wholetext=True).filter(~is_large)
        contents = [
            small_files.select(scanned_file_name(), col("value").alias("content")),
            listing.filter(col("size") == 0).select(
                "file_name", lit("").alias("content")
            ),
        ]
        files = _with_header(file_ids.join(union_by_name(contents), "file_name"))
        large_files = listing.filter(col("size") > WHOLE_FILE_BYTES).select(
            *file_ids.columns
        )
        if large_files.isEmpty():
            return cls(files)

        lines = spark.read.text(paths, lineSep="\n").filter(is_large)
        records = assemble_records(lines, scanned_file_name(), MAX_RECORD_BYTES)
        headers = records.filter(~is_data_record() & ~is_continuation())
        headers = headers.select(
            "file_name", _parse_header(col("record")).alias("header")
        )
        large_files = materialize(
            large_files.join(headers, "file_name", "left"), "headers"
        )
        return cls(
            union_by_name([files, large_files]), records.filter(is_data_record())
        )

    def records_of(self, files: DataFrame, is_usable: Column) -> DataFrame:
        """Parse the records of ``files``, which is ``self.files`` plus any caller-added columns.

        Every file yields a row with ``record_no`` 0, and files matching ``is_usable`` also yield
        one row per data record. Each row has its file's columns, the raw ``record``, its parsed
        ``fields``, and a ``fault`` if it has malformed quoting or more fields than the header.
        A record over ``MAX_RECORD_BYTES`` yields one row per line, with a 0-based ``line_offset``.
        """
        files = files.withColumns(
            {"_width": size("header"), "_usable": is_usable}
        ).drop("header")
        if self.content_may_be_large:
            is_large = octet_length("content") > WHOLE_FILE_BYTES
            repartitioned = _split_into_records(files.filter(is_large)).repartition(
                get_shuffle_partitions(files.sparkSession)
            )
            record_dfs = [
                repartition_if_needed(_split_into_records(files.filter(~is_large))),
                repartitioned,
            ]
        else:
            record_dfs = [repartition_if_needed(_split_into_records(files))]
        if self.large_records is not None:
            large_files = materialize(
                files.filter("content IS NULL AND _usable").drop("content"), "files"
            )
            record_dfs.append(
                join_lookup(self.large_records, large_files, ["file_name"], "inner")
            )
        record = col("record")
        failure_conditions = [
            (is_continuation() | has_malformed_quoting(record), BROKEN_QUOTING),
            (size("fields") > col("_width"), OVERLONG_RECORD),
        ]
        return (
            union_by_name(record_dfs)
            .withColumn("fields", parse_fields(record))
            .withColumn(
                "fault", when(is_data_record(), first_match(failure_conditions))
            )
            .withColumn("record", rtrim(record, lit("\r\n")))
            .drop("_width", "_usable")
        )


def is_data_record() -> Column:
    """Return whether a row is a data record rather than the file-level row (``record_no`` 0)."""
    return col("record_no") > 0


def is_continuation() -> Column:
    """Return whether a row is a continuation line of a record too large to store in one row."""
    return col("line_offset") > 0


def find_header_index(header: Column, names: Sequence[str]) -> Column:
    """Return the 0-based index of the leftmost of ``names`` in a header, or null if none match."""
    positions = [nullif(array_position(header, name), lit(0)) for name in names]
    return (array_min(array(*positions)) - 1).cast("int")


def scanned_file_name() -> Column:
    """Return the normalized URI of each row's source file as ``file_name``."""
    return _normalize_uri(col("_metadata.file_path")).alias("file_name")


def derive_file_id() -> Column:
    """Derive ``file_id`` from the last number in a file's name, falling back to a path hash."""
    basename = url_decode(substring_index("file_name", "/", -1))
    number = regexp_extract(basename, r"(\d+)\D*\z", 1).try_cast("long")
    return coalesce(number, xxhash64("file_name")).alias("file_id")


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``file_name`` and ``size`` of every file under ``paths``.

    Scans skip empty files, so the names come from Spark's file index, without leaving the JVM.
    """
    binary_files = spark.read.format("binaryFile").load(paths)
    jvm = spark._jvm
    uris = jvm.scala.Predef.genericWrapArray(binary_files._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    names = DataFrame(uri_dataset.toDF(), spark).select(
        _normalize_uri(col("value")).alias("file_name")
    )
    with_sizes = names.join(
        binary_files.select(scanned_file_name(), "length"), "file_name", "left"
    )
    return with_sizes.select("file_name", zeroifnull("length").alias("size"))


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", _parse_header(first_record(col("content"))))


def _parse_header(record: Column) -> Column:
    """Split a header into column names; malformed quoting gives none, as it may span data records."""
    return when(has_malformed_quoting(record), array()).otherwise(split_fields(record))


def _split_into_records(files: DataFrame) -> DataFrame:
    records = when(col("_usable"), split_records(col("content")))
    numbered = files.select("*", posexplode_outer(records).alias("record_no", "_text"))
    is_oversized = is_data_record() & (octet_length("_text") > MAX_RECORD_BYTES)
    lines = split(regexp_replace("_text", r"\n\z", ""), "\n")
    chunks = when(is_oversized, lines).otherwise(array("_text"))
    exploded = numbered.select(
        "*", posexplode_outer(chunks).alias("line_offset", "record")
    )
    index_columns = {
        name: zeroifnull(name).cast("long") for name in ("record_no", "line_offset")
    }
    return exploded.withColumns(index_columns).drop("content", "_text")


def _normalize_uri(uri: Column) -> Column:
    """Normalize the empty host in ``file:///``, which listings and scans format differently."""
    return regexp_replace(uri, r"^(\w+):///", "$1:/")
