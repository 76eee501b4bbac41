"""Reader for CSV files that share a header, with bounded task size regardless of file size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, from_csv, lit, replace, when

from labledger.functions.csv import has_malformed_quoting, split_fields
from labledger.operators.sizing import get_max_partition_bytes
from labledger.sources.csv_files import (
    MAX_RECORD_BYTES,
    is_continuation,
    is_data_record,
)
from labledger.sources.split_files import assemble_records
from labledger.storage.formats import read_options


def read_uniform_csv(
    spark: SparkSession, paths: list[str], multiline: bool
) -> DataFrame:
    """Read all records as string columns. ``multiline`` allows line breaks inside quotes."""
    options = read_options("csv") | {
        "multiLine": str(multiline),
        "enforceSchema": "false",
    }
    csv_df = spark.read.options(**options).csv(paths)
    return _with_large_files_split(csv_df, paths, options) if multiline else csv_df


def _with_large_files_split(
    csv_df: DataFrame, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Return the rows of ``csv_df``, a one-task-per-file scan, with large files split across tasks.

    A file falls back to the original scan if it is gzipped, has a different header, or has
    malformed quoting, which makes its record boundaries ambiguous.
    """
    spark = csv_df.sparkSession
    path = col("_metadata.file_path")
    is_large = col("_metadata.file_size") > get_max_partition_bytes(spark)
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    lines = spark.read.text(paths, lineSep="\n").filter(is_large & ~is_gzipped)
    first_splits = lines.filter(col("_metadata.file_block_start") == 0).groupBy(path)
    uses_crlf = dict(first_splits.agg(first(col("value").endswith("\r"))).collect())
    if not uses_crlf:
        return csv_df

    records = assemble_records(lines, path, MAX_RECORD_BYTES)
    record = col("record")
    header_mismatch = ~is_data_record() & (split_fields(record) != lit(csv_df.columns))
    invalid_records = records.filter(
        header_mismatch | is_continuation() | has_malformed_quoting(record)
    )
    unsplittable_files = {
        name for (name,) in invalid_records.select("file_name").distinct().collect()
    }
    splittable_files = sorted(uses_crlf.keys() - unsplittable_files)

    # Match Spark's reader, which normalizes a file's line endings to LF even inside quotes.
    has_crlf = col("file_name").isin(
        [name for name in splittable_files if uses_crlf[name]]
    )
    record = when(has_crlf, replace(record, lit("\r\n"), lit("\n"))).otherwise(record)
    fields = from_csv(record, csv_df.schema.toDDL(), options).alias("fields")
    parsed = records.filter(
        is_data_record() & col("file_name").isin(splittable_files)
    ).select(fields)
    return csv_df.filter(~path.isin(splittable_files)).union(parsed.select("fields.*"))
