"""Export the monthly reports as CSV sheets with the names and headers that consumers expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from labledger.operators.columns import column, rename_columns, union_by_name
from labledger.operators.reports import get_display_headers
from labledger.plans.publish import OPTIONAL_DATASETS, write_tables_concurrently
from labledger.storage.folders import HadoopFolder, OwnedFolder
from labledger.storage.formats import read_options, write_options
from labledger.storage.places import archive_existing

# Maps each report dataset to its sheet name.
SHEET_NAMES = {
    "accessioned": "Accessioned",
    "ordered": "Ordered",
    "problem_case": "Problem Case",
    "on_hold": "On-Hold",
    "raw_dump": "Raw Dump",
    "enriched": "Cleaned Sheet",
    "cancelled": "Cancelled",
}


def publish_sheets(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_path: str
) -> None:
    """Write each report to ``<output_path>/<sheet name>/``, skipping empty optional reports.

    All new sheets are staged and all existing ones archived before any is moved into place, so
    readers never see a mix of two runs. Other contents of ``output_path`` are left untouched.
    """
    root = HadoopFolder(spark, output_path)
    staging = OwnedFolder(root, "_staging")

    def write_sheet(name: str, df: DataFrame) -> None:
        sheet = rename_columns(df, get_display_headers(df.columns))
        sheet.write.options(**write_options("csv")).csv(staging.path_of(name))

    try:
        written_names = write_tables_concurrently(
            spark, write_sheet, reports.items(), OPTIONAL_DATASETS
        )
        archive_existing(root, SHEET_NAMES.values())
        for name in written_names:
            root.move(f"{staging.name}/{name}", SHEET_NAMES[name])
    finally:
        staging.remove()


def describe_sheets(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the header and the row, non-empty value and character counts of each sheet column."""
    root = HadoopFolder(spark, output_path)
    reader = spark.read.options(**read_options("csv"))
    sheet_names = filter(root.has, SHEET_NAMES.values())
    return union_by_name(
        _describe_sheet(name, reader.csv(root.path_of(name))) for name in sheet_names
    )


def _describe_sheet(name: str, sheet: DataFrame) -> DataFrame:
    lengths = sheet.select(
        *(char_length(column(header)).alias(header) for header in sheet.columns)
    )
    column_stats = [
        struct(
            lit(name).alias("sheet"),
            lit(column_no).alias("column_no"),
            lit(header).alias("header"),
            count("*").alias("n_rows"),
            count_if(column(header) > 0).alias("n_filled"),
            zeroifnull(F.sum(column(header))).alias("n_chars"),
        )
        for column_no, header in enumerate(sheet.columns, start=1)
    ]
    return lengths.agg(array(*column_stats).alias("columns")).select(inline("columns"))
