"""Layouts of the published reports. Deductions never remove a row from a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from labledger.functions.dates import format_date
from labledger.operators.cohorts import ACCESSIONED
from labledger.operators.columns import format_dates
from labledger.schema import SOURCE_HEADERS, TIMESTAMP_SOURCE_COLUMNS

# Columns that follow the date in every cohort report. The status keeps its raw value.
REPORT_COLUMNS = (
    "accession_status",
    "order_number",
    "patient_name",
    "physician_name",
    "facility_name",
    "asm",
    "test_ordered",
    "amount",
    "payment_type",
)

# Maps column names to user-facing report headers.
DISPLAY_HEADERS = {
    **SOURCE_HEADERS,
    "accession_date": "Accession Date",
    "order_date": "Order Date V2",
    "order_ts": "Order Date V2",
    "accession_ts": "Accession Timestamp V2",
    "collection_ts": "Sample Collection Timestamp V2",
    "business": "Business",
    "payment_type": "Payment Type",
    "asm": "ASM",
    "region": "Region",
    "status_clean": "Accession Status Clean",
    "business_clean": "Business Clean",
}


def get_display_headers(columns: Sequence[str]) -> dict[str, str]:
    """Return the display headers for a report, omitting any that collide with an extra column."""
    extra_columns = {name.lower() for name in columns if name not in DISPLAY_HEADERS}
    return {
        name: header
        for name, header in DISPLAY_HEADERS.items()
        if header.lower() not in extra_columns
    }


def report_date(cohort: str) -> Column:
    """Return the accession date for the accessioned cohort's report, otherwise the order date."""
    if cohort == ACCESSIONED:
        return format_date(col("final_ts")).alias("accession_date")
    return format_date(col("order_ts")).alias("order_date")


def build_cohort_report(df: DataFrame, cohort: str) -> DataFrame:
    """Select the report columns for one cohort's rows, without deduplicating the result."""
    return df.select(report_date(cohort), *REPORT_COLUMNS)


def build_enriched_report(enriched: DataFrame) -> DataFrame:
    """Return all enriched rows and columns, with parsed timestamps formatted as dates."""
    return format_dates(enriched, TIMESTAMP_SOURCE_COLUMNS)
