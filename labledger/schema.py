"""Column names and types of the order tables, and up-front schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = "decimal(28, 2)"

# Maps each dump column to its header in the laboratory system's CSV export.
SOURCE_HEADERS = {
    "order_number": "Order Number",
    "patient_name": "Patient Name",
    "physician_name": "Physician Full Name",
    "facility_name": "Facility/Hospital Name",
    "country": "Country",
    "created_by": "Order Created By",
    "payment_status": "Payment Status",
    "sample_category": "Sample Category",
    "order_type": "Order Type",
    "order_created_raw": "Order Created Date",
    "accession_raw": "Accession Timestamp",
    "collection_raw": "Sample Collection TimeStamp",
    "accession_status": "Accession Status",
    "test_ordered": "Test Ordered",
    "amount": "Total Payable Amount",
    "remarks": "Remarks",
}
DUMP_COLUMNS = tuple(SOURCE_HEADERS)
REQUIRED_COLUMNS = tuple(name for name in DUMP_COLUMNS if name != "remarks")

# Maps each timestamp column to the raw string column it is parsed from.
TIMESTAMP_SOURCE_COLUMNS = {
    "order_ts": "order_created_raw",
    "accession_ts": "accession_raw",
    "collection_ts": "collection_raw",
}
TERRITORY_COLUMNS = ("asm", "region")
CREATOR_COLUMNS = ("source_row", "created_by", *TERRITORY_COLUMNS)
DERIVED_COLUMNS = (
    "business",
    "payment_type",
    *TERRITORY_COLUMNS,
    *TIMESTAMP_SOURCE_COLUMNS,
    "status_clean",
    "business_clean",
)

# An order line is one test within an order; its updates are sorted by change time, then update ID.
ORDER_LINE_KEY = ("order_number", "test_ordered")
UPDATE_SORT_COLUMNS = ("changed_at", "update_id")

DUMP_SCHEMA = StructType(
    [
        StructField(name, AMOUNT_TYPE if name == "amount" else StringType())
        for name in DUMP_COLUMNS
    ]
)
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("exported_at", TimestampNTZType()),
        *DUMP_SCHEMA.fields,
    ]
)


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has one that a job would overwrite."""


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise ``SchemaError`` listing every column in ``names`` that is missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{input_name} lacks required columns: {', '.join(missing)}")


def validate_dump_schema(dump: DataFrame) -> None:
    """Raise ``SchemaError`` if the dump lacks a required column or has one that enrichment adds."""
    require_columns(dump, REQUIRED_COLUMNS, "the order dump")
    collisions = [name for name in dump.columns if name.lower() in DERIVED_COLUMNS]
    if collisions:
        raise SchemaError(
            f"the order dump already has reserved columns: {', '.join(collisions)}"
        )
