"""Named queries for classification, territory assignment and date parsing of the order dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.operators import classify, columns, dedup, enrich, territory
from labledger.schema import TERRITORY_COLUMNS, TIMESTAMP_SOURCE_COLUMNS
from labledger.sources.tables import TableCatalog

_TERRITORY_KEYS = ("order_number", "created_by", "physician_name")


def classify_business(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each dump row's business line and the columns it is derived from."""
    input_columns = [
        "country",
        "facility_name",
        "created_by",
        "payment_status",
        "sample_category",
    ]
    orders = TableCatalog(spark, data_dir).dump.select("order_number", *input_columns)
    return classify.classify_business(orders, options.rules)


def classify_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's payment type and the columns it is derived from."""
    orders = TableCatalog(spark, data_dir).dump.select(
        "order_number", "order_type", "payment_status"
    )
    return classify.classify_payment_type(orders)


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the physician lookup to the first row per name, preventing join fan-out."""
    physicians = TableCatalog(spark, data_dir).physicians
    return dedup.first_row_per_key(physicians, ["physician_name"], "source_row")


def join_creator_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dump row to the territory of the account that created it."""
    tables = TableCatalog(spark, data_dir)
    return territory.join_creator_territory(
        tables.dump.select(*_TERRITORY_KEYS), tables.creators
    )


def join_physician_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dump row to every fallback territory of its physician."""
    tables = TableCatalog(spark, data_dir)
    orders = tables.dump.select(*_TERRITORY_KEYS)
    return territory.join_physician_territory(orders, tables.physicians)


def resolve_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dump row's territory, filling missing creator values from the physician lookup."""
    physicians = TableCatalog(spark, data_dir).physicians
    joined = territory.join_physician_territory(
        join_creator_territory(spark, data_dir), physicians
    )
    return territory.resolve_territory(joined)


def assign_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's sales manager and region, with the source lookup for each."""
    tables = TableCatalog(spark, data_dir)
    orders = tables.dump.select(*_TERRITORY_KEYS)
    return territory.assign_territory(
        orders, tables.creators, tables.physicians, with_sources=True
    )


def parse_order_dates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each dump row's three raw date strings and their parsed timestamps."""
    raw_dates = TableCatalog(spark, data_dir).dump.select(
        "order_number", *TIMESTAMP_SOURCE_COLUMNS.values()
    )
    return enrich.with_timestamps(raw_dates, options.rules)


def format_dates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each dump row's three dates in the report date format."""
    timestamps = parse_order_dates(spark, data_dir, options).select(
        "order_number", *TIMESTAMP_SOURCE_COLUMNS
    )
    return columns.format_dates(timestamps, TIMESTAMP_SOURCE_COLUMNS)


def clean_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order status with its cleaned value and row count."""
    counts = TableCatalog(spark, data_dir).dump.groupBy("accession_status").count()
    return counts.select(
        "accession_status",
        enrich.status_clean().alias("status_clean"),
        col("count").alias("n_rows"),
    )


def enrich_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the full dump enriched with labels, territories and timestamps."""
    tables = TableCatalog(spark, data_dir)
    return enrich.enrich_orders(
        tables.dump, tables.creators, tables.physicians, options.rules
    )


def distinct_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dump rows with their occurrence counts."""
    return dedup.count_duplicates(TableCatalog(spark, data_dir).dump)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each physician's distinct territories; more than one fans out their orders."""
    return dedup.distinct_rows(
        TableCatalog(spark, data_dir).physicians, ["physician_name", *TERRITORY_COLUMNS]
    )
