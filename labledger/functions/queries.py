"""Named queries that demonstrate each column function on the order dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.functions import dates, money, text
from labledger.schema import TIMESTAMP_SOURCE_COLUMNS
from labledger.sources.tables import TableCatalog

_LABEL_COLUMNS = [
    "accession_status",
    "country",
    "order_type",
    "payment_status",
    "sample_category",
]


def clean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the five label columns with their cleaned form and row count."""
    labels = TableCatalog(spark, data_dir).dump.unpivot(
        [], _LABEL_COLUMNS, "column_name", "label"
    )
    counts = labels.groupBy("column_name", "label").agg(count("*").alias("n_rows"))
    return counts.withColumn("label_clean", text.clean_label(col("label")))


def contains_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sample categories that count as service work and the order types that count as research."""
    category = col("sample_category")
    order_type = col("order_type")
    return (
        TableCatalog(spark, data_dir)
        .dump.groupBy(category, order_type)
        .agg(*money.count_and_total_aggs())
        .withColumn(
            "mentions_service",
            text.contains_text(category, "service", ignore_case=True),
        )
        .withColumn("mentions_research", text.contains_text(order_type, "Research"))
    )


def in_list(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate rows and amounts by raw country value, flagging those in the international list."""
    countries = (
        TableCatalog(spark, data_dir)
        .dump.groupBy("country")
        .agg(*money.count_and_total_aggs())
    )
    is_international = text.in_list(
        col("country"), options.rules.international_countries
    )
    return countries.withColumn("is_international", is_international)


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each date column: null, parseable and unparseable counts, and the timestamp range."""
    source_columns = list(TIMESTAMP_SOURCE_COLUMNS.values())
    raw_values = TableCatalog(spark, data_dir).dump.unpivot(
        [], source_columns, "column_name", "text"
    )
    return (
        raw_values.withColumn("ts", dates.parse_day_first(col("text")))
        .groupBy("column_name")
        .agg(
            (count("*") - count("text")).alias("n_missing"),
            count("ts").alias("n_readable"),
            (count("text") - count("ts")).alias("n_unreadable"),
            F.min("ts").alias("earliest_ts"),
            F.max("ts").alias("latest_ts"),
        )
    )


def in_month(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the dump rows with an order time in the reporting month, regardless of the cutoff."""
    return _load_rows_with_timestamps(spark, data_dir).filter(
        dates.in_month(col("order_ts"), options.period)
    )


def within_bounds(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the dump rows with an order time between the reporting month's start and its cutoff."""
    period = options.period
    in_period = dates.within_bounds(col("order_ts"), period.month_start, period.cutoff)
    return _load_rows_with_timestamps(spark, data_dir).filter(in_period)


def final_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dump row with the registration timestamp used for reporting."""
    final_ts = dates.final_date(col("accession_ts"), col("order_ts"))
    return _load_rows_with_timestamps(spark, data_dir).withColumn("final_ts", final_ts)


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every dump row's amount in rupees."""
    amounts = TableCatalog(spark, data_dir).dump.select(
        "order_number", "test_ordered", "amount"
    )
    return amounts.withColumn("amount_text", money.format_currency(col("amount")))


def _load_rows_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    timestamp_columns = [
        dates.parse_day_first(col(TIMESTAMP_SOURCE_COLUMNS[name])).alias(name)
        for name in ("order_ts", "accession_ts")
    ]
    return TableCatalog(spark, data_dir).dump.select(
        "order_number", "test_ordered", "amount", *timestamp_columns
    )
