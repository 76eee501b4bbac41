"""Named queries that train models on the order history and return their predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.models import orders, segments, volume
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store

FORECAST_DAYS = 14


def problem_case_risk(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train on orders up to the cutoff and predict the problem case risk of later orders."""
    dump = TableCatalog(spark, data_dir).dump
    store = Store.at(spark, options.output)
    return orders.problem_case_risk(
        dump, store, _day_after_cutoff(options), options.rules
    )


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train on prices up to month end and estimate the amounts missing from the totals."""
    dump = TableCatalog(spark, data_dir).dump
    store = Store.at(spark, options.output)
    next_month = options.period.next_month_start
    return orders.estimate_missing_amounts(dump, store, next_month, options.rules)


def predict_accession_delay(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train on samples accessioned up to the cutoff and predict the delay of later orders."""
    dump = TableCatalog(spark, data_dir).dump
    store = Store.at(spark, options.output)
    return orders.predict_accession_delay(
        dump, store, _day_after_cutoff(options), options.rules
    )


def forecast_test_volume(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Forecast each test's daily orders for the last two weeks before the as-of date."""
    dump = TableCatalog(spark, data_dir).dump
    start_date = options.period.as_of - timedelta(days=FORECAST_DAYS)
    return volume.forecast_test_volume(dump, start_date, FORECAST_DAYS, options.rules)


def physician_segments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster physicians into five segments by order recency, frequency and monetary value."""
    dump = TableCatalog(spark, data_dir).dump
    return segments.physician_segments(dump, options.period.as_of, rules=options.rules)


def _day_after_cutoff(options: Options) -> date:
    return options.period.cutoff.date() + timedelta(days=1)
