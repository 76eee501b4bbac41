"""Cohort reports partitioned by sales region, so each region can be given only its own data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    left,
    lit,
    regexp_replace,
    sha2,
    when,
)

from labledger.functions.money import total
from labledger.operators.cohorts import ACCESSIONED, ORDERED
from labledger.operators.reports import REPORT_COLUMNS, report_date
from labledger.storage.store import Store

REGIONAL_REPORTS = "regional_reports"
_PARTITION_COLUMNS = ("region_folder", "cohort")


def region_folder(region: Column) -> Column:
    """Return a path-safe partition value that is unique to each region.

    Spark writes null and empty values to the same partition, and some file systems are
    case-insensitive, so a readable slug is followed by a hash of the exact name.
    """
    slug = left(regexp_replace(region, "[^A-Za-z0-9]+", "-"), lit(40))
    digest = left(sha2(region, 256), lit(16))
    return coalesce(concat(slug, lit("-"), digest), lit("unassigned"))


def publish_by_region(cohorts: DataFrame, store: Store) -> None:
    """Write the reports partitioned by ``region_folder`` and ``cohort``, replacing any previous run.

    Accessioned rows have an ``accession_date`` and all others an ``order_date``. The rebalance
    hint limits the file count for small regions and splits large regions across tasks.
    """
    is_accessioned = col("cohort") == ACCESSIONED
    report_df = cohorts.select(
        when(is_accessioned, report_date(ACCESSIONED)).alias("accession_date"),
        when(~is_accessioned, report_date(ORDERED)).alias("order_date"),
        *REPORT_COLUMNS,
        "region",
        region_folder(col("region")).alias("region_folder"),
        "cohort",
    )
    with store.release() as txn:
        txn.replace(
            REGIONAL_REPORTS,
            report_df.hint("rebalance", *_PARTITION_COLUMNS),
            partition_by=_PARTITION_COLUMNS,
        )


def describe_regions(store: Store) -> DataFrame:
    """Return the row count, distinct patient count and total amount per region and cohort."""
    return (
        store.read(REGIONAL_REPORTS)
        .groupBy("region", "cohort")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("patient_name").alias("n_patients"),
            total().alias("amount_total"),
        )
    )
