"""Named queries for fuzzy name matching, record linkage and physician graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.matching import persons, physicians, spellings
from labledger.operators.audits import audit_lines
from labledger.operators.revenue import revenue_summary
from labledger.plans.reconciliation import Reconciliation
from labledger.sources.tables import TableCatalog
from labledger.storage.scratch import materialize


def patient_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient name variants that the exact-match audits treat as different people."""
    return spellings.patient_name_clusters(TableCatalog(spark, data_dir).dump)


def similar_physician_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup entries for physician names that are unmatched because of a typo."""
    tables = TableCatalog(spark, data_dir)
    return spellings.similar_physician_names(tables.dump, tables.physicians)


def spread_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a region for each unmapped physician based on the nearest mapped physicians."""
    tables = TableCatalog(spark, data_dir)
    return physicians.propagate_regions(tables.dump, tables.physicians)


def physician_referral_rank(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score physicians by PageRank over the referrals inferred from returning patients."""
    return physicians.compute_referral_rank(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def link_patient_records(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Link visits to persons, merging name variants and separating namesakes and placeholders."""
    return persons.link_patient_records(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def person_revenue_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the revenue summary with audits matching on linked persons instead of exact names."""
    reconciliation = Reconciliation.from_folder(spark, data_dir, options).shared()
    linked_visits = materialize(
        persons.link_patient_records(reconciliation.dump, reconciliation.rules),
        "persons",
    )
    lines = audit_lines(
        persons.replace_patient_with_person_id(reconciliation.audited, linked_visits)
    )
    return revenue_summary(
        lines,
        persons.resolve_cancelled_persons(reconciliation.cancellations, linked_visits),
    )
