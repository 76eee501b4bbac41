"""Physician graph analysis based on shared facilities and patient referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, zeroifnull

from labledger.config import (
    DEFAULT_RULES,
    PLACEHOLDER_PATIENT,
    PLACEHOLDER_PHYSICIAN,
    Rules,
)
from labledger.matching.graph import propagate_labels
from labledger.matching.page_rank import page_rank
from labledger.operators.enrich import filter_by_order_time
from labledger.operators.ordered import SortedSlices
from labledger.storage.scratch import materialize


def propagate_regions(dump: DataFrame, physicians: DataFrame) -> DataFrame:
    """Infer a region for each unmapped physician from the nearest mapped physicians.

    Physicians are connected when they share a facility. ``region`` and ``hops`` are null when
    no mapped physician is reachable.
    """
    memberships = _exclude_placeholder_physicians(dump).select(
        col("physician_name").alias("member"), col("facility_name").alias("group")
    )
    memberships = materialize(memberships.distinct(), "practices")
    seed_regions = (
        _exclude_placeholder_physicians(physicians.dropna(subset="region"))
        .groupBy(col("physician_name").alias("member"))
        .agg(min_by("region", "source_row").alias("label"))
    )
    return (
        memberships.select("member")
        .distinct()
        .join(propagate_labels(memberships.dropna(), seed_regions), "member", "left")
        .filter(~col("hops").eqNullSafe(0))
        .toDF("physician_name", "region", "hops")
    )


def build_referral_edges(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count how often a patient's order from ``source`` is directly followed by one from ``target``."""
    visits = (
        filter_by_order_time(_exclude_placeholder_physicians(dump), rules=rules)
        .filter(col("patient_name") != PLACEHOLDER_PATIENT)
        .select("patient_name", "order_ts", "physician_name")
        .distinct()
    )
    source = col("previous.physician_name")
    target = col("physician_name")
    return (
        SortedSlices.of(visits, ["patient_name"], ["order_ts", "physician_name"])
        .with_previous("previous", ["physician_name"])
        .rows.filter(source != target)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_referral_rank(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the PageRank ``score`` and inbound referral count of each physician in the graph."""
    edges = materialize(build_referral_edges(dump, rules), "referrals")
    inbound_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    return (
        page_rank(edges)
        .join(inbound_counts, "node", "left")
        .select(
            col("node").alias("physician_name"),
            zeroifnull("received").alias("n_received"),
            "score",
        )
    )


def _exclude_placeholder_physicians(df: DataFrame) -> DataFrame:
    return df.filter(col("physician_name") != PLACEHOLDER_PHYSICIAN)
