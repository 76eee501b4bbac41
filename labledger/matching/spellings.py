"""Fuzzy matching of name variants that exact-match audits and lookups treat as different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from labledger.functions.text import loose_form
from labledger.matching.edits import find_one_edit_edges, find_pairs_within_two_edits
from labledger.matching.graph import assign_components, assign_unique_ids
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize


def patient_name_clusters(dump: DataFrame) -> DataFrame:
    """Cluster each facility's patient names that differ by case, spacing or chained single edits."""
    names = dump.select("facility_name", "patient_name").dropna().distinct()
    names = materialize(_add_normalized_name(names, "patient_name"), "names")
    spelling_key = ["facility_name", "form"]
    normalized_names = names.groupBy(*spelling_key).agg(
        F.min("patient_name").alias("first_name"), count("*").alias("n_names")
    )
    normalized_names = assign_unique_ids(normalized_names, "forms")
    normalized_names = assign_components(
        normalized_names, find_one_edit_edges(normalized_names, ["facility_name"])
    )
    clusters = normalized_names.groupBy("component").agg(
        F.min("first_name").alias("cluster_name"),
        F.sum("n_names").alias("cluster_size"),
    )
    clustered = join_lookup(
        normalized_names, clusters.filter("cluster_size > 1"), ["component"], "inner"
    )
    return join_lookup(names, clustered, spelling_key, "inner").select(
        "facility_name", "patient_name", "cluster_name", "cluster_size"
    )


def similar_physician_names(dump: DataFrame, physicians: DataFrame) -> DataFrame:
    """Return all lookup names within edit distance 2 of each unmatched physician name."""
    lookup_names = physicians.select("physician_name").distinct()
    unmatched_names = (
        dump.select("physician_name")
        .distinct()
        .join(lookup_names, "physician_name", "left_anti")
    )
    unmatched_names = materialize(
        _add_normalized_name(unmatched_names, "physician_name"), "unlisted-physicians"
    )
    lookup_names = materialize(
        _add_normalized_name(lookup_names, "physician_name"), "listed-physicians"
    )
    pairs = materialize(
        find_pairs_within_two_edits(unmatched_names, lookup_names), "similar-forms"
    )

    unmatched_names = unmatched_names.toDF("physician_name", "left_form")
    lookup_names = lookup_names.toDF("lookup_name", "right_form")
    suggestions = join_lookup(unmatched_names, pairs, ["left_form"], "inner")
    suggestions = join_lookup(suggestions, lookup_names, ["right_form"], "inner")
    return suggestions.select("physician_name", "lookup_name", "distance")


def _add_normalized_name(df: DataFrame, name_col: str) -> DataFrame:
    return df.withColumn("form", loose_form(col(name_col))).filter(col("form") != "")
