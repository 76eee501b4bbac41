"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to a scratch table, which truncates lineage and limits the cost of
a lost executor to one iteration. Adjacency lists are never collected, regardless of node degree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from labledger.operators.columns import union_by_name
from labledger.operators.joins import SkewJoiner, join_lookup
from labledger.storage.scratch import ScratchTable, materialize
from labledger.storage.shipping import ship_library


def assign_unique_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``id`` to each row and materialize the result so the ids are stable."""
    return materialize(df.withColumn("id", monotonically_increasing_id()), label)


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``id``; isolated nodes form singleton components."""
    joined = nodes.join(
        connected_components(edges).toDF("id", "component"), "id", "left"
    )
    return joined.withColumn("component", coalesce("component", "id"))


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of every ``node`` in an edge list of ``left`` and ``right`` ids.

    Each task finds the components of its own partition. Every node then merges into the
    lowest-ranked node that any task connected it with, under a new pseudo-random ranking, and
    the process repeats on the contracted graph (randomised contraction; Boegeholz, Brand and
    Todor, 2020). The iteration count is at most logarithmic in the number of nodes, even for
    long chains. Iteration stops once the remaining edges fit in a single task.
    """
    ship_library(edges.sparkSession)
    remaining_edges = ScratchTable(_deduplicate_edges(edges), "links")
    contractions: list[ScratchTable] = []
    while (n_edges := remaining_edges.rows.count()) > edges_per_task:
        partitioned = remaining_edges.rows.repartitionByRange(
            -(-n_edges // edges_per_task), "left", "right"
        )
        min_rank_label = min_by(
            "component", _rank("component", len(contractions))
        ).alias("component")
        contraction = ScratchTable(
            _propose_component_labels(partitioned, len(contractions))
            .groupBy("node")
            .agg(min_rank_label),
            "merges",
        )
        relabelled = _relabel_nodes(remaining_edges.rows, "left", contraction.rows)
        relabelled = _relabel_nodes(
            relabelled, "right", contraction.rows, remaining_edges.rows
        )
        remaining_edges = remaining_edges.replaced_by(
            _deduplicate_edges(relabelled), "links"
        )
        contractions.append(contraction)

    components = remaining_edges.replaced_by(
        _propose_component_labels(remaining_edges.rows.coalesce(1), seed=0),
        "components",
    )
    for prior_contraction in reversed(contractions):
        relabelled = _relabel_nodes(
            prior_contraction.rows, "component", components.rows
        )
        components = components.replaced_by(relabelled, "components")
        prior_contraction.release()
    return components.rows


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes - 1`` of one partition."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def propagate_labels(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate each seed's ``label`` breadth-first to members connected by a shared ``group``.

    Returns each reachable ``member`` with its ``hops`` from the nearest seeds and the smallest
    label among those seeds. Labels are aggregated per group, which avoids a member self-join.
    ``memberships`` is scanned at every hop and should be materialized.
    """
    member_joiner, group_joiner = (
        SkewJoiner(memberships, [key]) for key in ("member", "group")
    )
    min_label = F.min("label").alias("label")
    frontiers = [materialize(seeds, "layer")]
    while not frontiers[-1].isEmpty():
        groups = (
            member_joiner.join(frontiers[-1], "inner").groupBy("group").agg(min_label)
        )
        members = group_joiner.join(groups, "inner").groupBy("member").agg(min_label)
        # Already visited neighbours can only be in the current or the previous frontier.
        frontiers.append(
            materialize(
                members.join(union_by_name(frontiers[-2:]), "member", "left_anti"),
                "layer",
            )
        )
    return union_by_name(
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter("left != right").select(*endpoints).distinct()


def _rank(col_name: str, seed: int) -> Column:
    return xxhash64(lit(seed), col_name)


def _propose_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the lowest-ranked node of its partition-local ``component``."""
    ranked = edges.withColumns(
        {f"{endpoint}_rank": _rank(endpoint, seed) for endpoint in ("left", "right")}
    )
    return ranked.mapInArrow(_find_partition_roots, "node long, component long")


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        left, right, *ranks = (
            col.to_numpy() for col in pa.Table.from_batches(batches).columns
        )
        _, first_indices, dense_ranks = np.unique(
            np.concatenate(ranks), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([left, right])[first_indices]
        roots = find_local_components(len(nodes), *dense_ranks.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _relabel_nodes(
    df: DataFrame, col_name: str, labels: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    key_sample = None if sample_df is None else sample_df.select(col_name)
    joined = join_lookup(
        df, labels.toDF(col_name, "_label"), [col_name], key_sample=key_sample
    )
    return joined.withColumn(col_name, coalesce("_label", col_name)).drop("_label")
