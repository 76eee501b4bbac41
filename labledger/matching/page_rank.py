"""PageRank implemented as iterative joins between a score table and an edge table.

Dangling nodes distribute their score uniformly over all nodes. That only rescales the solution
of ``x = 1 + damping * P'x``, so this system is solved and the result normalized to sum to 1.
No total has to be collected between iterations, so several iterations can run as one job.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from labledger.matching.graph import assign_unique_ids
from labledger.operators.joins import SkewJoiner, join_lookup
from labledger.storage.scratch import ScratchTable, materialize

_ITERATIONS_PER_JOB = 8
# Number of previous job results combined to extrapolate the next job's initial scores.
_ANDERSON_HISTORY_SIZE = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``.

    ``edges`` is a materialized table of ``source``, ``target`` and ``weight``. Iteration stops
    when the L1 error of the scores is at most approximately ``tolerance``.
    """
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    nodes = assign_unique_ids(endpoints.distinct(), "nodes")
    if nodes.isEmpty():
        return nodes.select("node", lit(0.0).alias("score"))
    transition_joiner = SkewJoiner(
        materialize(_build_transition_table(edges, nodes), "routes"), ["id"]
    )
    contraction_factor = damping**_ITERATIONS_PER_JOB

    score_table = ScratchTable(nodes.select("id"), "scores")
    initial_score = lit(1.0)
    for job in count():
        scores = score_table.rows.select("id", initial_score.alias("score"))
        for _ in range(_ITERATIONS_PER_JOB):
            scores = _propagate_scores(scores, transition_joiner, damping)
        recent_jobs = range(max(0, job + 1 - _ANDERSON_HISTORY_SIZE), job + 1)
        result_cols = {
            f"score{job}": col("score"),
            f"change{job}": col("score") - initial_score,
        }
        history_cols = [
            f"{prefix}{n}" for n in recent_jobs for prefix in ("score", "change")
        ]
        updated_history = (
            score_table.rows.join(scores, "id")
            .withColumns(result_cols)
            .select("id", *history_cols)
        )
        score_table = score_table.replaced_by(updated_history, "scores")
        history = score_table.rows

        residual, total_score = history.agg(
            F.sum(F.abs(f"change{job}")), F.sum(f"score{job}")
        ).first()
        if (
            residual * contraction_factor / (1 - contraction_factor)
            <= tolerance * total_score
        ):
            score = (col(f"score{job}") / total_score).alias("score")
            return nodes.join(history, "id").select("node", score)
        initial_score = _extrapolate_scores(history, recent_jobs, residual)


def _build_transition_table(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each node ``id`` to each ``target`` id.

    Every node also gets a zero-weight self-loop so that it is not dropped between iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    sources = out_weights.join(nodes.toDF("source", "id"), "source")
    indexed_edges = join_lookup(edges, sources, ["source"], "inner")
    targets = nodes.toDF("target", "target_id")
    indexed_edges = join_lookup(
        indexed_edges, targets, ["target"], "inner", edges.select("target")
    )
    transitions = indexed_edges.select(
        "id", "target_id", col("weight") / col("outgoing")
    )
    return transitions.union(nodes.select("id", "id", lit(0.0))).toDF(
        "id", "target", "share"
    )


def _propagate_scores(
    scores: DataFrame, transition_joiner: SkewJoiner, damping: float
) -> DataFrame:
    contributions = transition_joiner.join(scores, "inner").groupBy("target")
    return contributions.agg(expr(f"1 + {damping}D * sum(share * score)")).toDF(
        "id", "score"
    )


def _extrapolate_scores(
    history: DataFrame, recent_jobs: range, last_residual: float
) -> Column:
    """Combine previous results with weights that minimize the residual (Anderson acceleration).

    This needs fewer than half the iterations of continuing from the latest result, which is the
    fallback whenever the combination does not reduce the residual.
    """
    index_pairs = list(combinations_with_replacement(range(len(recent_jobs)), 2))
    dot_products = (
        expr(f"sum(change{recent_jobs[i]} * change{recent_jobs[j]})")
        for i, j in index_pairs
    )
    gram_matrix = np.zeros((len(recent_jobs), len(recent_jobs)))
    for (i, j), product in zip(index_pairs, history.agg(*dot_products).first()):
        gram_matrix[i, j] = gram_matrix[j, i] = product
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(recent_jobs))
    weights = np.linalg.solve(cosines, 1 / norms) / norms

    def weighted_sum(prefix: str) -> Column:
        return sum(
            float(w) * col(f"{prefix}{n}")
            for w, n in zip(weights / weights.sum(), recent_jobs)
        )

    extrapolated_residual = history.agg(F.sum(F.abs(weighted_sum("change")))).first()[0]
    return (
        weighted_sum("score")
        if extrapolated_residual < last_residual
        else col(f"score{recent_jobs[-1]}")
    )
