"""Shared deduplication helpers for finding duplicate groups and selecting representatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from labledger.matching.graph import connected_components
from labledger.operators import sieve
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")

# Maximum size of the broadcast Bloom filter, in 64-bit words.
_MOST_SIEVE_WORDS = sieve.MAX_BLOOM_WORDS
# Expected number of sampled rows per block when estimating the size of skewed cells.
_SAMPLES_PER_BLOCK = 32


def split_by_candidate_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the materialized ``keys`` and the rest."""
    return sieve.split_by_bloom_filter(rows, key, keys, _MOST_SIEVE_WORDS)


def select_representatives(
    rows: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, which is true for exactly one row per group.

    ``rows`` must be materialized and have a unique ``id``. The kept row is the first in ascending
    order of ``order_by``, then ``doc_id`` (nulls last), then ``id``.
    """
    sort_key = struct(*order_by, col("doc_id").isNull(), "doc_id", "id")
    representatives = rows.groupBy(group_col).agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    representatives = representatives.select(
        group_col, "group_size", "best.doc_id", "best.id"
    )
    representatives = materialize(
        representatives.toDF(group_col, "group_size", "keep_id", "winner"), "winners"
    )
    joined = join_lookup(rows, representatives, [group_col], "inner")
    return joined.withColumn("kept", col("id") == col("winner"))


def assign_node_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` and ``component_id`` of each ``node`` in ``edges``.

    ``nodes`` has one row per ``node`` with its ``first_id``. ``component_id`` is the smallest
    ``first_id`` in the component.
    """
    members = materialize(nodes.join(connected_components(edges), "node"), "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_lookup(
        members.select("node", "component"), component_ids, ["component"], "inner"
    )
    return materialize(assignments, "components")


def build_pair_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Cover all node pairs in each ``cell`` with tiles of two short arrays, ``left`` and ``right``.

    ``members`` has one row per (``cell``, ``node``). Skewed cells are split into blocks of about
    ``block_size`` nodes. Each pair of blocks forms a tile, as does each block on its own with an
    empty ``right``. Every node pair falls in exactly one of the cell's tiles, and pairs are never
    exploded into rows. The sample used to detect skewed cells affects only tile sizes.
    """
    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_size)
    n_blocks = ceil(count("*") / (fraction * block_size)).cast("int").alias("n_blocks")
    skewed_cells = (
        members.sample(fraction, seed=0)
        .groupBy("cell")
        .agg(n_blocks)
        .filter("n_blocks > 1")
    )
    with_block_counts = members.join(
        materialize(skewed_cells, "crowded"), "cell", "left"
    ).fillna({"n_blocks": 1})
    replicated = with_block_counts.select(
        "cell",
        "node",
        pmod(F.hash("node"), "n_blocks").alias("own"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("other"),
    )
    is_left = col("own") <= col("other")
    tile_key = (
        "cell",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )
    tile_nodes = replicated.select(*tile_key, "node", is_left.alias("is_left"))
    # Most cells have a single node, so map-side aggregation would only add overhead.
    tiles = tile_nodes.repartition("cell", "low", "high").groupBy("cell", "low", "high")
    sides = (
        sort_array(collect_list(when(is_side, col("node")))).alias(name)
        for name, is_side in (("left", col("is_left")), ("right", ~col("is_left")))
    )
    has_pairs = "if(low = high, size(left) > 1, size(left) > 0 and size(right) > 0)"
    return tiles.agg(*sides).filter(has_pairs).select("cell", "left", "right")
