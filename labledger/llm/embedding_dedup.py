"""Near-duplicate detection for embeddings: assign cap filters, join on them and verify candidates.

Identical vectors are deduplicated first. Vectors that share a filter are compared in bounded-size
tiles, which emit only each vector's degree and one edge to its local root. A large cluster of
near-duplicates is therefore spread across tasks and never expanded into a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from labledger.llm.batches import lengths_to_offsets, map_batches, slice_by_size
from labledger.llm.cap_filters import SphericalCapFilters, l2_normalize_rows
from labledger.llm.columns import PassthroughColumns
from labledger.llm.groups import assign_node_components, build_pair_tiles
from labledger.matching.graph import find_local_components, assign_unique_ids
from labledger.operators.joins import join_lookup
from labledger.session import limit_python_batch_size
from labledger.storage.scratch import materialize
from labledger.storage.shipping import ship_library

_KEY_COLUMNS = ("key0", "key1")
# Each code has this many directions per input vector, so unrelated vectors rarely collide.
_DIRECTIONS_PER_VECTOR = 256
_COMPONENTS_PER_BATCH = 1 << 14

_get_cached_filters = lru_cache(maxsize=4)(SphericalCapFilters)


def find_embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` values, in double precision,
    is at least ``min_cosine`` and, when ``within`` is given, that column is equal and non-null.
    There are no false positives. A pair at the threshold is missed with a probability of about
    ``miss_rate``, and more similar pairs are missed far less often.

    ``component_id`` is the smallest ID in the row's connected component, and is null only if all
    of those IDs are null. ``kept`` is true when ``vec_id`` equals ``component_id``, so duplicate
    rows, which link to each other, get the same value.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked. Vectors of different lengths are not linked to each other. Other columns are ignored,
    and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    ship_library(vectors.sparkSession)
    rows = _add_vector_keys(vectors, within)
    n_directions = _DIRECTIONS_PER_VECTOR * max(rows.count(), 1)

    @arrow_udf("array<long>")
    def filter_ids_udf(embeddings: pa.Array) -> pa.Array:
        return _assign_filter_ids(
            (n_directions, min_cosine, miss_rate, seed), embeddings
        )

    with limit_python_batch_size(vectors.sparkSession):
        nodes = _deduplicate_vectors(rows, filter_ids_udf("embedding"))
        verified = materialize(
            _verify_candidates(nodes, min_cosine, block_size), "verified"
        )
    degrees = verified.groupBy("node").agg(F.sum("n_links").alias("n_other"))
    edges = verified.select("root", "node").toDF("left", "right")
    linked_nodes = degrees.join(
        assign_node_components(nodes.select("node", "first_id"), edges), "node"
    )
    components_by_key = nodes.join(linked_nodes, "node", "left").select(
        *_KEY_COLUMNS,
        (col("n_copies") - 1 + zeroifnull("n_other")).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    components_by_key = materialize(components_by_key.filter("n_links > 0"), "classes")

    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        rows.select("vec_id", *_KEY_COLUMNS), components_by_key, _KEY_COLUMNS
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _add_vector_keys(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add a 128-bit hash key of scope and embedding, or null for rows that cannot be linked."""
    passthrough = PassthroughColumns(vectors, "vec_id", "embedding")
    scope = passthrough.column(within) if within else lit(0)
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    has_no_nulls = forall("embedding", lambda x: x.isNotNull())
    can_link = (
        scope.isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )
    rows = passthrough.rows.select(
        "vec_id", "embedding", when(can_link, scope).alias("scope")
    )
    hashes = {name: xxhash64(lit(name), "scope", "embedding") for name in _KEY_COLUMNS}
    return rows.withColumns(
        {n: when(col("scope").isNotNull(), h) for n, h in hashes.items()}
    )


def _deduplicate_vectors(rows: DataFrame, filter_ids: Column) -> DataFrame:
    """Materialize one ``node`` per distinct key, with its candidate buckets in ``cells``."""
    distinct = (
        rows.dropna(subset="scope")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first("embedding").alias("embedding"),
            first(xxhash64("scope", size("embedding"))).alias("scope"),
        )
        .withColumn("cells", filter_ids)
        .withColumn(
            "cells", transform("cells", lambda filter_id: xxhash64("scope", filter_id))
        )
    )
    return assign_unique_ids(distinct.drop("scope"), "vectors").withColumnRenamed(
        "id", "node"
    )


def _assign_filter_ids(filter_params: tuple, embeddings: pa.Array) -> pa.Array:
    """Return the list of matching filter IDs for each vector."""
    lengths = embeddings.value_lengths().to_numpy()
    row_indices, filter_ids = [], []
    for dimensions in np.unique(lengths).tolist():
        same_dim_rows = np.flatnonzero(lengths == dimensions)
        for chunk in slice_by_size(lengths[same_dim_rows], _COMPONENTS_PER_BATCH):
            values = (
                embeddings.take(same_dim_rows[chunk])
                .flatten()
                .to_numpy()
                .astype(np.float64)
            )
            unit_vectors = l2_normalize_rows(values.reshape(-1, dimensions))
            chunk_rows, chunk_filter_ids = _get_cached_filters(
                dimensions, *filter_params
            ).decode(unit_vectors)
            row_indices.append(same_dim_rows[chunk][chunk_rows])
            filter_ids.append(chunk_filter_ids)
    row_indices = np.concatenate(row_indices)
    filter_ids = np.concatenate(filter_ids)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(embeddings)))
    return pa.ListArray.from_arrays(
        offsets, filter_ids[np.argsort(row_indices, kind="stable")]
    )


def _verify_candidates(
    nodes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    tiles = build_pair_tiles(
        nodes.select(explode("cells").alias("cell"), "node"), block_size
    )
    # A pair is counted only in its smallest shared cell, so deduplicate tiles to their smallest cell.
    tiles = assign_unique_ids(
        tiles.groupBy("left", "right").agg(F.min("cell").alias("cell")), "tiles"
    )
    tile_nodes = tiles.select(
        "id",
        "cell",
        size("left").alias("n_left"),
        posexplode(concat("left", "right")).alias("seat", "node"),
    )
    member = struct("seat", "node", "n_copies", "embedding", "cells")
    by_tile = (
        tile_nodes.join(nodes, "node").repartition("id").groupBy("id", "cell", "n_left")
    )
    tiles = by_tile.agg(collect_list(member).alias("members")).drop("id")
    verify = partial(_compute_tile_edges, min_cosine)
    return map_batches(tiles, verify, "node long, n_links long, root long")


def _compute_tile_edges(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per tile, yield each linked node with its linked-row count and local component ``root``."""
    for tiles in batches:
        members = tiles["members"].flatten()
        positions, nodes, n_copies = (
            members.field(n).to_numpy() for n in ("seat", "node", "n_copies")
        )
        embeddings = members.field("embedding")
        cells = members.field("cells")
        n_links = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        ranges = pairwise(
            lengths_to_offsets(tiles["members"].value_lengths().to_numpy()).tolist()
        )
        for bounds, cell, n_left in zip(
            ranges, tiles["cell"].to_numpy(), tiles["n_left"].to_numpy()
        ):
            tile = slice(*bounds)
            is_similar = _similar_pair_mask(
                embeddings[tile], positions[tile] < n_left, min_cosine
            )
            if is_similar.any():
                left, right = np.nonzero(
                    is_similar & ~_shares_earlier_cell(cells[tile], cell)
                )
                np.add.at(n_links[tile], left, n_copies[tile][right])
                np.add.at(n_links[tile], right, n_copies[tile][left])
                roots[tile] = nodes[tile][
                    find_local_components(len(is_similar), left, right)
                ]
        result = pa.record_batch({"node": nodes, "n_links": n_links, "root": roots})
        yield result.filter(n_links > 0)


def _similar_pair_mask(
    embeddings: pa.ListArray, is_left: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the tile's pairs that meet ``min_cosine``, marking each pair once."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    unit_vectors = l2_normalize_rows(values.reshape(len(embeddings), -1))
    is_pair = (
        ~np.tri(len(unit_vectors), dtype=bool)
        if is_left.all()
        else np.outer(is_left, ~is_left)
    )
    return is_pair & (unit_vectors @ unit_vectors.T >= min_cosine)


def _shares_earlier_cell(cells: pa.ListArray, cell: int) -> np.ndarray:
    """Return a mask of the member pairs that also share a cell with an ID less than ``cell``."""
    row_indices = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    cell_ids = cells.flatten().to_numpy()
    earlier_cells, col_indices = np.unique(
        cell_ids[cell_ids < cell], return_inverse=True
    )
    row_indices = row_indices[cell_ids < cell]
    shares_cell = np.zeros((len(cells), len(cells)), bool)
    for start in range(0, len(earlier_cells), 1024):
        is_in_chunk = (start <= col_indices) & (col_indices < start + 1024)
        incidence = np.zeros(
            (len(cells), min(1024, len(earlier_cells) - start)), np.float32
        )
        incidence[row_indices[is_in_chunk], col_indices[is_in_chunk] - start] = 1
        shares_cell |= incidence @ incidence.T > 0
    return shares_cell
