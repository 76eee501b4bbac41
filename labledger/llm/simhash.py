"""Near-duplicate detection using 64-bit SimHash fingerprints and a pivot distance table.

The table holds the Hamming distance from each distinct fingerprint to a set of reference
fingerprints (pivots). By the triangle inequality, two fingerprints within ``max_distance`` bits
differ by at most that much in every coordinate. Pairs that violate this bound are pruned, and the
remaining candidates are verified exactly.

The table also provides the blocking keys. Pivots are grouped into families whose members differ
only within one band of bits, so the differences between a family's coordinates (its profile)
depend on that band alone. A near-duplicate pair has different profiles in at most ``max_distance``
families, so it shares a cell (blocking key) derived from the profiles of the remaining families.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, xxhash64

from labledger.llm.batches import (
    lengths_to_offsets,
    enumerate_runs,
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    slice_by_size,
    text_or_empty,
)
from labledger.llm.columns import PassthroughColumns
from labledger.llm.groups import (
    select_representatives,
    assign_node_components,
    build_pair_tiles,
    split_by_candidate_keys,
)
from labledger.matching.graph import find_local_components, assign_unique_ids
from labledger.operators.joins import join_lookup
from labledger.operators.sizing import repartition_if_needed
from labledger.storage.scratch import materialize

HASH_SEED = 42

_PIVOTS_PER_FAMILY = 12
_FINGERPRINTS_PER_CELL = 16
# Small enough that the per-bit counts over one chunk's shingles fit in a uint16.
_BYTES_AT_ONCE = 1 << 16
_PAIRS_PER_BATCH = 1 << 19


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits; the search is
    exact. ``component_id`` is the smallest ``doc_id`` in the component, or null if all its ids are
    null. Null or blank texts have fingerprint zero and are matched like any other, and long texts
    are not truncated. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, block_size)
    joined = join_lookup(
        fingerprints, clusters.select("node", "component_id"), ["node"]
    )
    result = joined.select("doc_id", "node", coalesce("component_id", "doc_id"))
    return result.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Keep one row per component of ``find_simhash_components``, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept (nulls last), and identical rows are reduced to
    one. Only documents that have a near duplicate are shuffled.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    fingerprints = _materialize_fingerprints(passthrough.rows, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, block_size).select(
        "node", "component"
    )
    clustered = join_lookup(fingerprints, clusters, ["node"], "left_semi")
    keys = materialize(clustered.select("key"), "copies")
    candidates, unique = split_by_candidate_keys(passthrough.rows, _row_key(), keys)

    candidates = assign_unique_ids(
        candidates.withColumn("node", _fingerprint_column(candidates, shingle_words)),
        "copies",
    )
    grouped = join_lookup(candidates.select("id", "doc_id", "node"), clusters, ["node"])
    grouped = grouped.select(
        "id", "doc_id", coalesce("component", "node").alias("component")
    )
    representative_ids = (
        select_representatives(materialize(grouped, "groups"), "component")
        .filter("kept")
        .select("id")
    )
    return passthrough.restored(
        candidates.join(representative_ids, "id", "left_semi")
    ).union(passthrough.restored(unique))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints, with one row of ``families`` per band of bits."""

    families: np.ndarray
    max_distance: int

    @classmethod
    def for_size(cls, n_fingerprints: int, max_distance: int) -> Pivots:
        """Build pivots with enough families to limit collisions. Recall is exact for any count."""
        if not 0 <= max_distance <= 12:
            raise ValueError("max_distance must be between 0 and 12 bits")
        for n_families in range(max_distance + 2, max_distance + 5):
            cell_bits = 64 * (n_families - max_distance) / n_families
            if n_fingerprints <= _FINGERPRINTS_PER_CELL * 2**cell_bits:
                break
        random_integers = np.random.default_rng(0).integers
        bands = np.array_split(np.int64(1) << np.arange(64), n_families)
        masks = np.array([np.bitwise_or.reduce(band) for band in bands])
        bases = random_integers(-(2**63), 2**63, (n_families, 1))
        bit_flips = random_integers(-(2**63), 2**63, (n_families, _PIVOTS_PER_FAMILY))
        return cls(bases ^ (bit_flips & masks[:, None]), max_distance)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance table, indexed by family, pivot and fingerprint."""
        differences = (self.families[:, :, None] ^ fingerprints).view(np.uint64)
        return np.bitwise_count(differences).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of blocking keys per combination of families a close pair may agree on."""
        distance_table = self.distances(fingerprints)
        weights = np.random.default_rng(1).integers(
            -(2**63), 2**63, (*self.families.shape, 1)
        )
        profiles = ((distance_table - distance_table[:, :1]) * weights).sum(
            1
        ) + weights[:, 0]
        profile_subsets = combinations(profiles, len(profiles) - self.max_distance)
        return np.array([sum(subset) for subset in profile_subsets])

    def survivors(
        self, distance_table: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose pivot distances all differ by at most ``max_distance``."""
        for family in distance_table:
            is_near = (
                np.abs(family[:, left] - family[:, right]).max(0) <= self.max_distance
            )
            left, right = left[is_near], right[is_near]
        return left, right


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk, to avoid splitting a long text all at once."""
    words: list[bytes] = []
    for chunk in iter_text_chunks(text, _BYTES_AT_ONCE):
        if new_words := chunk.lower().split():
            words = words[max(0, len(words) - shingle_words + 1) :] + new_words
            yield map(
                b" ".join, zip(*(islice(words, n, None) for n in range(shingle_words)))
            )
    if 0 < len(words) < shingle_words:
        yield [b" ".join(words)]


def _row_key() -> Column:
    return xxhash64("doc_id", text_or_empty())


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_udf(docs.sparkSession, compute_fingerprints, "long")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    rows = repartition_if_needed(
        PassthroughColumns(docs, "doc_id", "text").rows.select("doc_id", "text")
    )
    fingerprints = rows.select(
        "doc_id", _row_key(), _fingerprint_column(rows, shingle_words)
    )
    return materialize(fingerprints.toDF("doc_id", "key", "node"), "fingerprints")


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``component`` and ``component_id`` for fingerprints with exact or near duplicates."""
    nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    pivots = Pivots.for_size(nodes.count(), max_distance)
    distinct_nodes = repartition_if_needed(nodes.select("node"), growth=16)
    cell_members = map_batches(
        distinct_nodes, partial(_assign_cells, pivots), "cell long, node long"
    )
    tiles = build_pair_tiles(cell_members, block_size).drop("cell")
    edges = map_batches(
        tiles, partial(_iter_spanning_edges, pivots), "left long, right long"
    )
    components = assign_node_components(nodes.drop("n"), edges)
    clusters = nodes.filter("n > 1").join(components, "node", "full")
    clusters = clusters.select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return materialize(clusters, "classes")


def _assign_cells(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        cells = pivots.cells(nodes)
        yield pa.record_batch(
            {"cell": cells.ravel(), "node": np.tile(nodes, len(cells))}
        )


def _iter_spanning_edges(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges, which preserve connectivity with fewer edges than nodes."""
    for batch in batches:
        tile_sizes = sum(side.value_lengths().to_numpy() for side in batch.columns)
        for chunk in slice_by_size(tile_sizes, _PAIRS_PER_BATCH // 16):
            yield _compute_tile_edges(pivots, batch[chunk])


def _compute_tile_edges(pivots: Pivots, tiles: pa.RecordBatch) -> pa.RecordBatch:
    n_left, n_right = (side.value_lengths().to_numpy() for side in tiles.columns)
    members = np.concatenate([side.flatten().to_numpy() for side in tiles.columns])
    nodes, node_idx = np.unique(members, return_inverse=True)
    distance_table = pivots.distances(nodes)

    # Pair each left member with the right side or, if that is empty, with later left members.
    tile_idx, position = enumerate_runs(n_left)
    is_self_join = n_right[tile_idx] == 0
    n_candidates = np.where(
        is_self_join, n_left[tile_idx] - position - 1, n_right[tile_idx]
    )
    first_candidate = np.where(
        is_self_join,
        np.arange(len(tile_idx)) + 1,
        len(tile_idx) + lengths_to_offsets(n_right)[tile_idx],
    )

    roots = np.arange(len(nodes))
    for chunk in slice_by_size(n_candidates, _PAIRS_PER_BATCH):
        member_idx, offset = enumerate_runs(n_candidates[chunk])
        pairs = (
            node_idx[chunk][member_idx],
            node_idx[first_candidate[chunk][member_idx] + offset],
        )
        left, right = pivots.survivors(distance_table, *pairs)
        hamming_distances = np.bitwise_count(
            (nodes[left] ^ nodes[right]).view(np.uint64)
        )
        is_edge = hamming_distances <= pivots.max_distance
        roots = find_local_components(
            len(nodes), roots[left[is_edge]], roots[right[is_edge]]
        )[roots]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"left": nodes[roots][is_non_root], "right": nodes[is_non_root]}
    )
