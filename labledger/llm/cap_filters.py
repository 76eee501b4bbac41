"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A code splits the randomly rotated space into blocks, each with a codebook of random unit vectors.
Choosing one codeword per block gives a filter direction, so small codebooks yield millions of
filters, and a vector's inner product with a direction is a sum of one term per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# Each code is calibrated to this recall for pairs at the similarity threshold. A lower recall
# requires more codes but assigns fewer filters per vector overall, as does using fewer blocks.
_TARGET_RECALL_PER_CODE = 0.15
_NUM_CALIBRATION_PAIRS = 256
_LONGEST_LIST = 512
_MIN_BLOCK_WIDTH = 8


class SphericalCapFilters:
    """Independent codes with a combined miss rate of at most ``miss_rate`` at ``min_cosine``.

    Each code has about ``n_directions`` filters, if the dimensionality allows. The codes are
    deterministic given the arguments, so every task builds the same ones. The cap height,
    ``threshold``, is calibrated on random pairs rather than on the data.
    """

    def __init__(
        self,
        dimensions: int,
        n_directions: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng([seed, dimensions])
        n_codes = math.ceil(math.log(miss_rate) / math.log(1 - _TARGET_RECALL_PER_CODE))
        n_blocks = math.ceil(math.log(n_directions, _LONGEST_LIST))
        n_blocks = max(min(n_blocks, dimensions // _MIN_BLOCK_WIDTH), 1)
        codebook_size = min(math.ceil(n_directions ** (1 / n_blocks)), _LONGEST_LIST)
        block_width = max(2, math.ceil(dimensions / n_blocks))
        padded_dim = n_blocks * block_width
        self.rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0][
            :dimensions
        ]
        self.shuffles = [rng.permutation(padded_dim) for _ in range(n_codes)]
        codebooks = l2_normalize_rows(
            rng.normal(size=(n_codes, n_blocks, codebook_size, block_width))
        )
        self.lists = codebooks / math.sqrt(n_blocks)
        self.threshold = self._height(
            rng.normal(size=(2, _NUM_CALIBRATION_PAIRS, padded_dim)), min_cosine
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, filter ID) pairs whose inner product meets the threshold.

        Directions are built block by block and pruned as soon as the best codewords in the
        remaining blocks cannot reach the threshold, so the cost scales with the number of results.
        """
        matched_rows, matched_filter_ids = [], []
        for code_index, scores in enumerate(
            self.block_scores(unit_vectors @ self.rotation)
        ):
            max_scores = scores.max(2)
            slack = max_scores.sum(0) - self.threshold
            rows = np.flatnonzero(slack >= 0)
            slack = slack[rows]
            filter_ids = np.full(len(rows), code_index)
            for block_max, block_scores in zip(max_scores, scores):
                remaining_slack = (
                    block_scores[rows] + (slack - block_max[rows])[:, None]
                )
                candidates, codewords = np.nonzero(remaining_slack >= 0)
                rows = rows[candidates]
                slack = remaining_slack[candidates, codewords]
                filter_ids = filter_ids[candidates] * block_scores.shape[1] + codewords
            matched_rows.append(rows)
            matched_filter_ids.append(filter_ids)
        return np.concatenate(matched_rows), np.concatenate(matched_filter_ids)

    def block_scores(self, rotated: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each code's inner products, indexed by (block, vector, codeword)."""
        for permutation, codebooks in zip(self.shuffles, self.lists):
            blocks = rotated.take(permutation, 1).reshape(
                len(rotated), len(codebooks), -1
            )
            yield blocks.transpose(1, 0, 2) @ codebooks.transpose(0, 2, 1)

    def _height(self, noise: np.ndarray, min_cosine: float) -> float:
        """Calibrate the threshold to the target recall, using each pair's nearest-midpoint filter."""
        midpoints = l2_normalize_rows(noise[0])
        tangents = l2_normalize_rows(
            noise[1] - (noise[1] * midpoints).sum(1, keepdims=True) * midpoints
        )
        cos_half_angle = math.sqrt((1 + min_cosine) / 2)
        sin_half_angle = math.sqrt((1 - min_cosine) / 2)
        min_scores = []
        for mid_scores, tangent_scores in zip(
            self.block_scores(midpoints), self.block_scores(tangents)
        ):
            deviation = np.take_along_axis(
                tangent_scores, mid_scores.argmax(2, keepdims=True), 2
            ).sum((0, 2))
            min_scores.append(
                cos_half_angle * mid_scores.max(2).sum(0)
                - sin_half_angle * np.abs(deviation)
            )
        return float(np.quantile(min_scores, 1 - _TARGET_RECALL_PER_CODE))


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length, rescaling first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
