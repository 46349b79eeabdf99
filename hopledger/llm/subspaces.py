"""Geometry helpers and the per-task range join for the pigeonhole-based subspace similarity join.

Unit vectors with cosine similarity `c` have a squared distance of `2 - 2c`. Rotation preserves that distance, so when
the axes are split into equal-sized blocks, at least one block contributes no more than its proportional share. Rotated
vectors are quantized to integer `codes`, and the bound is widened by the quantization error. All tasks therefore agree
exactly on the first block in which two vectors are close and on the grid cell containing their midpoint in that block.
Only that cell emits the pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np

from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Quantized value of a coordinate of 1. Codes fit in 16 bits, and their squared distances are exact as doubles.
CODE_SCALE = 1 << 14
VECTORS_PER_STRIP = 256

# Grid cell width, in radii. A midpoint is within half a radius, so only the nearer face of a cell can be crossed.
CELL_WIDTH_RADII = 2


@dataclass(frozen=True)
class SubspaceConfig:
    """Similarity join settings. Vectors match when their cosine similarity is at least `min_cosine`.

    The other settings affect only performance, never results. Each block has `block_axes` axes, and each task
    compares two tiles of at most roughly `tile_vectors` vectors.
    """

    min_cosine: float = 0.98
    block_axes: int = 8
    tile_vectors: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1 or min(self.block_axes, self.tile_vectors) < 1:
            raise ValueError(
                "min_cosine must lie between 0 and 1, and blocks and tiles cannot be empty"
            )

    def blocks(self, dimensions: int) -> int:
        """Return the number of blocks per vector, with the last block zero-padded."""
        return ceil(dimensions / self.block_axes)

    def radius(self, dimensions: int) -> int:
        """Return the quantized distance within which two matching vectors must lie in at least one block."""
        max_squared_distance = (2 - 2 * self.min_cosine) / self.blocks(dimensions)
        return ceil(CODE_SCALE * sqrt(max_squared_distance) + sqrt(self.block_axes)) + 1

    def rotation(self, dimensions: int) -> np.ndarray:
        """Return a random rotation matrix that preserves distances and spreads variance evenly across blocks."""
        shape = self.blocks(dimensions) * self.block_axes, dimensions
        return np.linalg.qr(
            np.random.default_rng([self.seed, dimensions]).standard_normal(shape)
        ).Q.T

    def codes(self, vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize the vectors to 16-bit integer codes."""
        scaled, norms = _rescale_vectors(vectors)
        return np.rint(scaled @ rotation * (CODE_SCALE / norms[:, None])).astype(
            np.int16
        )


@dataclass(frozen=True)
class GridCell:
    """The vectors in or near one grid cell of a `block`. `corner` holds the cell's index along each grid axis."""

    subspaces: SubspaceConfig
    block: int
    corner: list[int]
    vectors: np.ndarray
    codes: np.ndarray

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the matching pairs owned by this cell, between two disjoint row sets or within one set.

        Both sides are sorted along one axis, so each left strip is compared only with right rows within the radius.
        """
        (scaled, norms), radius = _rescale_vectors(self.vectors), self.subspaces.radius(
            self.vectors.shape[1]
        )
        blocks = (
            self.codes.reshape(len(self.codes), -1, self.subspaces.block_axes)
            .transpose(1, 0, 2)
            .astype(float)
        )
        block_codes = blocks[self.block]
        is_self_join = left is right
        left, right = (
            side[np.argsort(block_codes[side, -1], kind="stable")]
            for side in (left, right)
        )
        right_sort_keys = block_codes[right, -1]

        def is_within_radius(
            block: np.ndarray, a: np.ndarray, b: np.ndarray
        ) -> np.ndarray:
            x, y = block[a], block[b]
            return (
                x @ (2 * y.T) - (y**2).sum(axis=1)
                >= (x**2).sum(axis=1)[:, None] - radius**2
            )

        for start in range(0, len(left), VECTORS_PER_STRIP):
            a = left[start : start + VECTORS_PER_STRIP]
            low, high = np.searchsorted(
                right_sort_keys,
                [block_codes[a[0], -1] - radius, block_codes[a[-1], -1] + radius + 1],
            )
            b = right[start if is_self_join else low : high]
            matches = (
                np.triu(is_within_radius(block_codes, a, b), 1)
                if is_self_join
                else is_within_radius(block_codes, a, b)
            )
            for earlier_block in blocks[: self.block]:
                a, b, matches = _compact_matches(a, b, matches)
                matches &= ~is_within_radius(earlier_block, a, b)
            a, b, matches = _compact_matches(a, b, matches)
            for axis, cell_index in enumerate(self.corner):
                offset = (
                    block_codes[a, axis, None]
                    + block_codes[b, axis]
                    - cell_index * 2 * CELL_WIDTH_RADII * radius
                )
                matches &= (offset >= 0) & (offset < 2 * CELL_WIDTH_RADII * radius)
            matches &= (
                scaled[a] @ scaled[b].T / np.outer(norms[a], norms[b])
                >= self.subspaces.min_cosine
            )
            rows, columns = np.nonzero(matches)
            yield a[rows], b[columns]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components joined by the edges, in place. `roots` maps each node to its component's smallest node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as doubles, scaled by a power of two to avoid overflow and underflow, and their norms."""
    scaled = np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
    )
    return scaled, np.sqrt((scaled**2).sum(axis=1))


def _compact_matches(
    a: np.ndarray, b: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = matches.any(axis=1)
    column_mask = matches.any(axis=0)
    return a[row_mask], b[column_mask], matches[row_mask][:, column_mask]
