"""All-pairs cosine similarity search between two tiles of vectors, pruning most pairs after a few dimensions.

Unit vectors are rotated onto their principal axes, so the leading dimensions have the most variance. After a partial
dot product, the remainder is at most the product of the two *suffix norms*, the norms of the remaining dimensions.
A pair is pruned as soon as its upper bound falls below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from kithgraph.llm.vectors import rescale_rows, normalize_rows

# Tiles are compared in square blocks of this size, which fit in the CPU cache.
_BLOCK_SIZE = 512
# Pruning cutoffs, as fractions of the number of dimensions.
_PRUNING_DIM_FRACTIONS = (1 / 4, 3 / 8, 1 / 2, 1)
# While more than this fraction of pairs are candidates, a matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 64
# Single- and double-precision tolerances for the bounds, far larger than any accumulated rounding error.
SINGLE_SLACK, _DOUBLE_SLACK = 1e-3, 1e-9


@dataclass(frozen=True)
class VectorBlock:
    """Consecutive vectors of a tile from row ``start``, both original (``given``) and rotated onto the principal axes.

    ``slabs`` holds the dimension slices between pruning cutoffs, and ``suffixes`` the suffix norm after each. ``head``
    is the first slice with its suffix norm appended, so that one dot product gives the first upper bound.
    """

    start: int
    given: np.ndarray
    slabs: list[np.ndarray]
    suffixes: list[np.ndarray]
    head: np.ndarray


def split_into_blocks(
    vectors: np.ndarray, axes: np.ndarray, start: int = 0
) -> list[VectorBlock]:
    """Split a tile into blocks rotated onto ``axes``, numbering its rows from ``start``."""
    cutoffs = sorted(
        {
            0,
            *(
                int(np.ceil(fraction * len(axes)))
                for fraction in _PRUNING_DIM_FRACTIONS
            ),
        }
    )
    blocks = []
    for offset in range(0, len(vectors), _BLOCK_SIZE):
        original = vectors[offset : offset + _BLOCK_SIZE]
        rotated = normalize_rows(original) @ axes
        slices = [
            np.ascontiguousarray(rotated[:, low:high])
            for low, high in pairwise(cutoffs)
        ]
        suffix_norms = [
            np.linalg.norm(rotated[:, cutoff:], axis=1) for cutoff in cutoffs[1:]
        ]
        head = np.column_stack([slices[0], suffix_norms[0]]).astype(np.float32)
        blocks.append(VectorBlock(start + offset, original, slices, suffix_norms, head))
    return blocks


def find_similar_pairs(
    left: list[VectorBlock], right: list[VectorBlock], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block pair, the indices of ``left`` and later ``right`` rows with cosine at least ``threshold``."""
    for left_block, right_block in product(left, right):
        if left_block.start <= right_block.start:
            rows, columns = _compare_blocks(left_block, right_block, threshold)
            if len(rows):
                yield left_block.start + rows, right_block.start + columns


def _compare_blocks(
    left: VectorBlock, right: VectorBlock, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    is_candidate = left.head @ right.head.T >= threshold - SINGLE_SLACK
    rows, columns = np.divmod(
        np.flatnonzero(np.triu(is_candidate, 1) if left is right else is_candidate),
        len(right.head),
    )
    scores = np.zeros(len(rows))
    for left_slice, right_slice, left_norms, right_norms in zip(
        left.slabs, right.slabs, left.suffixes, right.suffixes
    ):
        if len(rows) > _DENSITY_THRESHOLD * is_candidate.size:
            scores += (left_slice @ right_slice.T)[rows, columns]
        else:
            scores += _rowwise_dot(left_slice[rows], right_slice[columns])
        remaining = np.flatnonzero(
            scores + left_norms[rows] * right_norms[columns]
            >= threshold - _DOUBLE_SLACK
        )
        rows = rows[remaining]
        columns = columns[remaining]
        scores = scores[remaining]
        if not len(rows):
            break

    # Rotation introduces rounding error, so recompute borderline pairs from the original vectors.
    borderline = np.flatnonzero(scores < threshold + _DOUBLE_SLACK)
    for offset in range(0, len(borderline), _BLOCK_SIZE):
        indices = borderline[offset : offset + _BLOCK_SIZE]
        u = rescale_rows(left.given[rows[indices]])
        v = rescale_rows(right.given[columns[indices]])
        scores[indices] = _rowwise_dot(u, v) / np.sqrt(
            _rowwise_dot(u, u) * _rowwise_dot(v, v)
        )
    return rows[scores >= threshold], columns[scores >= threshold]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def union_groups(
    roots: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> None:
    """Merge each row pair's union-find sets in place. Before and after, ``roots`` maps rows to their set's minimum."""
    while (is_disjoint := roots[left_rows] != roots[right_rows]).any():
        left_rows = roots[left_rows[is_disjoint]]
        right_rows = roots[right_rows[is_disjoint]]
        np.minimum.at(
            roots, np.maximum(left_rows, right_rows), np.minimum(left_rows, right_rows)
        )
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
