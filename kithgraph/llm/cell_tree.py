"""Locality-preserving ordering of vectors, so that nearest neighbours tend to share a shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kithgraph.llm.vectors import normalize_rows

_DEPTH = 10
_RANDOM_BITS = 40
_LLOYD_STEPS = 10
_MIN_SAMPLES_TO_SPLIT = 8


@dataclass(frozen=True)
class CellTree:
    """A binary tree that recursively splits unit vectors between two centroids. Random hyperplanes subdivide each leaf.

    Node ``n`` has children ``2n`` and ``2n + 1``. Row ``n`` of ``normals`` and ``offsets`` defines its hyperplane.
    """

    normals: np.ndarray
    offsets: np.ndarray
    centres: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> CellTree:
        """Fit with bisecting k-means. The sample only affects data placement, so it need not cover every cluster."""
        rng = np.random.default_rng(0)
        unit_vectors = normalize_rows(sample)
        dimensions = sample.shape[1]
        normals = np.zeros((2**_DEPTH, dimensions), np.float32)
        offsets = np.zeros(2**_DEPTH)
        centroids = np.zeros_like(normals)
        stack = [(1, unit_vectors)] if len(unit_vectors) else []
        while stack:
            node, members = stack.pop()
            if node >= 2**_DEPTH:
                centroids[node - 2**_DEPTH] = members.mean(axis=0)
                continue
            if len(members) >= _MIN_SAMPLES_TO_SPLIT:
                normals[node], offsets[node] = _bisect(members, rng)
            is_above = members @ normals[node] > offsets[node]
            stack += [
                (2 * node + side, members[is_above == side])
                for side in np.unique(is_above).tolist()
            ]
        return cls(
            normals, offsets, centroids, rng.normal(size=(dimensions, _RANDOM_BITS))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return a cell id per vector, whose bits encode its side of each hyperplane along its path."""
        unit_vectors = normalize_rows(vectors)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(_DEPTH):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", unit_vectors, self.normals[nodes])
                > self.offsets[nodes]
            )
        hash_bits = (unit_vectors - self.centres[nodes - 2**_DEPTH]) @ self.planes > 0
        return (nodes << _RANDOM_BITS) + hash_bits @ (1 << np.arange(_RANDOM_BITS))


def _bisect(members: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Run 2-means and return the normal and offset of the hyperplane halfway between the centroids."""
    low, high = members[rng.choice(len(members), 2, replace=False)]
    for _ in range(_LLOYD_STEPS):
        is_above = (members - (low + high) / 2) @ (high - low) > 0
        if is_above.any() and not is_above.all():
            low = members[~is_above].mean(axis=0)
            high = members[is_above].mean(axis=0)
    return high - low, (low + high) @ (high - low) / 2
